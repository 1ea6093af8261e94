"""Extract the main text of web pages using a decision tree over shallow block features.

(Kohlschütter, Fankhauser and Nejdl, "Boilerplate detection using shallow text features", 2010.)
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from importlib import resources

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from farelake.llm.batches import iter_text_bytes
from farelake.llm.frames import let, text_or_empty
from farelake.llm.html_blocks import ARTICLE, extract_text_blocks
from farelake.llm.tasks import apply_arrow_udf
from farelake.sources.local import from_rows

_BLOCKS_TYPE = pa.list_(
    pa.struct(
        {
            "text": pa.string(),
            "words": pa.int32(),
            "link_density": pa.float64(),
            "heading_level": pa.int32(),
            "region": pa.int32(),
            "in_body": pa.bool_(),
        }
    )
)
_BLOCK_SEPARATOR = "\n\n"
_MAIN_TEXT_MARKER = "¶"
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class SplitNode:
    """An internal decision tree node. Leaves are plain boolean predictions."""

    feature: int
    threshold: float
    up_to: SplitNode | bool
    above: SplitNode | bool


@dataclass(frozen=True)
class MainTextExtractor:
    """Removes boilerplate by keeping only the blocks a decision tree classifies as main text.

    The features are the word count and link density of a block and its two neighbours, plus hints
    from the surrounding markup. Only HTML parsing runs in Python.
    """

    tree: SplitNode | bool

    @classmethod
    def fit(cls, labelled_df: DataFrame, max_depth: int = 5) -> MainTextExtractor:
        """Train on pages with an `html` column and the expected main `text`."""
        is_main = F.array_contains(
            F.split(text_or_empty("text"), _BLOCK_SEPARATOR), F.col("block.text")
        )
        blocks_df = labelled_df.select(
            "text", F.explode(_extract_block_features("html")).alias("block")
        )
        training_df = blocks_df.select(
            array_to_vector(F.col("block.features")).alias("features"),
            is_main.cast("double").alias("label", metadata=_BINARY_LABEL_METADATA),
        )
        try:
            model = DecisionTreeClassifier(maxDepth=max_depth, seed=0).fit(
                training_df.cache()
            )
        finally:
            training_df.unpersist()
        return cls(_parse_tree(iter(model.toDebugString.splitlines()[1:])))

    def extract(
        self, pages_df: DataFrame, html_col: str = "html", into: str = "text"
    ) -> DataFrame:
        """Add each page's main text as column `into`, replacing any column of that name.

        Blocks are joined in document order, separated by a blank line. A single `<br>` becomes a
        space, and two in a row end a block. Null or empty pages, and pages with no main text, yield
        an empty string. Malformed HTML is parsed on a best-effort basis. Rows are processed
        independently, without a shuffle. Empty input returns no rows.
        """
        blocks = _extract_block_features(html_col)
        main_blocks = F.filter(
            blocks, lambda block: _evaluate_tree(self.tree, block["features"])
        )
        return pages_df.withColumn(
            into, F.array_join(main_blocks["text"], _BLOCK_SEPARATOR)
        )


def labelled_pages(spark: SparkSession) -> DataFrame:
    """Load the bundled hand-labelled pages as `html` and main `text` columns."""
    source = (
        resources.files(__package__).joinpath("labelled_pages.html").read_text("utf-8")
    )
    rows = []
    for page in source.split("<!DOCTYPE html>")[1:]:
        main_texts = [
            block.text[1:]
            for block in extract_text_blocks(page)
            if block.text[0] == _MAIN_TEXT_MARKER
        ]
        rows.append(
            (page.replace(_MAIN_TEXT_MARKER, ""), _BLOCK_SEPARATOR.join(main_texts))
        )
    return from_rows(spark, rows, "html string, text string").coalesce(1)


def _extract_block_features(html_col: str) -> Column:
    """Return an array with one (`text`, `features`) struct per block of the page."""

    def parse_pages(pages: pa.Array) -> pa.Array:
        blocks = (
            extract_text_blocks(page.decode(errors="replace"))
            for page in iter_text_bytes(pages)
        )
        return pa.array(blocks, _BLOCKS_TYPE)

    def featurize_blocks(blocks: Column) -> Column:
        def featurize_block(block: Column, i: Column) -> Column:
            context_blocks = (block, F.get(blocks, i - 1), F.get(blocks, i + 1))
            features = (
                block["region"],
                block["in_body"] | (block["region"] == ARTICLE),
                block["heading_level"] == 1,
                block["heading_level"] > 0,
                *(
                    b[name]
                    for b in context_blocks
                    for name in ("link_density", "words")
                ),
            )
            values = F.array(
                *(F.coalesce(value.cast("double"), F.lit(0.0)) for value in features)
            )
            return F.struct(block["text"].alias("text"), values.alias("features"))

        return F.transform(blocks, featurize_block)

    return let(
        apply_arrow_udf(
            parse_pages, from_arrow_type(_BLOCKS_TYPE), text_or_empty(html_col)
        ),
        featurize_blocks,
    )


def _parse_tree(lines: Iterator[str]) -> SplitNode | bool:
    """Parse the subtree starting at the next line of an MLlib model's `toDebugString`."""
    line = next(lines).strip()
    if not (split := re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line)):
        return line == "Predict: 1.0"
    left = _parse_tree(lines)
    _ = next(lines)
    right = _parse_tree(lines)
    return SplitNode(int(split[1]), float(split[2]), left, right)


def _evaluate_tree(tree: SplitNode | bool, features: Column) -> Column:
    if isinstance(tree, bool):
        return F.lit(tree)
    within_threshold = features[tree.feature] <= tree.threshold
    return F.when(within_threshold, _evaluate_tree(tree.up_to, features)).otherwise(
        _evaluate_tree(tree.above, features)
    )
