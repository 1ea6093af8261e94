"""Near-duplicate document detection by Jaccard similarity of word shingles."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from farelake.llm.batches import iter_text_bytes, find_run_boundaries
from farelake.llm.frames import text_or_empty, materialize
from farelake.llm.hamming import MultiIndex
from farelake.llm.linking import PairPredicate, components, link_groups
from farelake.llm.tasks import apply_arrow_udf, map_batches
from farelake.llm.words import hash_ngrams, hash_words
from farelake.storage import ScratchSpace

_INT64_LIST_TYPE = pa.list_(pa.int64())
_SKETCH_SCHEMA = "n_shingles long, digest binary, signature array<long>"
_SHINGLE_FREQUENCY_SCHEMA = (
    "group long, shingle long, holders long, node long, size long"
)


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Clusters documents whose shingle sets have a Jaccard similarity of at least `percent`%.

    1. Compute each document's MinHash signature and shingle set digest in a single scan.
    2. Deduplicate identical sets by linking them to the smallest id, which represents them.
    3. Group similar signatures into neighbourhoods with a Hamming join on `index`. The default
       index is tuned to miss fewer than 1 in 100,000 pairs at the `percent` threshold.
    4. Re-read only the documents in a neighbourhood and verify candidate pairs on their full
       sets, in blocks of about `block_rows` rows or `block_shingles` shingles.

    Runtime is linear in group size for mutual duplicates and for pages that only share a template.
    Only the remaining members of a large neighbourhood are compared with every other member, and
    that work is distributed across tasks. Shingles are compared by 64-bit hash.

    A shingle is `words` consecutive words, split on ASCII whitespace with A-Z lowercased. A shorter
    text yields one shingle. Null texts and texts without words have no shingles and are never
    linked. Rows with a null `doc_id` are not linked either, and rows with the same id share links.
    """

    percent: int = 80
    words: int = 5
    index: MultiIndex | None = None
    block_rows: int = 128
    block_shingles: int = 1_000_000

    def components(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Return `doc_id`, `n_shingles`, `component_id` and a `kept` flag for each row.

        Each connected component is identified by its smallest id, which is the document kept. Rows
        with a null id have no component and are kept. Other columns are ignored. Texts are never
        truncated, and the similarity threshold is inclusive. Empty input returns no rows.
        """
        spark = docs.sparkSession
        texts = docs.select(F.col("doc_id").cast("long"), text_or_empty(text_col)).toDF(
            "node", "text"
        )
        sketch = apply_arrow_udf(self._sketch, _SKETCH_SCHEMA, "text")
        with ScratchSpace(spark, "near-duplicates") as scratch:
            sketches = scratch.keep(
                texts.select("node", sketch.alias("sketch")).select("node", "sketch.*")
            )
            valid_sketches = sketches.filter("n_shingles > 0 AND node IS NOT NULL")
            representatives = scratch.keep(
                valid_sketches.groupBy("digest", "signature").agg(
                    F.min("node").alias("root")
                )
            )
            exact_edges = (
                valid_sketches.join(representatives, "digest")
                .filter("node != root")
                .select("node", "root")
            )
            signatures = representatives.selectExpr("root AS node", "signature")
            fuzzy_edges = self._confirm(
                texts, self._index.neighbourhoods(signatures, scratch), scratch
            )
            component_id = F.coalesce("root", "node")
            return ScratchSpace(spark, "components").keep(
                sketches.join(
                    components(fuzzy_edges.union(exact_edges), scratch), "node", "left"
                ).select(
                    F.col("node").alias("doc_id"),
                    "n_shingles",
                    component_id.alias("component_id"),
                    component_id.eqNullSafe(F.col("node")).alias("kept"),
                )
            )

    def drop_duplicates(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Drop near-duplicates and deduplicate on non-null `doc_id`, preserving all columns."""
        scratch = ScratchSpace(docs.sparkSession, "duplicates")
        duplicate_ids = materialize(
            scratch,
            self.components(docs, text_col)
            .filter("doc_id IS NOT NULL")
            .groupBy("doc_id", "kept")
            .count()
            .filter("NOT kept OR count > 1"),
        )
        result = docs.join(duplicate_ids.for_join(), "doc_id", "left_anti")
        repeated_kept_ids = duplicate_ids.rows.filter("kept")
        if not repeated_kept_ids.isEmpty():
            deduplicated = docs.join(
                repeated_kept_ids, "doc_id", "left_semi"
            ).dropDuplicates(["doc_id"])
            result = result.unionByName(deduplicated)
        return result.to(docs.schema)

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the distinct shingle hashes of a text in ascending order."""
        word_hashes = hash_words(text)
        hashes = np.sort(hash_ngrams(word_hashes, min(self.words, len(word_hashes))))
        return hashes[find_run_boundaries(hashes)[:-1]]

    @cached_property
    def _index(self) -> MultiIndex:
        return self.index or MultiIndex.for_similarity(self.percent / 100)

    def _confirm(
        self, texts: DataFrame, neighbourhoods: DataFrame, scratch: ScratchSpace
    ) -> DataFrame:
        shingle_struct = apply_arrow_udf(
            self._expand, "shingles array<long>, signature array<long>", "text"
        )
        candidates = materialize(
            scratch, neighbourhoods.withColumnRenamed("root", "group")
        )
        shingle_sets = scratch.keep(
            texts.join(candidates.for_join(), "node")
            .select("group", "node", shingle_struct.alias("set"))
            .select("group", "node", "set.*")
        )
        blocks_needed = F.greatest(
            F.count("*") / self.block_rows,
            F.sum(F.size("shingles")) / self.block_shingles,
        )
        block_counts = shingle_sets.groupBy("group").agg(
            F.least(F.ceil(blocks_needed), F.count("*")).alias("blocks")
        )
        members = shingle_sets.filter(F.size("shingles") > 0).join(
            materialize(scratch, block_counts).for_join(), "group"
        )
        return link_groups(members, self._pair_test, scratch, self._may_link)

    def _may_link(self, members: DataFrame) -> DataFrame:
        """Prune members with too many shingles unique within their group to reach the threshold."""
        with_size = members.withColumn("size", F.size("shingles").cast("long"))
        unmatchable = (
            map_batches(
                with_size.select("group", "node", "size", "shingles"),
                _count_shingle_frequencies,
                _SHINGLE_FREQUENCY_SCHEMA,
            )
            .groupBy("group", "shingle")
            .agg(
                F.sum("holders").alias("holders"),
                *(F.min(c).alias(c) for c in ("node", "size")),
            )
            .filter("holders = 1")
            .groupBy("node", "size")
            .count()
            .filter(
                100 * (F.col("size") - F.col("count")) < self.percent * F.col("size")
            )
        )
        return with_size.join(unmatchable, ["node", "size"], "left_anti").drop("size")

    def _sketch(self, texts: pa.Array) -> pa.Array:
        shingle_sets = map(self.shingles, iter_text_bytes(texts))
        rows = [
            (len(s), xxh3_128_digest(s.tobytes()), self._index.sign(s))
            for s in shingle_sets
        ]
        fields = {
            "n_shingles": pa.int64(),
            "digest": pa.binary(),
            "signature": _INT64_LIST_TYPE,
        }
        return pa.array(rows, pa.struct(fields))

    def _expand(self, texts: pa.Array) -> pa.Array:
        shingle_sets = map(self.shingles, iter_text_bytes(texts))
        rows = [
            (hashes.view(np.int64), self._index.sign(hashes)) for hashes in shingle_sets
        ]
        return pa.array(
            rows,
            pa.struct({"shingles": _INT64_LIST_TYPE, "signature": _INT64_LIST_TYPE}),
        )

    def _pair_test(self, rows: pa.Table) -> PairPredicate:
        is_candidate_pair = self._index.pair_test(rows)
        shingle_sets = [row.values.to_numpy() for row in rows["shingles"]]
        sizes = np.array(list(map(len, shingle_sets)))

        def meets_jaccard_threshold(
            left_set: np.ndarray, right_set: np.ndarray
        ) -> bool:
            combined = np.concatenate((left_set, right_set))
            combined.sort()
            intersection_size = np.count_nonzero(combined[1:] == combined[:-1])
            return 100 * intersection_size >= self.percent * (
                len(combined) - intersection_size
            )

        def is_near_duplicate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            min_sizes, max_sizes = np.sort([sizes[left], sizes[right]], axis=0)
            is_match = is_candidate_pair(left, right) & (
                100 * min_sizes >= self.percent * max_sizes
            )
            for i in np.flatnonzero(is_match):
                is_match[i] = meets_jaccard_threshold(
                    shingle_sets[left[i]], shingle_sets[right[i]]
                )
            return is_match

        return is_near_duplicate


def _count_shingle_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each batch by group and shingle to avoid emitting a row per occurrence."""
    for batch in batches:
        shingle_sets = batch["shingles"]
        parent_rows = pa.table(batch.drop_columns("shingles")).take(
            shingle_sets.value_parent_indices()
        )
        frequencies = (
            parent_rows.append_column("shingle", shingle_sets.flatten())
            .group_by(["group", "shingle"], use_threads=False)
            .aggregate([("node", "count"), ("node", "min"), ("size", "min")])
        )
        renames = {"node_count": "holders", "node_min": "node", "size_min": "size"}
        yield from frequencies.rename_columns(renames).to_batches()
