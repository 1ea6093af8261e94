"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the data directory. Its result
is materialized in the shared checkpoint directory, so executor loss never triggers recomputation
of an earlier stage. The filter stages preserve their input columns, regardless of column names or
null values. No stage truncates long texts, and empty input produces empty output at every stage.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from farelake.llm import queries
from farelake.llm.near_duplicates import NearDuplicateDetector
from farelake.llm.packing import assemble_sequences, chunk_documents, pack
from farelake.llm.quality_rules import filter_by_quality
from farelake.session import build_session
from farelake.sources.parquet import write_parquet
from farelake.storage import ScratchSpace


def drop_low_scores(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the compression classifier scores below the quality threshold.

    Duplicate texts and rows get the same score, and a score equal to the threshold passes. Null or
    empty texts cannot be classified and are left for the quality rules to handle.
    """
    return queries.quality_classifier(docs, sf_dir).keep_good(
        docs, queries.MIN_QUALITY_SCORE
    )


def drop_rule_breakers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule, including those with null or empty text.

    Duplicate rows pass or fail together, and rule thresholds are inclusive.
    """
    return filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest ID per near-duplicate cluster (similarity >= 0.8).

    Rows with a null ID or with null or empty text are kept. Rows sharing an ID are deduplicated.
    """
    return NearDuplicateDetector().drop_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk documents, then assign each chunk a position in a sequence.

    Null or empty text yields only the EOS token. Duplicate rows and rows with a null ID are all
    packed, and extra columns are dropped.
    """
    chunks = chunk_documents(
        docs, queries.load_byte_tokenizer(), queries.SEQUENCE_LENGTH
    )
    return pack(chunks, queries.SEQUENCE_LENGTH)


STAGES = [
    ("quality_classifier", drop_low_scores),
    ("quality_rules", drop_rule_breakers),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in a data directory."""
    scratch = ScratchSpace(spark, "corpus")
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Write the padded training sequences of a data folder as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="folder with documents and their labels"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the sequences"
    )
    args = parser.parse_args(argv)
    chunks = run(SparkSession.getActiveSession() or build_session("corpus"), args.data)
    write_parquet(assemble_sequences(chunks, queries.SEQUENCE_LENGTH), args.output)


if __name__ == "__main__":
    main()
