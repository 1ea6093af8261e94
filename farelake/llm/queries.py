"""Queries that run the corpus operators with production settings on a data directory.

The directory contains the tables `documents` (doc_id, text), `labels` (doc_id, quality) and `pages`
(page_id, url, html). Vocabulary files are read from `TOKENIZER_DIR`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm.backoff import StupidBackoff
from farelake.llm.compression import CompressionClassifier
from farelake.llm.extraction import MainTextExtractor, labelled_pages
from farelake.llm.near_duplicates import NearDuplicateDetector
from farelake.llm.packing import chunk_documents, pack
from farelake.llm.quality_rules import assess_quality
from farelake.llm.records import read_records, write_records
from farelake.llm.sentence_pieces import encode_documents
from farelake.llm.tokenizer import DocumentTokenizer, vocabulary_path
from farelake.llm.urls import ALLOW, BLOCK, filter_urls
from farelake.sources.feeds import get_feed_path
from farelake.storage import ScratchSpace

SEQUENCE_LENGTH = 1024
MIN_QUALITY_SCORE = 0.3

URL_RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing boilerplate such as menus, ads and comments."""
    extractor = MainTextExtractor.fit(labelled_pages(spark))
    pages = extractor.extract(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one to keep."""
    return NearDuplicateDetector(percent=85).components(
        read_table(spark, data_dir, "documents")
    )


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token records, read them back and return each one's token offset, count and CRC-32."""
    scratch = ScratchSpace(spark, "token-records")
    write_records(
        read_table(spark, data_dir, "documents"), load_byte_tokenizer(), scratch.path
    )
    records = read_records(spark, scratch.path)
    return records.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to a model of the rule-matched URLs."""
    pages = filter_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    )
    return pages.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and line counts and the quality rules it fails."""
    return assess_quality(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).drop("text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag whether it was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    scored = quality_classifier(docs, data_dir).score(docs)
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram language model."""
    return StupidBackoff().score(read_table(spark, data_dir, "documents"))


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and flag whether its text round-trips."""
    docs = read_table(spark, data_dir, "documents")
    encoded = encode_documents(
        docs, vocabulary_path("piece_bpe_32k.model"), verify=True
    )
    return encoded.select("doc_id", "ids", "n_tokens", "round_trip")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunk and pack documents, returning each chunk's token checksum and sequence position."""
    docs = read_table(spark, data_dir, "documents")
    chunks = chunk_documents(docs, load_byte_tokenizer(), SEQUENCE_LENGTH)
    chunk_checksums = chunks.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack(chunk_checksums, SEQUENCE_LENGTH)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(get_feed_path(data_dir, name))


def load_byte_tokenizer() -> DocumentTokenizer:
    """Load the byte-level BPE tokenizer used to encode training data."""
    return DocumentTokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))


def quality_classifier(docs: DataFrame, data_dir: str) -> CompressionClassifier:
    """Fit a quality classifier on the `labels` table, excluding a 20% holdout set."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return CompressionClassifier.fit(docs, labels.filter(~_is_held_out()))


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)
