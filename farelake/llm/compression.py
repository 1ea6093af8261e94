"""A text quality classifier that compares compressed sizes under two Zstandard dictionaries."""

from __future__ import annotations

import math
from dataclasses import dataclass, field, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.llm.batches import iter_text_bytes
from farelake.llm.frames import text_or_empty
from farelake.llm.tasks import apply_arrow_udf
from farelake.storage import ScratchSpace, generate_unique_id

# Compress passages independently, or long texts would match themselves instead of the dictionary.
_PASSAGE_BYTES = 512
_COMPRESSION_LEVEL = 1
# Dictionaries are built from the 200-byte segments containing the most frequent 6-byte substrings.
_TRAINING_PARAMS = {"k": 200, "d": 6, "level": _COMPRESSION_LEVEL, "split_point": 1.0}
# Smooth the gain with a prior worth this many bytes of typical text, to stabilize very short texts.
_PRIOR_BYTES = 256
_NUM_FOLDS = 3
# Pseudo-count of mislabeled examples per class, which keeps the calibration fit finite.
_LABEL_SMOOTHING = 0.1


@dataclass(frozen=True)
class CompressionClassifier:
    """Scores text by its gain: bytes saved per input byte by the good dictionary over the bad one.

    Each fold has a (bad, good) dictionary pair trained on the other folds. The log-odds that a text
    is good are `slope * gain + intercept`, where the gain is averaged over all pairs.
    """

    pairs: list[list[bytes]] = field(repr=False)
    usual_gain: float = 0.0
    slope: float = 0.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        labels_df: DataFrame,
        text: str = "text",
        label_col: str = "quality",
        sample_docs: int = 3_000,
        sample_passages: int = 12_000,
        dictionary_bytes: int = 96 << 10,
    ) -> CompressionClassifier:
        """Train on the documents whose `doc_id` is labeled 1 (good) or 0 (bad).

        For each class, at most `sample_docs` documents are sampled by ID hash, and at most
        `sample_passages` of their passages are collected to train the dictionaries. Scores are
        calibrated on the out-of-fold gains of all sampled documents, weighted to match the true
        class distribution. Other labels and null IDs are ignored, and duplicates count once. If
        either class has no examples, every text scores the smoothed proportion of good labels.
        """
        labels_df = labels_df.select(
            "doc_id", F.col(label_col).cast("int").alias("label")
        )
        labels_df = (
            labels_df.filter("label IN (0, 1)")
            .distinct()
            .join(docs_df, "doc_id", "left_semi")
        )
        with ScratchSpace(docs_df.sparkSession, "classifier") as scratch:
            labels_df = scratch.keep(labels_df)
            class_counts = labels_df.selectExpr(
                "count_if(label = 0)", "count_if(label = 1)"
            ).first()
            sampled_labels_df = _sample_by_hash(
                labels_df, F.xxhash64("doc_id"), sample_docs
            )
            sample_df = scratch.keep(
                docs_df.select("doc_id", text_or_empty(text).alias("text"))
                .join(F.broadcast(sampled_labels_df), "doc_id")
                .groupBy("doc_id", "label")
                .agg(F.min("text").alias("text"))
                # Assign folds by text hash so that duplicate documents don't leak across folds.
                .withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(_NUM_FOLDS)))
            )
            pairs = _train_dictionary_pairs(
                sample_df, sample_passages, dictionary_bytes
            )
            return cls(pairs)._calibrated(sample_df, np.array(class_counts))

    def score(
        self, docs_df: DataFrame, text: str = "text", output_col: str = "score"
    ) -> DataFrame:
        """Add or overwrite `output_col` with the probability that each full text is good.

        The score depends only on the text, so duplicates score the same. Null or empty text scores
        like a typical good document. No shuffle is required. Empty input returns no rows.
        """
        saved_bytes = F.aggregate(
            self._saved_bytes(text_or_empty(text)), F.lit(0.0), lambda acc, x: acc + x
        )
        gain = self._gain(
            saved_bytes / len(self.pairs), F.octet_length(text_or_empty(text))
        )
        return docs_df.withColumn(
            output_col, 1 / (1 + F.exp(-(self.slope * gain + self.intercept)))
        )

    def keep_good(
        self, docs_df: DataFrame, min_score: float, text: str = "text"
    ) -> DataFrame:
        """Filter to the rows that score at least `min_score`, leaving their columns unchanged."""
        score_col = f"_{generate_unique_id()}"
        return (
            self.score(docs_df, text, score_col)
            .filter(F.col(score_col) >= min_score)
            .drop(score_col)
        )

    def _gain(
        self, saved_bytes: Column | np.ndarray, size: Column | np.ndarray
    ) -> Column | np.ndarray:
        return (saved_bytes + self.usual_gain * _PRIOR_BYTES) / (size + _PRIOR_BYTES)

    def _saved_bytes(self, text: Column) -> Column:
        """Return an array of the bytes saved by each pair's good dictionary over its bad one."""

        def compute_saved_bytes(texts: pa.Array) -> pa.Array:
            compressors = [
                [_create_compressor(dictionary).compress for dictionary in pair]
                for pair in self.pairs
            ]
            savings = (
                [
                    sum(len(compress_bad(p)) - len(compress_good(p)) for p in passages)
                    for compress_bad, compress_good in compressors
                ]
                for passages in map(_split_passages, iter_text_bytes(texts))
            )
            return pa.array(savings, pa.list_(pa.int64()))

        return apply_arrow_udf(compute_saved_bytes, "array<long>", text)

    def _calibrated(
        self, sample_df: DataFrame, class_counts: np.ndarray
    ) -> CompressionClassifier:
        out_of_fold_savings = F.get(
            self._saved_bytes(F.col("text")), F.col("fold").cast("int")
        )
        calibration_df = sample_df.select(
            "label", out_of_fold_savings, F.octet_length("text")
        )
        labels, saved_bytes, sizes = (
            np.array(sorted(calibration_df.collect()), int).reshape(-1, 3).T
        )
        sample_counts = np.bincount(labels, minlength=2)
        if not sample_counts.all():
            return replace(
                self, intercept=math.log((class_counts[1] + 1) / (class_counts[0] + 1))
            )
        model = replace(
            self, usual_gain=float(np.median((saved_bytes / (sizes + 1))[labels == 1]))
        )
        targets = np.array([_LABEL_SMOOTHING, sample_counts[1] + _LABEL_SMOOTHING]) / (
            sample_counts + 2 * _LABEL_SMOOTHING
        )
        weights = class_counts / class_counts.sum() / sample_counts
        gains = model._gain(saved_bytes, sizes)
        slope, intercept = _fit_logistic(gains, targets[labels], weights[labels])
        return replace(model, slope=slope, intercept=intercept)


def _sample_by_hash(df: DataFrame, hash_expr: Column, limit: int) -> DataFrame:
    """Deterministically sample at most `limit` rows per `label`, regardless of partitioning."""
    bad_df, good_df = (
        df.filter(F.col("label") == label).orderBy(hash_expr).limit(limit)
        for label in (0, 1)
    )
    return bad_df.union(good_df)


def _train_dictionary_pairs(
    sample_df: DataFrame, passages_per_class: int, dictionary_bytes: int
) -> list[list[bytes]]:
    """For each fold, train the dictionaries for labels 0 and 1 on the other folds."""
    passage_array = F.regexp_extract_all(
        "text", F.lit(f"(?s).{{1,{_PASSAGE_BYTES}}}"), 0
    )
    passages_df = sample_df.select(
        "label", "fold", F.explode(passage_array).alias("passage")
    ).distinct()
    sampled_rows = _sample_by_hash(
        passages_df, F.xxhash64("passage", "fold"), passages_per_class
    ).collect()

    def train_for_fold(target_label: int, held_out_fold: int) -> bytes:
        texts = (
            text
            for label, fold, text in sampled_rows
            if label == target_label and fold != held_out_fold
        )
        return _train_dictionary(list(map(str.encode, texts)), dictionary_bytes)

    return [
        [train_for_fold(label, fold) for label in (0, 1)] for fold in range(_NUM_FOLDS)
    ]


def _train_dictionary(passages: list[bytes], dictionary_bytes: int) -> bytes:
    """Train a dictionary, falling back to the concatenated passages if there are too few."""
    dictionary_bytes = min(dictionary_bytes, sum(map(len, passages)))
    try:
        return zstandard.train_dictionary(
            dictionary_bytes, passages, **_TRAINING_PARAMS
        ).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(passages)


def _create_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    dict_data = zstandard.ZstdCompressionDict(dictionary)
    return zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL, dict_data, write_content_size=False, write_dict_id=False
    )


def _split_passages(text: bytes) -> list[bytes]:
    """Split text into passages of near-equal length, each at most `_PASSAGE_BYTES` long."""
    n_passages = math.ceil(len(text) / _PASSAGE_BYTES) or 1
    return [
        text[start:end]
        for start, end in pairwise(
            len(text) * i // n_passages for i in range(n_passages + 1)
        )
    ]


def _fit_logistic(
    values: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> list[float]:
    """Fit a weighted logistic regression with damped Newton steps; return [slope, intercept]."""
    design_matrix = np.column_stack([values, np.ones(len(values))])
    coefficients = np.zeros(2)
    for _ in range(100):
        probs = (1 + np.tanh(design_matrix @ coefficients / 2)) / 2
        hessian = design_matrix.T * (weights * probs * (1 - probs)) @ design_matrix
        coefficients += (
            np.linalg.lstsq(hessian, design_matrix.T @ (weights * (targets - probs)))[0]
            / 2
        )
    return coefficients.tolist()
