"""URL filtering by host and path rules, with character language models as a fallback.

Uses only built-in Spark operators.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.llm.frames import let, text_or_empty, materialize, with_struct_fields
from farelake.storage import ScratchSpace, generate_unique_id

ALLOW, BLOCK = "allow", "block"

_CLASS_LABELS = ("rejected", "accepted")
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
# Model input is lowercased, so uppercase letters can mark the start and end of an address and any
# character outside printable ASCII. With all digits mapped to 0, there are 62 possible outcomes.
_START = "S"
_END = "E"
_OTHER = "X"
_ALPHABET_SIZE = 62
# Labelled addresses are hashed into this many folds; one is held out for score calibration.
_CALIBRATION_FOLDS = 5


def apply_rules(
    pages: DataFrame, rules: Mapping[str, str], url: str = "url"
) -> DataFrame:
    """Add each URL's `host`, `path`, longest matching `rule` and `verdict`.

    Rules map a host and path prefix, such as `example.com/en/`, to `allow` or `block`. A rule
    matches its host and all subdomains. Ties in rule length go to the rule with the longer host.
    A URL that is null or has no `://` gets an empty host and path. Rule and verdict may be null.
    """
    if invalid := [
        rule for rule in rules if "/" not in rule or rules[rule] not in (ALLOW, BLOCK)
    ]:
        raise ValueError(f"rules must map host/path to {ALLOW} or {BLOCK}: {invalid}")
    host = _ascii_lower(F.regexp_extract(text_or_empty(url), _HOST_AND_PATH, 1))
    path = F.regexp_extract(text_or_empty(url), _HOST_AND_PATH, 2)
    by_precedence = sorted(rules, key=lambda rule: (-len(rule), -rule.index("/"), rule))
    rule_table = F.lit([_parse_rule(rule, rules[rule]) for rule in by_precedence])

    def apply_best_rule(parts: Column) -> Column:
        def matches_url(row: Column) -> Column:
            in_domain = F.concat(F.lit("."), parts["host"]).endswith(row[0])
            return in_domain & parts["path"].startswith(row[1])

        return let(
            F.get(F.filter(rule_table.cast("array<array<string>>"), matches_url), 0),
            lambda best: parts.withField("rule", best[2]).withField("verdict", best[3]),
        )

    return with_struct_fields(
        pages, let(F.struct(host.alias("host"), path.alias("path")), apply_best_rule)
    )


@dataclass(frozen=True)
class UrlModel:
    """A pair of character-level Markov models, one for rejected URLs and one for accepted URLs.

    Each interpolates contexts of up to `order` characters with Witten-Bell smoothing, so rarely
    seen contexts carry less weight. A URL's ratio is its per-character log-likelihood ratio under
    the two models, and `slope * (ratio - midpoint)` is the log-odds of blocking it.
    """

    counts: DataFrame
    order: int
    slope: float = 1.0
    midpoint: float = 0.0

    @classmethod
    def fit(cls, labelled_df: DataFrame, order: int = 3, url: str = "url") -> UrlModel:
        """Fit on rows with a non-null `verdict`, deduplicated by address and label.

        Log-odds are calibrated on the held-out ratios, assuming two normal distributions with equal
        priors, per-class means and pooled variance. They fall back to the raw ratio if the held-out
        set is missing a class, and to 0 if the training set is missing a class.
        """
        scratch = ScratchSpace(labelled_df.sparkSession, "url-model")
        examples = scratch.keep(
            labelled_df.select(
                _normalize_url(url), (F.col("verdict") == BLOCK).alias("rejected")
            )
            .filter("rejected IS NOT NULL AND address != ''")
            .distinct()
        )
        is_held_out = F.pmod(F.xxhash64("address"), F.lit(_CALIBRATION_FOLDS)) == 0
        model = cls(
            scratch.keep(_count_ngrams(examples.filter(~is_held_out), order)), order
        )
        if not all(model.counts.agg(F.max("rejected"), F.max("accepted")).first()):
            return cls(model.counts, order, slope=0.0)

        held_out_df = examples.filter(is_held_out)
        class_stats = (
            held_out_df.join(
                model._ratios(held_out_df.select("address").distinct()), "address"
            )
            .groupBy("rejected")
            .agg(F.avg("ratio").alias("mean"), F.var_pop("ratio").alias("variance"))
            .collect()
        )
        if len(class_stats) < 2:
            return model
        accepted, rejected = sorted(class_stats)
        mean_diff = rejected.mean - accepted.mean
        variance = (rejected.variance + accepted.variance) / 2
        if mean_diff <= 0 or variance == 0:
            return model
        return cls(
            model.counts, order, mean_diff / variance, accepted.mean + mean_diff / 2
        )

    def score(self, pages: DataFrame, url: str = "url") -> DataFrame:
        """Add a `block_probability` column, which is null for null or empty URLs."""
        join_key = f"_{generate_unique_id()}"
        addresses = pages.select(_normalize_url(url)).filter("address != ''").distinct()
        log_odds = self.slope * (F.col("ratio") - self.midpoint)
        scratch = ScratchSpace(pages.sparkSession, "url-scores")
        scores = self._ratios(scratch.keep(addresses)).select(
            "address", 1 / (1 + F.exp(-log_odds))
        )
        scores = scratch.keep(scores.toDF(join_key, "block_probability"))
        keyed_df = pages.withColumn(join_key, _normalize_url(url)).drop(
            "block_probability"
        )
        return keyed_df.join(scores, join_key, "left").drop(join_key)

    def _ratios(self, addresses: DataFrame) -> DataFrame:
        """Compute the per-character log-likelihood `ratio` of each distinct `address`."""
        # Key the exploded rows by a hash of the address to keep the cost linear in its length.
        keyed_df = addresses.withColumn("key", F.md5("address"))
        ngrams = keyed_df.select(
            "key", F.explode(_build_char_ngrams(self.order)).alias("gram")
        )
        scratch = ScratchSpace(addresses.sparkSession, "url-weights")
        weights = materialize(scratch, self._weights(ngrams.select("gram").distinct()))
        weighted_df = ngrams.join(weights.for_join(), "gram")
        return keyed_df.join(
            weighted_df.groupBy("key").agg(F.avg("weight").alias("ratio")), "key"
        )

    def _weights(self, ngrams: DataFrame) -> DataFrame:
        """Compute the rejected-to-accepted log-likelihood ratio of each n-gram's last character."""
        context_stats = self.counts.groupBy("context").agg(
            *(F.sum(label).alias(f"{label}_total") for label in _CLASS_LABELS),
            *(
                F.count_if(F.col(label) > 0).alias(f"{label}_kinds")
                for label in _CLASS_LABELS
            ),
        )
        levels = (
            _with_contexts(ngrams, self.order)
            .join(context_stats, "context", "left")
            .join(self.counts, ["context", "outcome"], "left")
            .fillna(0)
        )
        level = F.struct(
            F.length("context"), *_CLASS_LABELS, *context_stats.columns[1:]
        )

        def estimate_probability(label: str) -> Column:
            def interpolate(lower_order_prob: Column, stats: Column) -> Column:
                num_outcomes = stats[f"{label}_kinds"]
                total = stats[f"{label}_total"]
                prob = F.try_divide(
                    stats[label] + num_outcomes * lower_order_prob, total + num_outcomes
                )
                return F.coalesce(prob, lower_order_prob)

            return F.aggregate("levels", F.lit(1 / _ALPHABET_SIZE), interpolate)

        weight = F.log(
            estimate_probability("rejected") / estimate_probability("accepted")
        )
        return (
            levels.groupBy("gram")
            .agg(F.sort_array(F.collect_list(level)).alias("levels"))
            .select("gram", weight.alias("weight"))
        )


def filter_urls(
    pages: DataFrame, rules: Mapping[str, str], threshold: float = 0.5, url: str = "url"
) -> DataFrame:
    """Assign each URL a `verdict` by rule, falling back to a model trained on the matched URLs.

    Adds the columns of `apply_rules` and `UrlModel.score`, replacing any with the same names. The
    model blocks strictly above `threshold`, so ties and null or empty URLs are allowed. Duplicate
    rows get the same verdict, URLs are never truncated, and empty input returns no rows.
    """
    labelled_df = apply_rules(pages, rules, url)
    model_verdict = F.when(F.col("block_probability") > threshold, BLOCK).otherwise(
        ALLOW
    )
    scored_df = UrlModel.fit(labelled_df, url=url).score(labelled_df, url)
    return scored_df.withColumn("verdict", F.coalesce("verdict", model_verdict))


def _parse_rule(rule: str, verdict: str) -> list[str]:
    host, slash, path = rule.partition("/")
    return [f".{host.lower()}", slash + path, rule, verdict]


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _UPPER, _UPPER.lower())


def _normalize_url(url: str) -> Column:
    """Strip the URL's scheme and map its characters to the model alphabet."""
    text = F.regexp_replace(
        _ascii_lower(text_or_empty(url)), "^[a-z][a-z0-9+.-]*://", ""
    )
    return F.regexp_replace(
        F.regexp_replace(text, "[^ -~]", _OTHER), "[1-9]", "0"
    ).alias("address")


def _build_char_ngrams(order: int) -> Column:
    """Pad `address` with start and end markers and extract its n-grams of length `order + 1`."""
    padded = F.concat(F.lit(_START * order), "address", F.lit(_END))
    return F.regexp_extract_all(padded, F.lit(f"(?=(.{{{order + 1}}}))"), 1)


def _with_contexts(ngrams: DataFrame, order: int) -> DataFrame:
    """Explode each n-gram into one row per `context`, with its last character as `outcome`."""
    contexts = F.array(
        *(F.substring("gram", order + 1 - n, n) for n in range(order + 1))
    )
    outcome = F.substring("gram", -1, 1).alias("outcome")
    return ngrams.select("*", outcome, F.explode(contexts).alias("context"))


def _count_ngrams(examples: DataFrame, order: int) -> DataFrame:
    """Count each (`context`, `outcome`) pair in the `rejected` and `accepted` addresses."""
    ngram_counts = (
        examples.select("rejected", F.explode(_build_char_ngrams(order)).alias("gram"))
        .groupBy("gram")
        .agg(
            F.expr("count_if(rejected) AS rejected"),
            F.expr("count_if(NOT rejected) AS accepted"),
        )
    )
    return (
        _with_contexts(ngram_counts, order)
        .groupBy("context", "outcome")
        .agg(F.sum("rejected").alias("rejected"), F.sum("accepted").alias("accepted"))
    )
