"""Quality rules whose thresholds adapt to each language and source.

Typical values vary by group: German has long words, and code has many symbols. Each signal's
quartiles are therefore estimated from a per-group quantile sketch, and a document fails if it is an
outlier beyond the resulting Tukey fences. Unlike a percentile cutoff, fences reject nothing in a
fully clean group. They cannot detect a defect that affects more than a quarter of a source.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.checks import require_columns
from shoplens.llm.bloom import might_contain
from shoplens.llm.corpus import document_key, materialize
from shoplens.llm.quantile_sketches import estimate_quantiles, build_quantile_sketch
from shoplens.llm.text_statistics import compute_style_rates, text_counts


@dataclass(frozen=True)
class FenceMargins:
    """Minimum margins below and above a signal's quartiles; ``None`` leaves that side unbounded."""

    signal: str
    below: float | None = None
    above: float | None = None


@dataclass(frozen=True)
class QualityRules:
    """Quality filter settings. Fences lie ``spreads`` interquartile ranges outside the quartiles.

    A group with fewer than ``min_documents`` falls back to the merged sketch of its language, then
    to that of the whole corpus. Two base rules apply to all groups: a text needs at least
    ``min_words`` words, and at most ``max_repeat_percent`` percent of them may be in repeated runs.
    """

    fences: Sequence[FenceMargins] = (
        FenceMargins("word_length", below=1.5, above=1.5),
        FenceMargins("letters", below=0.15),
        FenceMargins("symbols", above=0.1),
        FenceMargins("capitals", above=0.2),
        FenceMargins("duplicate_lines", above=0.35),
        FenceMargins("repeated_words", above=0.35),
        FenceMargins("stutters", above=0.15),
    )
    spreads: float = 4.0
    min_documents: int = 200
    min_words: int = 50
    max_repeat_percent: int = 50


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, text counts, ``base_failed``, ``kept`` and ``broken_fences`` per row.

    Rows with null or duplicate ids are evaluated and counted like any other. A null language or
    source forms its own group. A null or empty text fails the base rules. Fences are inclusive.
    """
    return _compute_verdicts(docs, F.col("doc_id"), rules).select(
        F.col("key").alias("doc_id"), "counts.*", "base_failed", "kept", "broken_fences"
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, unchanged.

    Only rows that match a Bloom filter of the rejected keys are shuffled.
    """
    key = F.struct(document_key().alias("document"), "lang", "source")
    rejected_keys = materialize(
        _compute_verdicts(docs, key, rules).filter("NOT kept").select("key")
    )
    keyed_df = docs.select(key.alias("key"), F.struct("*").alias("row"))
    maybe_rejected = might_contain("key", rejected_keys)
    false_positives = keyed_df.filter(maybe_rejected).join(rejected_keys, "key", "anti")
    return keyed_df.filter(~maybe_rejected).union(false_positives).select("row.*")


def build_signal_sketches(
    counts_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Build a quantile sketch per ``origin`` (language and source) and ``signal``.

    Texts with no words are excluded.
    """
    rates = compute_style_rates(F.col("counts"))
    signals = [
        F.struct(
            F.lit(fence.signal).alias("signal"), rates[fence.signal].alias("value")
        )
        for fence in rules.fences
    ]
    signal_array = F.when(F.col("counts.n_words") > 0, F.array(*signals))
    return build_quantile_sketch(
        counts_df.select("origin", F.inline(signal_array)),
        ["origin", "signal"],
        "value",
    )


def compute_thresholds(
    sketches: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``limits`` per ``origin``: each signal's lower (``least``) and upper (``most``) bound.

    ``sketches`` may be a union of the sketches from several shards of a corpus.
    """
    sketches = sketches.withColumn("language", F.struct("origin.lang"))
    origin_limits = _compute_limits(sketches, ["origin", "language"], rules, "own")
    language_limits = _compute_limits(sketches, ["language"], rules, "pooled")
    corpus_limits = _compute_limits(sketches, [], rules, "whole").scalar()
    effective_limits = (
        F.when(F.col("own.n") >= rules.min_documents, F.col("own"))
        .when(F.col("pooled.n") >= rules.min_documents, F.col("pooled"))
        .otherwise(corpus_limits)
    )
    return origin_limits.join(language_limits, "language").select(
        "origin", effective_limits.alias("limits")
    )


def _compute_limits(
    sketches: DataFrame, group_cols: list[str], rules: QualityRules, output_col: str
) -> DataFrame:
    def compute_margin(min_margin: float | None) -> Column:
        scaled_iqr = (F.col("upper") - F.col("lower")) * rules.spreads
        return (
            F.lit(float("inf"))
            if min_margin is None
            else F.greatest(scaled_iqr, F.lit(min_margin))
        )

    def compute_bounds(fence: FenceMargins) -> Column:
        bounds = F.struct(
            (F.col("lower") - compute_margin(fence.below)).alias("least"),
            (F.col("upper") + compute_margin(fence.above)).alias("most"),
        )
        return F.max(F.when(F.col("signal") == fence.signal, bounds)).alias(
            fence.signal
        )

    quartiles = estimate_quantiles(
        sketches, [*group_cols, "signal"], {"lower": 0.25, "upper": 0.75}
    )
    limits = F.struct(F.max("n").alias("n"), *map(compute_bounds, rules.fences))
    return quartiles.groupBy(*group_cols).agg(limits.alias(output_col))


def _compute_verdicts(docs: DataFrame, key: Column, rules: QualityRules) -> DataFrame:
    """Check each row against the base rules and the limits of its origin.

    Spark broadcasts the materialized limits if they are small, and otherwise splits skewed origins
    in the join.
    """
    require_columns(docs, "doc_id", "text", "lang", "source")
    origin = F.struct("lang", "source").alias("origin")
    counts_df = materialize(
        docs.select(key.alias("key"), origin, text_counts("text").alias("counts"))
    )
    limits_df = materialize(
        compute_thresholds(
            materialize(build_signal_sketches(counts_df, rules)), rules
        ).hint("rebalance")
    )
    counts = F.col("counts")
    rates = compute_style_rates(counts)

    def flag_violation(signal: str) -> Column:
        bounds = F.col("limits")[signal]
        return F.when(~rates[signal].between(bounds["least"], bounds["most"]), signal)

    base_failed = (counts["n_words"] < rules.min_words) | (
        counts["n_repeat_words"] * 100 > counts["n_words"] * rules.max_repeat_percent
    )
    violations = F.concat_ws(
        ",", *[flag_violation(fence.signal) for fence in rules.fences]
    )
    passed = ~base_failed & (violations == "")
    return counts_df.join(limits_df, "origin", "left").withColumns(
        {"base_failed": base_failed, "kept": passed, "broken_fences": violations}
    )
