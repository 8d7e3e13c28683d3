"""Document quality rules with cutoffs calibrated to bound the false rejection rate.

Labelled documents are split into training and holdout sets. In each stratum (language, by default), a
cutoff for every rule is fitted on the training set. The cutoffs are then tested jointly on the holdout
with an exact binomial test, relaxed by progressively smaller margins. Testing stops at the first failure,
which corrects for testing multiple margins, and the risk is divided among the strata (Bonferroni). The
guarantee therefore holds for all rules and strata simultaneously. This follows Angelopoulos et al.,
"Learn then Test" (2021).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    ceil,
    coalesce,
    col,
    concat_ws,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from growthmart.llm.binomial import binomial_cdf, clopper_pearson_upper_bound
from growthmart.llm.text_counts import with_text_counts
from growthmart.operators.joins import join_on_keys, skew_aware_join
from growthmart.operators.sizing import fits_broadcast
from growthmart.sources.scratch import stage


@dataclass(frozen=True)
class QualityRule:
    """Rejects a document if the ratio of count columns ``part / whole`` exceeds a cutoff (a multiple of ``step``)."""

    name: str
    part: str
    whole: str
    step: float


RULES = (
    QualityRule("symbols", "n_symbols", "n_words", 0.01),
    QualityRule("capitals", "n_capitals", "word_chars", 0.01),
    QualityRule("digits", "n_digits", "word_chars", 0.01),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", 0.01),
    QualityRule("repeated_words", "n_repeat_words", "n_words", 0.01),
    QualityRule("long_words", "word_chars", "n_words", 0.1),
    QualityRule("short_words", "n_words", "word_chars", 0.01),
)
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Cutoffs are below this many steps, so larger ratios can be clamped to it.
MAX_STEPS = 256
FIT_PERCENT = 30
# Rejecting 1% of good documents is only worthwhile if this percentage of bad documents is also rejected.
FALSE_REJECTION_COST = 4
# Minimum net gain to enable a rule, as a fraction of bad documents. Smaller gains are mostly noise
# and add false rejections.
MIN_GAIN = 0.02

_CERTIFICATION_SCHEMA = (
    "stratum string, margin int, good long, rejected long, bound double"
)


def fails_base_rules() -> Column:
    """Return a predicate on text counts that flags documents too short or repetitive to keep, regardless of labels."""
    word_count = col("n_words")
    return (word_count < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * word_count
    )


def measure(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Return each row's id, stratum, text counts and text hash for `calibrate_cutoffs` and `with_quality_flags`."""
    return with_text_counts(
        docs.select("doc_id", stratum, xxhash64("text").alias("text_hash"), "text")
    ).drop("text")


def calibrate_cutoffs(
    counts_df: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    risk: float = 0.05,
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Calibrate each stratum's cutoffs using all ``labels`` (``doc_id``, and ``quality``: 1 good, 0 bad).

    With probability at least ``1 - risk``, in every stratum the combined rules reject at most
    ``max_false_rejection`` of the good documents that pass the base rules. Among the margins certified on
    the holdout, the one with the lowest weighted error is selected, so the false rejection budget is only
    spent where it removes bad documents.

    Returns one row per ``stratum`` with ``cutoffs`` (in steps, per rule; null for a disabled rule), the
    number of ``good`` holdout documents, how many of those were ``rejected``, and the exact upper ``bound``
    on that rate. Strata with too few labels to establish the guarantee are omitted. Null is a valid stratum,
    labels other than 0 and 1 are ignored, and duplicate texts count once because they aren't independent samples.
    """
    valid_labels = labels.filter(col("quality").isin(0, 1)).select(
        "doc_id", (col("quality") == 1).alias("good")
    )
    eligible = counts_df.filter(~fails_base_rules()).select(
        "doc_id",
        "text_hash",
        col(stratum).cast("string").alias("stratum"),
        _quantize_ratios(rules).alias("steps"),
    )
    examples = stage(
        eligible.join(valid_labels.distinct(), "doc_id").drop("doc_id").distinct()
    )
    is_training = pmod("text_hash", lit(100)) < FIT_PERCENT

    rule_steps = examples.filter(is_training).select(
        "stratum", "good", posexplode("steps").alias("rule", "step")
    )
    histograms = (
        rule_steps.groupBy("stratum", "good", "rule", "step").count().groupBy("stratum")
    )
    candidate_cutoffs = stage(
        histograms.applyInArrow(_fit_cutoffs, "stratum string, cutoffs array<int>")
    )
    stratum_risk = risk / max(candidate_cutoffs.count(), 1)

    holdout = skew_aware_join(
        examples.filter(~is_training),
        candidate_cutoffs,
        ["stratum"],
        spread_by=["text_hash"],
        null_safe=True,
    )
    max_excess = greatest(array_max(_excess_over_cutoffs()), lit(0)).alias("step")
    histograms = (
        holdout.groupBy("stratum", "good", max_excess).count().groupBy("stratum")
    )
    certified_margins = histograms.applyInArrow(
        lambda tally: _certify_margin(tally, max_false_rejection, stratum_risk),
        _CERTIFICATION_SCHEMA,
    )
    relaxed_cutoffs = transform("cutoffs", lambda cutoff: cutoff + col("margin")).alias(
        "cutoffs"
    )
    calibrated = join_on_keys(
        candidate_cutoffs, certified_margins, ["stratum"], null_safe=True
    )
    return stage(
        calibrated.select("stratum", relaxed_cutoffs, "good", "rejected", "bound")
    )


def with_quality_flags(
    counts_df: DataFrame,
    cutoffs: DataFrame,
    stratum: str = "lang",
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Add or replace ``base_failed``, ``failed_rules`` (comma-separated names) and ``kept`` based on text counts.

    A ratio equal to its cutoff passes. Strata without cutoffs are checked against the base rules only, which
    null and empty texts fail. Each row is evaluated independently, including duplicates and rows with null ids.
    """
    flagged = _apply_rules(counts_df, struct("*"), cutoffs, stratum, rules)
    row = col("row")
    for name in ("base_failed", "failed_rules", "kept"):
        row = row.withField(name, col(name))
    return flagged.select(row.alias("row")).select("row.*")


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, stratum: str = "lang"
) -> DataFrame:
    """Calibrate on the labelled subset of ``docs`` and return the rows that pass `with_quality_flags`, unchanged.

    Text counts are recomputed for filtering rather than joined back, to avoid shuffling the text.
    """
    calibration_docs = (
        docs.join(labels.select("doc_id"), "doc_id", "left_semi")
        if fits_broadcast(labels)
        else docs
    )
    cutoffs = calibrate_cutoffs(measure(calibration_docs, stratum), labels, stratum)
    counts_df = with_text_counts(
        docs.select(struct("*").alias("row"), stratum), "row.text"
    )
    return (
        _apply_rules(counts_df, col("row"), cutoffs, stratum, RULES)
        .filter("kept")
        .select("row.*")
    )


def _apply_rules(
    counts_df: DataFrame,
    row: Column,
    cutoffs: DataFrame,
    stratum: str,
    rules: Sequence[QualityRule],
) -> DataFrame:
    quantized = counts_df.select(
        row.alias("row"),
        col(stratum).cast("string").alias("stratum"),
        _quantize_ratios(rules).alias("steps"),
        fails_base_rules().alias("base_failed"),
    )
    stratum_cutoffs = cutoffs.select("stratum", "cutoffs")
    joined = skew_aware_join(
        quantized,
        stratum_cutoffs,
        ["stratum"],
        "left",
        spread_by=["row.doc_id", "steps"],
        null_safe=True,
    )
    failed_names = zip_with(
        _excess_over_cutoffs(),
        lit([rule.name for rule in rules]),
        lambda excess, name: when(excess > 0, name),
    )
    failed_rules = concat_ws(",", failed_names)
    return joined.withColumns(
        {
            "failed_rules": failed_rules,
            "kept": ~col("base_failed") & (failed_rules == ""),
        }
    )


def _quantize_ratios(rules: Sequence[QualityRule]) -> Column:
    """Convert each rule's ratio to a number of steps, rounded up. Texts with no words get 0."""
    ratios = [
        coalesce(try_divide(col(rule.part) * (1 / rule.step), rule.whole), lit(0))
        for rule in rules
    ]
    return array(*[least(ceil(ratio), lit(MAX_STEPS)).cast("int") for ratio in ratios])


def _excess_over_cutoffs() -> Column:
    return zip_with("steps", "cutoffs", lambda step, cutoff: step - cutoff)


def _tail_counts(tally: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Count the good and bad documents above each step, from -1 (all of them) to `MAX_STEPS` (none)."""
    steps, counts, is_good = (
        tally[name].to_numpy() for name in ("step", "count", "good")
    )
    histograms = [
        np.bincount(steps[mask], counts[mask], MAX_STEPS + 2)
        for mask in (is_good, ~is_good)
    ]
    return tuple(
        np.cumsum(histogram[::-1])[::-1].astype(np.int64) for histogram in histograms
    )


def _cutoff_gains(good_counts: np.ndarray, bad_counts: np.ndarray) -> np.ndarray:
    """Compute the net gain of a cutoff at each step, using rates so that class imbalance has no effect."""
    return bad_counts[1:] / max(bad_counts[0], 1) - FALSE_REJECTION_COST * good_counts[
        1:
    ] / max(good_counts[0], 1)


def _fit_cutoffs(tally: pa.Table) -> pa.Table:
    """Select the median of the highest-gain cutoffs for each rule, or null if the gain is below `MIN_GAIN`."""
    cutoffs, rule_ids = [], tally["rule"].to_numpy()
    for rule_id in np.unique(rule_ids):
        gains = _cutoff_gains(*_tail_counts(tally.filter(rule_ids == rule_id)))
        best_cutoffs = np.flatnonzero(gains == gains.max())
        cutoffs.append(
            int(best_cutoffs[len(best_cutoffs) // 2])
            if gains.max() >= MIN_GAIN
            else None
        )
    return pa.table(
        {
            "stratum": tally["stratum"][:1],
            "cutoffs": pa.array([cutoffs], pa.list_(pa.int32())),
        }
    )


def _certify_margin(tally: pa.Table, max_rate: float, risk: float) -> pa.Table:
    """Decrease the margin until the holdout test fails, and return the passing margin with the highest gain.

    Ties go to the largest margin.
    """
    good_counts, bad_counts = _tail_counts(tally)
    trials = int(good_counts[0])
    rejected = good_counts[1:].tolist()
    gains = _cutoff_gains(good_counts, bad_counts)
    best_margin = None
    for margin in range(MAX_STEPS, -1, -1):
        if binomial_cdf(rejected[margin], trials, max_rate) > risk:
            break
        if best_margin is None or gains[margin] > gains[best_margin]:
            best_margin = margin
    margins = [] if best_margin is None else [best_margin]
    return pa.table(
        {
            "stratum": tally["stratum"][: len(margins)],
            "margin": pa.array(margins, pa.int32()),
            "good": pa.array([trials] * len(margins), pa.int64()),
            "rejected": pa.array([rejected[margin] for margin in margins], pa.int64()),
            "bound": pa.array(
                [
                    clopper_pearson_upper_bound(rejected[margin], trials, risk)
                    for margin in margins
                ],
                pa.float64(),
            ),
        }
    )
