"""Prevalence indicators: case definitions, targets and rate formatting.

Rates are always represented as two counts, ``cases`` and ``measured``. Unlike rates, counts are additive
across locations and periods, and they allow exact comparisons and rounding.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, format_string, lit, regexp_replace, when

from growthmart.functions.numeric import integer_divide


@dataclass(frozen=True)
class Indicator:
    """A prevalence indicator. A measurement counts as a case when ``comparison(score, cutoff)`` is true.

    ``target`` is the maximum acceptable prevalence in percent, and ``caption`` is the display name used in messages.
    """

    name: str
    caption: str
    score: str
    comparison: Callable[[Column, float], Column]
    cutoff: float
    target: float

    @property
    def cases(self) -> str:
        """Name of the column that counts this indicator's cases."""
        return f"{self.name}_cases"

    @property
    def measured(self) -> str:
        """Name of the column that counts the measurements with a score for this indicator."""
        return f"{self.name}_measured"

    @property
    def rate(self) -> str:
        """Name of the column that holds this indicator's prevalence."""
        return f"{self.name}_rate"

    def is_case(self) -> Column:
        """Check whether a cleaned measurement is a case. Returns null if the score is null."""
        return self.comparison(col(self.score), self.cutoff)

    def exact_target(self) -> Column:
        """Return the target as a decimal, since values like 7.3 have no exact floating-point representation."""
        return lit(str(self.target)).cast("decimal(9,6)")


STUNTING = Indicator("stunting", "stunting", "zs_tb_u", operator.lt, -2, target=16)
WASTING = Indicator("wasting", "Wasting", "zs_bb_tb", operator.lt, -2, target=7.3)
UNDERWEIGHT = Indicator(
    "underweight", "Underweight", "zs_bb_u", operator.lt, -2, target=13
)
OVERWEIGHT = Indicator("overweight", "Overweight", "zs_bb_u", operator.gt, 2, target=3)
INDICATORS = (STUNTING, WASTING, UNDERWEIGHT, OVERWEIGHT)

# Message templates for met and missed targets. The placeholders are caption, rate and target.
MET_MESSAGE = (
    "Target Terpenuhi: Angka %s %s di bawah batas aman %s%%. Lanjutkan upaya baik ini!"
)
MISSED_MESSAGE = "Di Luar Target: Angka %s %s melebihi batas aman %s%%. Perlu aksi pencegahan lebih kuat."


def excess_over_target(cases: Column, measured: Column, target: Column) -> Column:
    """Return a value with the same sign as the exact rate minus ``target``, or null if there are no measurements."""
    return when(measured > 0, cases * 100 - target * measured)


def format_percent_fixed(cases: Column, measured: Column) -> Column:
    """Format the rate with two decimals, rounding half up, e.g. ``12.50%``. Null if there are no measurements."""
    basis_points = when(
        measured > 0, integer_divide(cases * 20000 + measured, measured * 2)
    )
    return concat((basis_points / 100).cast("decimal(5,2)").cast("string"), lit("%"))


def format_percent_trimmed(cases: Column, measured: Column) -> Column:
    """Format the rate like `format_percent_fixed`, but without trailing decimal zeros: ``12.5%``, ``12%``."""
    return regexp_replace(format_percent_fixed(cases, measured), r"(\.00|0)%", "%")


def format_target_message(
    template: str, caption: Column, rate_text: Column, target: Column
) -> Column:
    """Render the `MET_MESSAGE` or `MISSED_MESSAGE` template."""
    target_text = regexp_replace(target.cast("string"), r"\.?0+$", "")
    return format_string(template, caption, rate_text, target_text)
