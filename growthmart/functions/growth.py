"""Column expressions for child growth measurements: validity checks, status classification and case counts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, datediff, floor, lit, when

from growthmart.functions.numeric import is_recorded, null_if_nan
from growthmart.functions.text import null_if_missing
from growthmart.schemas import SCORE_COLUMN_BY_INDEX, MEASUREMENT_DATE

# Status bands per growth index, mapping each band's inclusive lower z-score bound to its official label.
BANDS = {
    "bb_u": {
        -9999: "Berat Badan Sangat Kurang",
        -3: "Berat Badan Kurang",
        -2: "Berat Badan Normal",
        1: "Risiko Lebih",
    },
    "tb_u": {
        -9999: "Sangat Pendek",
        -3: "Pendek",
        -2: "Normal",
        2: "Tinggi",
    },
    "bb_tb": {
        -9999: "Gizi Buruk",
        -3: "Gizi Kurang",
        -2: "Gizi Baik",
        1: "Berisiko Gizi Lebih",
        2: "Gizi Lebih",
        3: "Obesitas",
    },
}
BANDS_UPPER_BOUND = 9999

# Inclusive z-score ranges that don't count as a case. These differ from the band boundaries.
HEALTHY_RANGES = {"zs_bb_u": (-2, 1), "zs_tb_u": (-2, 3), "zs_bb_tb": (-2, 1)}

# Z-scores whose absolute value exceeds this are treated as data entry errors.
MAX_PLAUSIBLE_Z_SCORE = 6

DAYS_PER_MONTH = 30.4375
UNDER_FIVE_MONTHS = 60


def classify(
    score: Column,
    bands: Mapping[float, str | int],
    upper_bound: float = BANDS_UPPER_BOUND,
) -> Column:
    """Return the label of the band containing ``score``. Each band ends just below the next band's lower bound.

    Returns null if the score is null, NaN, below the first band, or at or above ``upper_bound``.
    """
    label = when(score >= upper_bound, lit(None))
    for lower_bound in sorted(bands, reverse=True):
        label = label.when(score >= lower_bound, bands[lower_bound])
    return label


def classify_z_score(growth_index: str) -> Column:
    """Return the status band label for a growth index's z-score."""
    return classify(col(SCORE_COLUMN_BY_INDEX[growth_index]), BANDS[growth_index])


def status_label(growth_index: str) -> Column:
    """Return the staff-entered label, even if it contradicts the z-score, falling back to the z-score's band."""
    return coalesce(null_if_missing(col(growth_index)), classify_z_score(growth_index))


def case_count() -> Column:
    """Count how many of the three z-scores are outside their healthy range (``jumlahkasus``), ignoring missing ones."""
    case_flags = [
        ~null_if_nan(col(score_col)).between(*bounds)
        for score_col, bounds in HEALTHY_RANGES.items()
    ]
    return sum(when(is_case, 1).otherwise(0) for is_case in case_flags)


def is_valid_measurement() -> Column:
    """Check whether a measurement has the date, weight and height required for reporting."""
    return (
        col(MEASUREMENT_DATE).isNotNull()
        & is_recorded(col("berat"))
        & is_recorded(col("tinggi"))
    )


def is_plausible(score: Column) -> Column:
    """Check whether a z-score is biologically plausible. Returns null for a null score."""
    return score.between(-MAX_PLAUSIBLE_Z_SCORE, MAX_PLAUSIBLE_Z_SCORE)


def age_in_days() -> Column:
    """Return the child's age in days on the measurement date."""
    return datediff(MEASUREMENT_DATE, "tgl_lahir")


def age_in_months() -> Column:
    """Return the child's age in completed months on the measurement date, using the average month length."""
    return floor(age_in_days() / DAYS_PER_MONTH).cast("int")


def normalize_sex() -> Column:
    """Normalize ``jk`` to uppercase ``L`` (male) or ``P`` (female). Any other value becomes null."""
    return when(col("jk").isin("L", "l"), "L").when(col("jk").isin("P", "p"), "P")
