"""Read the facts used by every report: valid, cleaned measurements of children that exist in the store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthmart.functions.periods import ALL_TIME, Period
from growthmart.operators.joins import skew_aware_join
from growthmart.plans.refresh import cleaning
from growthmart.schemas import MEASUREMENT_DATE
from growthmart.sources.zone import Zone


def join_children(
    df: DataFrame,
    children: DataFrame,
    *child_columns: str,
    spread_by: str = "pengukuran_id",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Keep rows (usually measurements) that have a matching child and add ``child_columns``. See `skew_aware_join`."""
    child_lookup = children.select("balita_id", *child_columns)
    how = "inner" if child_columns else "left_semi"
    return skew_aware_join(
        df,
        child_lookup,
        ["balita_id"],
        how,
        spread_by=[spread_by],
        unique=True,
        keys_like=keys_like,
    )


def read_measurements(store: Zone, period: Period = ALL_TIME) -> DataFrame:
    """Read the period's valid, cleaned measurements, including those with no matching child."""
    return cleaning.clean_measurements(
        store.read("pengukuran", period.months()).filter(period.holds())
    )


def read_facts(
    store: Zone, *child_columns: str, period: Period = ALL_TIME
) -> DataFrame:
    """Read the period's facts, joined with the uncleaned ``child_columns`` from the child table."""
    return join_children(
        read_measurements(store, period), store.read("balita"), *child_columns
    )


def read_locations(store: Zone) -> DataFrame:
    """Read the health posts and clean their location names."""
    return cleaning.clean_locations(store.read("lokasi"))


def get_latest_month(
    facts: DataFrame, date_column: str = MEASUREMENT_DATE
) -> Period | None:
    """Return the latest calendar month in ``facts``, or ``None`` if there is none."""
    year, month = facts.agg(
        F.year(F.max(date_column)), F.month(F.max(date_column))
    ).first()
    return Period(year, month) if month else None


def resolve_period(
    store: Zone, year: int | None, month: int | None, latest: bool
) -> Period:
    """Return the requested period or, if ``latest`` is set, the latest month with facts (within ``year`` if given)."""
    return (
        latest and get_latest_month(read_facts(store, period=Period(year)))
    ) or Period(year, month)
