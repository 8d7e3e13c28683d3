"""Incrementally refresh published facts by rewriting only the month partitions with new rows."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from growthmart.functions.numeric import percent
from growthmart.functions.periods import date_literal, month_start
from growthmart.plans.facts import join_children, read_measurements
from growthmart.plans.loading.register import highest_id, get_max_ids
from growthmart.plans.refresh.cleaning import clean_measurements
from growthmart.plans.tallies import unpivot_indicators, aggregate_counts
from growthmart.schemas import MONTH, SCORE_COLUMNS, MEASUREMENT_DATE
from growthmart.session import run_concurrently
from growthmart.sources.scratch import stage, staging_scope
from growthmart.sources.updatable import MonthlyTable
from growthmart.sources.zone import Commit, Zone

FACTS_TABLE = "monthly_facts"


class _HighWaterMark(NamedTuple):
    """The store's high-water mark at the time facts were written, persisted in that commit's label.

    Loads are append-only and assign ids above each table's maximum. Until a table is replaced, the max ids
    therefore identify exactly which facts are new, and subsequent commits identify the corrected months.
    ``first_orphan`` is the lowest child id, if known, that a measurement referenced beyond the max child id.
    """

    commits: int
    last_replaced: int
    last_child: int
    last_measurement: int
    first_orphan: int | None = None

    @classmethod
    def of_store(
        cls, store: Zone, previous_mark: _HighWaterMark | None
    ) -> _HighWaterMark:
        """Compute the store's current high-water mark.

        Loads and corrections add no orphans, so the orphan scan happens only on the first run and after a replacement.
        """
        tables = ("balita", "pengukuran")
        commit_count = len(store.commits())
        last_replaced = max(map(store.last_replaced, tables))
        if previous_mark and previous_mark.last_replaced == last_replaced:
            return cls(
                commit_count,
                last_replaced,
                *get_max_ids(store, tables).values(),
                previous_mark.first_orphan,
            )
        max_child_id = highest_id(store, "balita")
        orphan_id = when(col("balita_id") > max_child_id, col("balita_id"))
        max_measurement_id, min_orphan_id = (
            store.read("pengukuran")
            .agg(F.max("pengukuran_id"), F.min(orphan_id))
            .first()
        )
        return cls(
            commit_count,
            last_replaced,
            max_child_id,
            max_measurement_id or 0,
            min_orphan_id,
        )

    @classmethod
    def of_commit(cls, commit: Commit) -> _HighWaterMark:
        return cls(*map(int, commit.label.split("_")[1:]))

    def label(self, step: str) -> str:
        return "_".join([step, *[str(value) for value in self if value is not None]])

    def precedes(self, current_mark: _HighWaterMark) -> Column:
        """Return a predicate for facts added after this mark, including orphan measurements matched by a new child.

        Until child ids reach the first orphan, it uses only the measurement id, so pushdown can skip all old rows.
        """
        is_new = col("pengukuran_id") > self.last_measurement
        if (
            self.first_orphan is not None
            and current_mark.last_child < self.first_orphan
        ):
            return is_new
        return is_new | (col("balita_id") > self.last_child)


def publish_if_needed(store: Zone, mart: Zone) -> dict[str, int]:
    """Publish all facts by month if ``mart`` is empty or a table was replaced; otherwise rewrite corrected months.

    Returns the max ids of the store's child and measurement tables, keyed by table name.
    """
    store = store.snapshot()
    mart_commits = mart.commits()
    previous_mark = _HighWaterMark.of_commit(mart_commits[-1]) if mart_commits else None
    current_mark = _HighWaterMark.of_store(store, previous_mark)
    if (
        previous_mark is None
        or previous_mark.last_replaced != current_mark.last_replaced
    ):
        with mart.begin(current_mark.label("published")) as commit:
            commit.replace(
                FACTS_TABLE,
                _build_facts(read_measurements(store), store),
                partition_by=MONTH,
            )
    elif months := store.amended_months("pengukuran", previous_mark.commits) - {None}:
        corrected = clean_measurements(store.read("pengukuran", months)).filter(
            ~previous_mark.precedes(current_mark)
        )
        with mart.begin(
            previous_mark._replace(commits=current_mark.commits).label("corrected")
        ) as commit:
            MonthlyTable(mart, FACTS_TABLE).replace_months(
                commit, _build_facts(corrected, store), months
            )
    return {
        "balita": current_mark.last_child,
        "pengukuran": current_mark.last_measurement,
    }


@staging_scope()
def refresh(store: Zone, mart: Zone) -> DataFrame:
    """Rewrite the months with new facts since ``mart`` was last written, and return the `compute_restatements` output.

    If the store hasn't changed since the last refresh, nothing is written and the previous restatements are returned.
    """
    store = store.snapshot()
    last_commit = mart.commits()[-1]
    previous_mark = _HighWaterMark.of_commit(last_commit)
    current_mark = _HighWaterMark.of_store(store, previous_mark)
    label = current_mark.label("refreshed")
    if last_commit.label == label:
        return last_commit.added("restatements")
    new_facts = stage(
        _build_facts(
            read_measurements(store).filter(previous_mark.precedes(current_mark)), store
        )
    )

    # Collect one value per calendar month so that a literal filter can prune all other partitions.
    months = [
        date_literal(row[MONTH]) for row in new_facts.select(MONTH).distinct().collect()
    ]
    facts_table = MonthlyTable(mart, FACTS_TABLE)
    existing_facts = facts_table.read().filter(col(MONTH).isin(months))
    with mart.begin(label) as commit:
        run_concurrently(
            store.spark,
            partial(
                facts_table.replace_months,
                commit,
                existing_facts.unionByName(new_facts),
            ),
            partial(
                commit.append,
                "restatements",
                compute_restatements(existing_facts, new_facts),
            ),
        )
    return commit.added("restatements")


def compute_restatements(existing_facts: DataFrame, new_facts: DataFrame) -> DataFrame:
    """Return the number of new facts and the rate before and after adding them, per month and indicator."""
    facts = existing_facts.withColumn("is_old", lit(1)).unionByName(
        new_facts.withColumn("is_old", lit(0))
    )
    is_old = col("is_old")
    return (
        unpivot_indicators(
            aggregate_counts(facts, MONTH, "is_old"), MONTH, "is_old", "facts"
        )
        .groupBy(MONTH, "indicator")
        .agg(
            F.sum((1 - is_old) * col("facts")).alias("facts_added"),
            percent(
                F.sum(is_old * col("cases")), F.sum(is_old * col("measured"))
            ).alias("rate_before"),
            percent(F.sum("cases"), F.sum("measured")).alias("rate_after"),
        )
    )


def _build_facts(measurements: DataFrame, store: Zone) -> DataFrame:
    scores = measurements.select(
        "pengukuran_id", "balita_id", MEASUREMENT_DATE, *SCORE_COLUMNS
    )
    return join_children(scores, store.read("balita"), "lokasi_id").withColumn(
        MONTH, month_start()
    )
