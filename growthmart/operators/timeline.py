"""Window functions over each key's preceding rows, for skewed keys too large for a single task."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    get,
    last,
    lit,
    max_by,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from growthmart.functions.numeric import collection_literal, signed_log
from growthmart.operators.joins import HotKeys

_SEGMENT = "_stretch"


class SkewAwareWindow:
    """Exact window functions over ``PARTITION BY key ORDER BY day, serial``, with hot keys split into segments.

    A regular key uses one window partition. A hot key's rows are range-partitioned into segments of roughly
    equal size and windowed separately; one aggregate row per segment then carries state to later segments.
    A segment boundary may fall within a day, so the split does not depend on how rows are distributed over time.

    All three columns must be non-null, and ``serial`` must be an integer that orders the rows within a day.
    The constructor scans ``rows`` to compute the boundaries. The instance can then be reused for any
    DataFrame with these columns.
    """

    def __init__(self, rows: DataFrame, key: str, day: str, serial: str) -> None:
        self.key = key
        self.order = (day, serial)
        hot_keys = HotKeys.measure(rows, [key])
        self._is_hot = hot_keys.pieces() > 1
        # Encode the sort order as one number. Collisions are harmless: tied rows land in the same segment.
        self._moment = unix_date(day) + signed_log(col(serial)) / 100
        self._cuts: list[float] = []
        if num_segments := hot_keys.total_pieces:
            sort_keys = rows.filter(self._is_hot).select(self._moment.alias("moment"))
            self._cuts = sort_keys.approxQuantile(
                "moment",
                [i / num_segments for i in range(1, num_segments)],
                0.1 / num_segments,
            )

    def with_previous(self, rows: DataFrame, **values: Column) -> DataFrame:
        """Add one column per keyword argument, holding the last non-null value in the key's preceding rows."""
        return self._look_back(
            rows,
            values,
            running=lambda value: last(value, ignorenulls=True),
            summary=lambda value: max_by(
                value, when(value.isNotNull(), struct(*self.order))
            ),
            combine=coalesce,
        )

    def with_count_before(self, rows: DataFrame, **conditions: Column) -> DataFrame:
        """Add one column per keyword argument, counting the key's preceding rows that meet the condition."""
        return self._look_back(
            rows,
            {name: condition.cast("bigint") for name, condition in conditions.items()},
            running=F.sum,
            summary=F.sum,
            combine=lambda *counts: sum(zeroifnull(count) for count in counts),
        )

    def _look_back(
        self,
        rows: DataFrame,
        values: dict[str, Column],
        running: Callable[[Column], Column],
        summary: Callable[[Column], Column],
        combine: Callable[..., Column],
    ) -> DataFrame:
        preceding_frame = Window.rowsBetween(Window.unboundedPreceding, -1)
        row_window = preceding_frame.partitionBy(self.key, _SEGMENT).orderBy(
            *self.order
        )
        segment_window = preceding_frame.partitionBy(self.key).orderBy(_SEGMENT)

        segmented = rows.withColumns({_SEGMENT: self._stretch(), **values})
        partial_results = segmented.withColumns(
            {name: running(col(name)).over(row_window) for name in values}
        )
        if not self._cuts:
            return partial_results.select(
                *rows.columns, *[combine(col(name)).alias(name) for name in values]
            )
        prefix_aggregates = (
            segmented.filter(self._is_hot)
            .groupBy(self.key, _SEGMENT)
            .agg(*[summary(col(name)).alias(name) for name in values])
            .select(
                self.key,
                _SEGMENT,
                *[running(col(n)).over(segment_window).alias(f"_{n}") for n in values],
            )
        )
        return partial_results.join(
            prefix_aggregates, [self.key, _SEGMENT], "left"
        ).select(
            *rows.columns,
            *[combine(col(name), col(f"_{name}")).alias(name) for name in values],
        )

    def _stretch(self) -> Column:
        """Return the row's segment index: a binary search over the boundaries for hot keys, 0 otherwise."""
        if not self._cuts:
            return lit(0)
        boundaries = collection_literal(sorted(self._cuts), "array<double>")
        steps = lit([2**bit for bit in reversed(range(len(self._cuts).bit_length()))])

        def search_step(index: Column, step: Column) -> Column:
            return when(
                get(boundaries, index + step - 1) < self._moment, index + step
            ).otherwise(index)

        return when(self._is_hot, aggregate(steps, lit(0), search_step)).otherwise(0)
