"""Gapless row numbers without the single-task bottleneck of an unpartitioned ``row_number``."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
    when,
)

from growthmart.functions.numeric import collection_literal
from growthmart.operators.sizing import (
    TASK_BYTES,
    estimate_size_bytes,
    get_shuffle_partitions,
)
from growthmart.sources.scratch import stage

# monotonically_increasing_id stores the row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33


def number_rows(
    rows: DataFrame, name: str, order_by: Sequence[str | Column] = (), after: int = 0
) -> DataFrame:
    """Prepend a bigint column of consecutive numbers from ``after + 1``, in ``order_by`` order if given.

    Each partition numbers its own rows, offset by the row counts of the preceding partitions. The rows
    are staged before counting, since a recomputed partition might otherwise contain different rows than
    were counted. Only one count per partition is collected to the driver.
    """
    if order_by:
        rows = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    staged = stage(rows.withColumn(name, monotonically_increasing_id()))
    partition_id = shiftright(name, _ROW_OFFSET_BITS).cast("int")
    row_offset = col(name).bitwiseAND(2**_ROW_OFFSET_BITS - 1)

    # A single file is a single partition, which needs no offset.
    sizes = (
        dict(staged.groupBy(partition_id).count().collect())
        if len(staged.inputFiles()) > 1
        else {}
    )
    start_ids = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=after + 1
    )
    row_number = (
        get(
            collection_literal(list(start_ids), "array<bigint>"),
            partition_id if sizes else 0,
        )
        + row_offset
    )
    return staged.select(row_number.alias(name), *rows.columns)


def sort_by_id(rows: DataFrame, id_col: str, ids_like: DataFrame) -> DataFrame:
    """Sort globally by the numeric ``id_col``, taking range partition bounds from the cheaper ``ids_like``.

    Spark's built-in sort would compute ``rows`` twice, the first time just to sample them.
    """
    num_partitions = min(
        get_shuffle_partitions(rows), estimate_size_bytes(ids_like) // TASK_BYTES + 1
    )
    bounds = (
        ids_like.approxQuantile(
            id_col,
            [i / num_partitions for i in range(1, num_partitions)],
            0.25 / num_partitions,
        )
        if num_partitions > 1
        else []
    )
    steps = lit([1 << power for power in reversed(range(num_partitions.bit_length()))])

    def bisect(partition_id: Column, step: Column) -> Column:
        bound = get(
            collection_literal(bounds, "array<double>"), partition_id + step - 1
        )
        return when(col(id_col) > bound, partition_id + step).otherwise(partition_id)

    repartitioned = rows.withColumn(
        "_part", aggregate(steps, lit(0), bisect)
    ).repartitionById(num_partitions, "_part")
    return repartitioned.sortWithinPartitions(id_col).drop("_part")
