"""Order-dependent operations that avoid shuffling a whole group into a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from marketloom.functions.numeric import null_to_zero
from marketloom.sources.workspace import checkpoint

_PARTITION_COL = "_part"

# monotonically_increasing_id() stores a row's index within its partition in this many low bits.
_ROW_INDEX_BITS = 33


def first_per_key(
    df: DataFrame, key: str, order_by: str, columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` from the row with the lowest ``order_by`` per key, including null values.

    ``order_by`` must be unique within a key. Partial aggregation keeps one row per key in each task
    before the shuffle, and using one aggregate per column lets Spark prune unused columns.
    """
    return df.groupBy(key).agg(
        *[min_by(name, order_by).alias(name) for name in columns]
    )


def top_n_per_group(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit within each task before the shuffle (for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so a large group is never shuffled in full.
    """
    row_number = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    totals: Mapping[str, Column],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add the cumulative sums of ``totals`` within each group, including the current row.

    A plain window would sort a whole group, or the whole table, in one task. Instead, the rows are
    range-partitioned, summed within each partition and offset by the totals of earlier partitions.
    ``order_by`` must be unique within a group.
    """
    # Range bounds are sampled, so checkpoint to give both downstream reads the same partitions.
    partitioned_df = checkpoint(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            _PARTITION_COL, spark_partition_id()
        )
    )
    running_window = (
        Window.partitionBy(_PARTITION_COL, *group_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_sums = {
        name: null_to_zero(F.sum(value).over(running_window))
        for name, value in totals.items()
    }
    return _add_partition_offsets(partitioned_df, local_sums, totals, group_by)


def with_row_number(
    df: DataFrame, col_name: str, order_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Add a consecutive, zero-based row number. Without ``order_by``, the input is not shuffled."""
    if order_by:
        df = df.orderBy(*order_by)
    local_index = monotonically_increasing_id().bitwiseAND((1 << _ROW_INDEX_BITS) - 1)
    # A retried task may see its rows in a different order, so checkpoint the indices before use.
    indexed_df = checkpoint(
        df.withColumns({_PARTITION_COL: spark_partition_id(), "_place": local_index})
    )
    return _add_partition_offsets(
        indexed_df, {col_name: col("_place")}, {col_name: lit(1)}, ()
    ).drop("_place")


def _add_partition_offsets(
    df: DataFrame,
    local_values: Mapping[str, Column],
    totals: Mapping[str, Column],
    group_by: Sequence[str],
) -> DataFrame:
    """Add each ``local_values`` column, offset by its group's total over all earlier partitions."""
    if df.rdd.getNumPartitions() <= 1:
        return df.withColumns(local_values).drop(_PARTITION_COL)
    df = df.withColumn("_group", struct(lit(0), *group_by))
    preceding_window = (
        Window.partitionBy("_group")
        .orderBy(_PARTITION_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        df.groupBy(_PARTITION_COL, "_group")
        .agg(*[F.sum(value).alias(name) for name, value in totals.items()])
        .select(
            _PARTITION_COL,
            "_group",
            count("*").over(preceding_window).alias("_earlier_parts"),
            struct(
                [F.sum(name).over(preceding_window).alias(name) for name in totals]
            ).alias("_carried"),
        )
        .filter(col("_earlier_parts") > 0)
        .drop("_earlier_parts")
    )
    # Only a partition's first group can start in an earlier partition, so at most one row per
    # partition is broadcast.
    return (
        df.withColumns(local_values)
        .join(broadcast(offsets), [_PARTITION_COL, "_group"], "left")
        .withColumns(
            {
                name: col(name) + null_to_zero(col("_carried")[name])
                for name in local_values
            }
        )
        .drop(_PARTITION_COL, "_group", "_carried")
    )
