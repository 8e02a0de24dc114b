"""Joins and unions that tolerate data skew."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest


def join_lookup(
    df: DataFrame, lookup: DataFrame, key: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a DataFrame with a possibly skewed join key to a lookup table with one row per key.

    Adaptive query execution (AQE) splits a skewed join partition across tasks, but only if no other
    operator shares the join's partitioning. If the lookup was just grouped by the key, or the result
    is grouped by it next, all rows of a hot key would end up in one task. This join prevents that
    reuse of its partitioning. A lookup that Spark measures to be small is broadcast as usual.
    """
    key_cols = [key] if isinstance(key, str) else key
    # Replace each key with an equivalent expression to hide the partitioning from the planner.
    opaque_keys = {name: greatest(name, name) for name in key_cols}
    return df.join(lookup.withColumns(opaque_keys), key_cols, how).withColumns(
        opaque_keys
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null.

    A union followed by a group-by replaces a chain of outer joins with a single shuffle, and the
    rows of a hot key are partially aggregated before that shuffle.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
