"""Data quality checks on the feature tables' inputs, and reports of excluded records."""

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    min_by,
    posexplode,
    raise_error,
    struct,
    when,
)

from marketloom.concurrency import run_concurrently
from marketloom.functions.clock import days_between
from marketloom.functions.delivery import (
    CARRIER_TIME_COL,
    DELIVERY_TIME_COL,
    ESTIMATED_DELIVERY_COL,
    PURCHASE_TIME_COL,
    has_duration_timestamps,
    is_delivered,
)
from marketloom.functions.numeric import sum_money, null_to_zero
from marketloom.operators.joins import union_by_name
from marketloom.sources import schemas
from marketloom.sources.dataset import Dataset
from marketloom.sources.schemas import ROW_NUMBER_COL, TABLES, DatasetError
from marketloom.sources.workspace import create_small_dataframe

_ZIP_PREFIX = (schemas.GEOLOCATION, "geolocation_zip_code_prefix")

# Maps each (table, column) key to the foreign keys that reference it.
KEY_RELATIONSHIPS: Mapping[tuple[str, str], tuple[tuple[str, str], ...]] = {
    (schemas.ORDERS, "order_id"): (
        (schemas.ITEMS, "order_id"),
        (schemas.REVIEWS, "order_id"),
    ),
    (schemas.REVIEWS, "review_id"): (),
    (schemas.PRODUCTS, "product_id"): ((schemas.ITEMS, "product_id"),),
    (schemas.SELLERS, "seller_id"): ((schemas.ITEMS, "seller_id"),),
    (schemas.CUSTOMERS, "customer_id"): ((schemas.ORDERS, "customer_id"),),
    (schemas.TRANSLATIONS, "product_category_name"): (
        (schemas.PRODUCTS, "product_category_name"),
    ),
    _ZIP_PREFIX: (
        (schemas.SELLERS, "seller_zip_code_prefix"),
        (schemas.CUSTOMERS, "customer_zip_code_prefix"),
    ),
}

# Maps each ordering violation to a timestamp column and the column it must not precede.
_TIMESTAMP_ORDER_CHECKS = {
    "carrier_before_purchase": (CARRIER_TIME_COL, PURCHASE_TIME_COL),
    "delivery_before_purchase": (DELIVERY_TIME_COL, PURCHASE_TIME_COL),
    "delivery_before_carrier": (DELIVERY_TIME_COL, CARRIER_TIME_COL),
    "estimate_before_purchase": (ESTIMATED_DELIVERY_COL, PURCHASE_TIME_COL),
}


def validate_schemas(
    data: Dataset,
    tables: Iterable[str] = schemas.CORE_TABLES,
    optional_too: bool = True,
) -> None:
    """Raise :class:`DatasetError` unless each table has its declared columns and types.

    Args:
        optional_too: Whether to also require optional columns, which the feature tables do not need.
    """
    checks = [
        partial(_find_schema_errors, data, table, optional_too) for table in tables
    ]
    errors = [
        error
        for table_errors in run_concurrently(SparkSession.active(), checks)
        for error in table_errors
    ]
    if errors:
        raise DatasetError("; ".join(errors))


def validate_keys(data: Dataset, tables: Iterable[str] = schemas.CORE_TABLES) -> None:
    """Raise :class:`DatasetError` if a required key is null or a primary key has duplicates."""
    key_dfs = []
    for table in tables:
        spec, df = TABLES[table], data[table]
        for name in spec.never_null:
            rows_to_check = (
                df if name == spec.primary_key else df.filter(col(name).isNull())
            )
            label = lit(f"{table}.{name}")
            value = col(name).cast("string")
            key_dfs.append(
                rows_to_check.select(label.alias("key"), value.alias("value"))
            )
    if not key_dfs:
        return
    violations = (
        union_by_name(key_dfs)
        .groupBy("key", "value")
        .count()
        .filter(col("value").isNull() | (col("count") > 1))
        .groupBy("key", when(col("value").isNull(), "null").otherwise("repeated"))
        .agg(F.sum("count"))
        .collect()
    )
    if violations:
        errors = (
            f"{key} is {violation} in {count} rows"
            for key, violation, count in sorted(violations)
        )
        raise DatasetError("; ".join(errors))


def with_null_key_check(df: DataFrame, table: str) -> DataFrame:
    """Add an inline check that raises on a null key as rows are read, without an extra scan."""
    return df.withColumns(
        {
            name: coalesce(name, raise_error(lit(f"{table}.{name} is null")))
            for name in TABLES[table].never_null
        }
    )


def key_report(data: Dataset) -> DataFrame:
    """Report row, null, distinct and duplicate counts per key column, plus foreign key orphans.

    Each key and its foreign keys are counted per value in the same aggregation, so the whole
    report needs one large shuffle and no large join.
    """
    key_columns = [
        (key, side, table, name)
        for key, (referenced_key, foreign_keys) in enumerate(KEY_RELATIONSHIPS.items())
        for side, (table, name) in enumerate((referenced_key, *foreign_keys))
    ]
    tables = {table: data[table] for table in schemas.CORE_TABLES}
    key_values = union_by_name(
        tables[table].select(
            lit(key).alias("key"),
            lit(side).alias("side"),
            col(name).cast("string").alias("value"),
        )
        for key, side, table, name in key_columns
    )
    counts_per_side = [
        count_if(col("side") == side)
        for side in sorted({row[1] for row in key_columns})
    ]
    row_count = col("rows")
    is_not_null = col("value").isNotNull()
    aggregations = {
        "row_count": F.sum(row_count),
        "null_rows": F.sum(when(~is_not_null, row_count)),
        "distinct_keys": count_if(is_not_null & (row_count > 0)),
        "repeated_keys": count_if(is_not_null & (row_count > 1)),
        "orphan_rows": F.sum(when(is_not_null & (col("per_side")[0] == 0), row_count)),
    }
    key_stats = (
        key_values.groupBy("key", "value")
        .agg(array(counts_per_side).alias("per_side"))
        .select("*", posexplode("per_side").alias("side", "rows"))
        .groupBy("key", "side")
        .agg(*[expr.alias(name) for name, expr in aggregations.items()])
    )
    reported_columns = create_small_dataframe(
        key_values.sparkSession,
        [row for row in key_columns if row[2:] != _ZIP_PREFIX],
        "key int, side int, table_name string, column_name string",
    )
    return (
        reported_columns.join(key_stats, ["key", "side"], "left")
        .withColumns({name: null_to_zero(name) for name in aggregations})
        .withColumn("orphan_rows", when(col("side") > 0, col("orphan_rows")))
        .drop("key", "side")
    )


def timestamp_violations(data: Dataset) -> DataFrame:
    """Return one row per missing or out-of-sequence order timestamp, with the gap in days."""

    def build_violation(
        name: str, condition: Column, gap: Column | None = None
    ) -> Column:
        gap_days = lit(gap).cast("double").alias("gap_days")
        return when(condition, struct(lit(name).alias("fault"), gap_days))

    violations = array(
        build_violation("no_purchase", col(PURCHASE_TIME_COL).isNull()),
        build_violation("no_estimate", col(ESTIMATED_DELIVERY_COL).isNull()),
        build_violation(
            "no_delivery", is_delivered() & col(DELIVERY_TIME_COL).isNull()
        ),
        *[
            build_violation(
                name,
                col(time_col) < col(reference_col),
                days_between(time_col, reference_col),
            )
            for name, (time_col, reference_col) in _TIMESTAMP_ORDER_CHECKS.items()
        ],
    )
    candidates = data.orders.select("order_id", inline(violations), "order_status")
    return candidates.filter(col("fault").isNotNull())


def training_exclusions(data: Dataset) -> DataFrame:
    """Return orders excluded from the feature table, with the first matching reason and revenue."""
    order_flags = is_delivered().alias("delivered"), has_duration_timestamps().alias(
        "timed"
    )
    order_records = union_by_name(
        [
            data.orders.select("order_id", *order_flags),
            data.order_items.select("order_id", lit(True).alias("item"), "price"),
            data.reviews.select("order_id", ROW_NUMBER_COL, "review_score"),
        ]
    )
    reason = (
        when(F.count("timed") == 0, "unlisted")
        .when(count_if("delivered") == 0, "not_delivered")
        .when(F.count(ROW_NUMBER_COL) == 0, "no_review")
        .when(F.count("item") == 0, "no_items")
        .when(count_if("timed") == 0, "missing_time")
        .when(min_by("review_score", ROW_NUMBER_COL).isNull(), "missing_score")
    )
    return (
        order_records.groupBy("order_id")
        .agg(reason.alias("reason"), sum_money("price").alias("revenue"))
        .filter(col("reason").isNotNull())
    )


def _find_schema_errors(data: Dataset, table: str, optional_too: bool) -> list[str]:
    if table not in data:
        return [f"{table} is missing"]
    spec = TABLES[table]
    actual_types = {field.name: field.dataType for field in data.stored_schema(table)}
    expected_columns = spec.columns if optional_too else spec.required_columns
    missing_column_errors = [
        f"{table} lacks {name}" for name in expected_columns if name not in actual_types
    ]
    type_errors = [
        f"{table}.{name} is {actual_types[name].simpleString()}, not {expected_type.simpleString()}"
        for name, expected_type in spec.columns.items()
        if actual_types.get(name, expected_type) != expected_type
    ]
    return missing_column_errors + type_errors
