"""Parse and validate batches of raw CSV records without failing on malformed ones.

Each batch is a table with the columns ``record_no`` and ``csv_text``.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    explode,
    get,
    lit,
    size,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from marketloom.functions.csv_fields import (
    null_if_missing,
    parse_strictly,
    split_record,
    unquote,
)
from marketloom.sources.schemas import ORDERS, REVIEWS, ROW_NUMBER_COL, TABLES

OK = "ok"
BAD_TIMESTAMP = "bad_timestamp"


class ValidatedRecords(NamedTuple):
    """A batch split into accepted, typed rows and rejected records with raw text and verdict."""

    accepted: DataFrame
    rejected: DataFrame


def parse_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Parse each record into typed columns using the schema, and add validation columns.

    ``field_count`` is the number of fields found. ``unreadable`` is true if any field is neither
    a null marker nor a valid value of its type; such fields are set to null.
    """
    raw_cols = ["record_no", "csv_text"]
    split_df = records.select(*raw_cols, split_record(col("csv_text")).alias("fields"))
    unquoted_df = split_df.select(
        *raw_cols,
        size("fields").alias("field_count"),
        *[unquote(get("fields", i)).alias(name) for i, name in enumerate(schema.names)],
    )
    cleaned_df = unquoted_df.withColumns(
        {name: null_if_missing(col(name)) for name in schema.names}
    )
    typed_cols = [parse_strictly(col(f.name), f.dataType).alias(f.name) for f in schema]
    # The generator blocks predicate pushdown, so downstream filters do not re-parse the record.
    parsed_df = cleaned_df.withColumn("typed", explode(array(struct(typed_cols))))
    parse_failures = [
        col(name).isNotNull() & col("typed")[name].isNull() for name in schema.names
    ]
    has_parse_failure = array_contains(array(parse_failures), True).alias("unreadable")
    return parsed_df.select(*raw_cols, "field_count", has_parse_failure, "typed.*")


def classify_reviews(records: DataFrame) -> DataFrame:
    """Parse review records and assign each the first matching ``verdict``.

    The verdicts are ``blank``, ``field_count``, ``no_row_number`` (e.g. a header), ``bad_value``
    and ``ok``. Duplicate records are not rejected.
    """
    schema = TABLES[REVIEWS].schema
    verdict = (
        _check_record_structure(schema)
        .when(col(ROW_NUMBER_COL).isNull(), "no_row_number")
        .when(col("unreadable"), "bad_value")
        .otherwise(OK)
    )
    parsed_df = parse_records(records, schema)
    return parsed_df.select(
        "record_no", verdict.alias("verdict"), "csv_text", *schema.names
    )


def classify_orders(records: DataFrame) -> DataFrame:
    """Parse order records and assign each the first matching ``verdict``.

    The verdicts are ``blank``, ``field_count``, ``header``, ``missing_key``, ``bad_timestamp``,
    ``repeated_key`` (an earlier ``ok`` record has the same ``order_id``) and ``ok``.
    """
    order_schema = TABLES[ORDERS].schema
    schema = StructType(
        [StructField("ignored_row_number", StringType()), *order_schema]
    )
    validation_error = (
        _check_record_structure(schema)
        .when(col("order_id") == "order_id", "header")
        .when(col("order_id").isNull(), "missing_key")
        .when(col("unreadable"), BAD_TIMESTAMP)
    )
    parsed_df = parse_records(records, schema).withColumn("fault", validation_error)
    first_valid_df = (
        parsed_df.filter(col("fault").isNull())
        .groupBy("order_id")
        .agg(F.min("record_no").alias("record_no"))
        .select("record_no", lit(OK).alias("first"))
    )
    verdict = coalesce("fault", "first", lit("repeated_key")).alias("verdict")
    # Join on the unique record number to avoid skew when an order has many duplicates.
    classified_df = parsed_df.join(first_valid_df, "record_no", "left")
    return classified_df.select("record_no", verdict, "csv_text", *order_schema.names)


def split_by_verdict(classified_df: DataFrame) -> ValidatedRecords:
    """Split the output of :func:`classify_reviews` or :func:`classify_orders` by verdict."""
    is_ok = col("verdict") == OK
    return ValidatedRecords(
        accepted=classified_df.filter(is_ok).drop("verdict", "csv_text"),
        rejected=classified_df.filter(~is_ok).select(
            "record_no", "verdict", "csv_text"
        ),
    )


def _check_record_structure(schema: StructType) -> Column:
    is_blank = col("csv_text").isNull() | (col("csv_text") == "")
    return when(is_blank, "blank").when(
        col("field_count") != len(schema), "field_count"
    )
