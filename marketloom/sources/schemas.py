"""Schemas and key constraints of the marketplace tables."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ORDERS = "market_orders"
ITEMS = "order_items"
REVIEWS = "order_reviews"
PRODUCTS = "products"
TRANSLATIONS = "product_category_name_translation"
SELLERS = "sellers"
CUSTOMERS = "customers"
GEOLOCATION = "geolocation"
ORDER_UPDATES = "order_updates"
ORDER_RECORDS = "order_csv"
REVIEW_RECORDS = "review_csv"

# The tables that make up a complete dataset. The other three are incremental feeds.
CORE_TABLES = (
    ORDERS,
    ITEMS,
    REVIEWS,
    PRODUCTS,
    TRANSLATIONS,
    SELLERS,
    CUSTOMERS,
    GEOLOCATION,
)

# Fallback names, used when a source has no table under the canonical name.
TABLE_ALIASES = {ORDERS: "orders"}

# The row's position in the source export. An order's first review is the one with the lowest value.
ROW_NUMBER_COL = "row_idx"

_STRING = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_MONEY = DecimalType(18, 2)
_TIMESTAMP = TimestampNTZType()


@dataclass(frozen=True)
class TableSpec:
    """The schema and constraints that operators expect of a table.

    Attributes:
        columns: Ordered mapping of column names to data types.
        primary_key: The unique, non-null key column, if any.
        not_null: Additional non-nullable columns.
        optional: Columns that a source may omit. Only queries that reference them then fail.
    """

    columns: dict[str, DataType]
    primary_key: str | None = None
    not_null: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        """The columns as a Spark schema."""
        return StructType(
            [StructField(name, dtype) for name, dtype in self.columns.items()]
        )

    @property
    def required_columns(self) -> list[str]:
        """The columns that a source must have."""
        return [name for name in self.columns if name not in self.optional]

    @property
    def never_null(self) -> tuple[str, ...]:
        """All non-nullable columns, including the primary key."""
        return (self.primary_key, *self.not_null) if self.primary_key else self.not_null


_ORDER_COLUMNS = {
    "order_id": _STRING,
    "customer_id": _STRING,
    "order_status": _STRING,
    "order_purchase_timestamp": _TIMESTAMP,
    "order_approved_at": _TIMESTAMP,
    "order_delivered_carrier_date": _TIMESTAMP,
    "order_delivered_customer_date": _TIMESTAMP,
    "order_estimated_delivery_date": _TIMESTAMP,
}
_RAW_RECORDS_SPEC = TableSpec(
    {"record_no": _LONG, "csv_text": _STRING}, primary_key="record_no"
)

TABLES = {
    ORDERS: TableSpec(_ORDER_COLUMNS, primary_key="order_id"),
    ITEMS: TableSpec(
        {
            "order_id": _STRING,
            "order_item_id": _INT,
            "product_id": _STRING,
            "seller_id": _STRING,
            "shipping_limit_date": _TIMESTAMP,
            "price": _MONEY,
            "freight_value": _MONEY,
        },
        not_null=("order_id",),
        optional=("shipping_limit_date",),
    ),
    REVIEWS: TableSpec(
        {
            ROW_NUMBER_COL: _LONG,
            "review_id": _STRING,
            "order_id": _STRING,
            "review_score": _INT,
            "review_comment_title": _STRING,
            "review_comment_message": _STRING,
            "review_creation_date": _TIMESTAMP,
        },
        primary_key=ROW_NUMBER_COL,
        not_null=("review_id", "order_id"),
        optional=("review_creation_date",),
    ),
    PRODUCTS: TableSpec(
        {
            "product_id": _STRING,
            "product_category_name": _STRING,
            "name_length": _INT,
            "description_length": _INT,
            "photos_qty": _INT,
            "product_weight_g": _DOUBLE,
            "product_length_cm": _DOUBLE,
            "product_height_cm": _DOUBLE,
            "product_width_cm": _DOUBLE,
        },
        primary_key="product_id",
        optional=("name_length", "description_length", "photos_qty"),
    ),
    TRANSLATIONS: TableSpec(
        {"product_category_name": _STRING, "product_category_name_english": _STRING},
        primary_key="product_category_name",
    ),
    SELLERS: TableSpec(
        {
            "seller_id": _STRING,
            "seller_zip_code_prefix": _LONG,
            "seller_city": _STRING,
            "seller_state": _STRING,
        },
        primary_key="seller_id",
    ),
    CUSTOMERS: TableSpec(
        {
            "customer_id": _STRING,
            "customer_zip_code_prefix": _LONG,
            "customer_city": _STRING,
            "customer_state": _STRING,
        },
        primary_key="customer_id",
        optional=("customer_city", "customer_state"),
    ),
    GEOLOCATION: TableSpec(
        {
            "geolocation_zip_code_prefix": _LONG,
            "geolocation_lat": _DOUBLE,
            "geolocation_lng": _DOUBLE,
        }
    ),
    ORDER_UPDATES: TableSpec(
        {"update_id": _LONG, "updated_at": _TIMESTAMP, **_ORDER_COLUMNS},
        not_null=("update_id", "updated_at", "order_id"),
    ),
    ORDER_RECORDS: _RAW_RECORDS_SPEC,
    REVIEW_RECORDS: _RAW_RECORDS_SPEC,
}


class DatasetError(ValueError):
    """Raised when a dataset is missing a table or violates a table's schema or constraints."""


class MissingTableError(DatasetError, KeyError):
    """Raised when a table is not found. Also a ``KeyError``, because a dataset is a mapping."""

    def __str__(self) -> str:
        return self.args[0]
