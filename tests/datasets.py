"""Builders for small test datasets. All names, places and reviews are synthetic."""

import random
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from decimal import Decimal
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, DecimalType, StructField, TimestampNTZType
from pyspark.sql.pandas.types import to_arrow_schema

from marketloom import Dataset
from marketloom.sources.schemas import TABLES

NAN = float("nan")

# Small enough to compute every expected feature by hand.
TINY_TABLES = {
    "market_orders": [
        ("o1", "c1", "delivered", "01-01", "01-01", "01-02", "01-05 12:00", "01-11"),
        ("o2", "c2", "delivered", "01-16", "01-16", "01-19", "01-28", "01-26"),
        ("o3", "c1", "shipped", "02-15", "02-15", "02-17", None, "02-23"),
        ("o4", "c3", "delivered", "01-10", None, "01-12", "01-16", "01-16"),
        ("o5", "c2", "canceled", "01-20", None, None, None, "01-30"),
        ("o6", "c2", "canceled", "01-12", "01-12", "01-13", "01-15", "01-20"),
    ],
    "order_items": [
        ("o1", 1, "p1", "s1", None, 10, 1),
        ("o1", 2, "p1", "s1", None, 10, 1),
        ("o1", 3, "p2", "s2", None, 40, 4),
        ("o2", 1, "p1", "s1", None, 16, 2),
        ("o3", 1, "p3", "s1", None, 30, 3),
        ("o4", 1, "p2", "s2", None, 50, 5),
        ("o6", 1, "p4", "s3", None, 20, 2),
    ],
    "order_reviews": [
        (0, "r1", "o1", 5, "Bom", "ótimo"),
        (1, "r2", "o1", 1, None, "ruim"),
        (2, "r3", "o2", 1, None, None),
        (3, "r4", "o3", 3, "Ok", None),
        (4, "r5", "o5", 2, None, "nada"),
        (5, "r5", "o6", 2, None, "nada"),
    ],
    "products": [
        ("p1", "casa", 10, 100, 1, 500, 10, 10, 10),
        ("p2", "livros", 20, 200, 2, 2000, 20, 10, 10),
        ("p3", "casa", 30, 300, 3, 1500, 30, 10, 10),
        ("p4", "outros", 40, 400, 4, None, None, 10, 10),
        ("p5", "jogos", 50, 500, 5, 100, 10, 5, 2),
    ],
    "product_category_name_translation": [
        ("casa", "home"),
        ("livros", "books"),
        ("jogos", "games"),
    ],
    "sellers": [
        ("s1", 100, "alfa", "SP"),
        ("s2", 200, "beta", "RJ"),
        ("s3", 999, "gama", "MG"),
        ("s4", 100, "alfa", "SP"),
    ],
    "customers": [("c1", 100, "alfa", "SP"), ("c2", 300, "delta", "RJ"), ("c3", 888)],
    "geolocation": [(100, -1, 0), (100, -1, 0), (100, 2, 0), (200, 0, 3), (300, 0, 2)],
}

# Synthetic strings covering null-like values, quoting, whitespace, Unicode and length edge cases.
EDGE_CASE_TEXTS = (
    "",
    " ",
    "NA",
    "null",
    " padded ",
    'say "hi", twice',
    '"',
    "back\\slash\\",
    "line\nbreak",
    "windows\r\nbreak",
    "return\r",
    "tab\tand\u00a0space",
    "Caf\u00e9 cafe\u0301 CAFE cafe",
    "box📦42box",
    "#hash",
    "long " * 5000,
)


def make_arrow_table(table_name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table with the declared schema. Omitted values are null; ``"01-31"`` is in 2018."""
    schema = TABLES[table_name].schema

    def cast_value(value, data_type: DataType):
        if isinstance(value, str) and isinstance(data_type, TimestampNTZType):
            return datetime.fromisoformat(f"2018-{value}")
        if value is not None and isinstance(data_type, DecimalType):
            return Decimal(str(value))
        return value

    records = [
        {
            field.name: cast_value(value, field.dataType)
            for field, value in zip(schema, row, strict=False)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, table_name: str, rows: Iterable[tuple]
) -> DataFrame:
    """Build a DataFrame from rows, using the table's declared schema."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLES[table_name].schema
    )


def make_dataset(spark: SparkSession, **tables: Iterable[tuple]) -> Dataset:
    """Build a dataset containing only the given tables."""
    return Dataset(
        {name: make_dataframe(spark, name, rows) for name, rows in tables.items()}
    )


def write_dataset(folder: Path, tables: Mapping[str, Iterable[tuple]]) -> str:
    """Write every declared table as Parquet. Tables missing from ``tables`` are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate random tables that satisfy only their declared key constraints.

    They contain nulls, NaN, empty IDs, orphan rows, duplicates, ties, negative amounts, and
    timestamps on DST transitions and exact 15-day boundaries. Each foreign key is skewed, with one
    hot value covering a third of the rows.
    """
    rng = random.Random(seed)

    def maybe_null(value):
        return None if rng.random() < 0.07 else value

    def make_ids(prefix: str, count: int) -> list[str]:
        return [f"{prefix}{i}" for i in range(count)] + ["", "é", "📦", "\uff21"]

    def sample_foreign_key(keys: list):
        if rng.random() < 1 / 3:
            return keys[0]
        return rng.choice(keys) if rng.random() < 0.95 else keys[1] * 9

    def random_timestamp(base_time: datetime, max_days: int) -> datetime:
        if rng.random() < 0.5:
            return base_time + timedelta(days=15 * rng.randint(0, max_days // 15))
        return base_time + timedelta(days=rng.uniform(-1, max_days))

    def make_order(order_id: str) -> tuple:
        purchased_at = random_timestamp(datetime(2023, 3, 12, 2, 30), 270)
        status = rng.choice(
            ["delivered"] * 12 + ["Delivered", "delivered ", "canceled", ""]
        )
        timestamps = [
            purchased_at,
            *[random_timestamp(purchased_at, days) for days in (1, 5, 30, 30)],
        ]
        return (
            order_id,
            maybe_null(sample_foreign_key(customer_ids)),
            maybe_null(status),
            *map(maybe_null, timestamps),
        )

    def make_item() -> tuple:
        amounts = [
            rng.choice([0, -7.5, 10, 20, 99.99, rng.randint(1, 9999) / 100])
            for _ in "ab"
        ]
        deadline = random_timestamp(datetime(2023, 11, 5, 1, 30), 15)
        values = (
            rng.randint(0, 4),
            sample_foreign_key(product_ids),
            sample_foreign_key(seller_ids),
            deadline,
            *amounts,
        )
        return sample_foreign_key(order_ids), *map(maybe_null, values)

    def make_review(row_number: int) -> tuple:
        texts = [rng.choice([None] * 8 + list(EDGE_CASE_TEXTS)) for _ in "ab"]
        created_at = maybe_null(random_timestamp(datetime(2023, 3, 12, 2, 30), 300))
        score = maybe_null(rng.choice([0, 1, 1, 2, 3, 4, 5, 5, 5, 10]))
        return (
            row_number,
            rng.choice(review_ids),
            sample_foreign_key(order_ids),
            score,
            *texts,
            created_at,
        )

    def make_product(product_id: str) -> tuple:
        measurements = [
            rng.choice([0.0, NAN, 2.5, *[rng.uniform(1, 99)] * 9]) for _ in range(4)
        ]
        values = (
            sample_foreign_key(list(translations)),
            *[rng.randint(-1, 9) for _ in range(3)],
            *measurements,
        )
        return product_id, *map(maybe_null, values)

    def make_seller_or_customer(entity_id: str) -> tuple:
        city = rng.choice(EDGE_CASE_TEXTS[:-1])
        state = rng.choice(["AA", "aa", "BB", "", "unknown"])
        return entity_id, *map(
            maybe_null, (sample_foreign_key(zip_prefixes), city, state)
        )

    def make_geolocation() -> tuple:
        coordinates = [
            rng.choice([NAN, 0.0, 95.0, *[rng.uniform(-80, 80)] * 9]) for _ in "ab"
        ]
        return tuple(map(maybe_null, (sample_foreign_key(zip_prefixes), *coordinates)))

    # Review IDs overlap with order IDs, so that tests catch use of the wrong key.
    order_ids = make_ids("o", 400)
    review_ids = make_ids("o", 1200)
    product_ids = make_ids("p", 70)
    seller_ids = make_ids("s", 60)
    customer_ids = make_ids("c", 150)
    zip_prefixes = list(range(10, 50))
    translations = {
        "a": "home",
        "b": "home",
        "A": "toys",
        "c": None,
        "é": "",
        "d": "art",
    }
    items = [make_item() for _ in range(1500)]
    updates = [
        (
            3 * i,
            datetime(2024, 1, rng.randint(1, 9)),
            *make_order(sample_foreign_key(order_ids)),
        )
        for i in range(300)
    ]
    return {
        "market_orders": [make_order(order_id) for order_id in order_ids],
        "order_items": items + rng.choices(items, k=200),
        "order_reviews": [
            make_review(row_number) for row_number in rng.sample(range(5000), 800)
        ],
        "products": [make_product(product_id) for product_id in product_ids],
        "product_category_name_translation": [
            *translations.items(),
            ("unused", "nothing"),
        ],
        "sellers": [make_seller_or_customer(seller_id) for seller_id in seller_ids],
        "customers": [
            make_seller_or_customer(customer_id) for customer_id in customer_ids
        ],
        "geolocation": [make_geolocation() for _ in range(250)],
        "order_updates": rng.sample(updates, len(updates)) + rng.choices(updates, k=40),
    }


def make_extreme_value_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Return :func:`make_edge_case_tables` with a few values replaced by their type's boundary values."""
    rng = random.Random(seed)
    extremes_by_type = {
        "integer": [-(2**31), 2**31 - 1],
        "long": [-(2**63), 2**63 - 1],
        "double": [float("-inf"), float("inf"), 1e308, 5e-324],
        "decimal": [Decimal("-9999999999999999.99"), Decimal("9999999999999999.99")],
        "timestamp_ntz": [datetime.min, datetime.max],
    }

    def maybe_inject_extreme(table_name: str, field: StructField, value):
        is_replaceable = (
            field.name not in TABLES[table_name].never_null
            and table_name != "order_updates"
        )
        extremes = extremes_by_type.get(field.dataType.typeName())
        return (
            rng.choice(extremes)
            if extremes and is_replaceable and rng.random() < 0.008
            else value
        )

    return {
        name: [
            tuple(map(partial(maybe_inject_extreme, name), TABLES[name].schema, row))
            for row in rows
        ]
        for name, rows in make_edge_case_tables(seed).items()
    }
