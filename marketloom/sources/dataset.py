"""Datasets that map marketplace table names to lazy DataFrames."""

import copy
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from marketloom.sources import schemas
from marketloom.sources.files import StoragePath, read_first_file_columns


def _table_property(name: str, doc: str) -> property:
    return property(lambda dataset: dataset[name], doc=doc)


class Dataset(Mapping[str, DataFrame]):
    """Named tables from any source. Operators access only the tables they need."""

    orders = _table_property(schemas.ORDERS, "One row per order.")
    order_items = _table_property(schemas.ITEMS, "One row per unit sold.")
    reviews = _table_property(schemas.REVIEWS, "One row per review and order.")
    products = _table_property(schemas.PRODUCTS, "One row per product.")
    translations = _table_property(
        schemas.TRANSLATIONS, "The English name of each category."
    )
    sellers = _table_property(schemas.SELLERS, "One row per seller.")
    customers = _table_property(schemas.CUSTOMERS, "One row per customer.")
    geolocation = _table_property(
        schemas.GEOLOCATION, "Observed points, many per zip prefix."
    )
    order_updates = _table_property(schemas.ORDER_UPDATES, "Later versions of orders.")

    def __init__(self, tables: Mapping[str, DataFrame]):
        self._tables = dict(tables)

    def __getitem__(self, name: str) -> DataFrame:
        for candidate in (name, schemas.TABLE_ALIASES.get(name)):
            if candidate in self._tables:
                return self._tables[candidate]
        raise schemas.MissingTableError(f"The dataset has no table {name!r}")

    def __contains__(self, name: object) -> bool:
        return not {name, schemas.TABLE_ALIASES.get(name)}.isdisjoint(self)

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def stored_schema(self, name: str) -> StructType:
        """Return the table's actual schema in the source."""
        return self[name].schema

    def with_further_columns(self, name: str) -> DataFrame:
        """Return the table, including any source columns not in its declared schema."""
        return self[name]

    def create_views(self) -> None:
        """Register each table as a temporary view for use with ``spark.sql``."""
        for name, df in self.items():
            df.createOrReplaceTempView(f"`{name}`")

    def replacing(self, tables: Mapping[str, DataFrame]) -> "Dataset":
        """Return a copy of the dataset with the given tables replaced."""
        updated = copy.copy(self)
        updated._tables = {**self._tables, **tables}
        return updated


class _ParquetDataset(Dataset):
    """Loads each ``NAME.parquet`` lazily, so a table's files are listed at most once."""

    SUFFIX = ".parquet"

    def __init__(self, folder: StoragePath):
        super().__init__({})
        self._folder = folder
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._tables:
            return self._tables[name]
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        entries = (name for name in self._folder.names() if name.endswith(self.SUFFIX))
        return iter(
            sorted(
                {name.removesuffix(self.SUFFIX) for name in entries} | {*self._tables}
            )
        )

    def stored_schema(self, name: str) -> StructType:
        return (
            self._tables[name] if name in self._tables else self._read(name, None)
        ).schema

    def with_further_columns(self, name: str) -> DataFrame:
        if name in self._tables or name not in schemas.TABLES:
            return self[name]
        declared_types = {field.name: field.dataType for field in self[name].schema}
        fields = [
            StructField(field.name, declared_types.get(field.name, field.dataType))
            for field in self.stored_schema(name)
        ]
        return self._read(name, StructType(fields))

    def _open(self, name: str) -> DataFrame:
        """Read a table and validate its columns, since Spark fills missing ones with nulls."""
        spec = schemas.TABLES.get(name)
        if spec is None:
            return self._read(name, None)
        df = self._read(name, spec.schema)
        file_cols = read_first_file_columns(df)
        if file_cols is None or set(spec.columns) <= set(file_cols):
            return df
        # Columns not found in the footer may be partition columns or differ only in case.
        stored_cols = {c.lower() for c in self.stored_schema(name).names}
        missing_cols = [c for c in spec.columns if c not in stored_cols]
        if missing_required := [c for c in missing_cols if c not in spec.optional]:
            raise schemas.DatasetError(f"{name} lacks {', '.join(missing_required)}")
        return self._read(
            name, StructType([f for f in spec.schema if f.name not in missing_cols])
        )

    def _read(self, name: str, schema: StructType | None) -> DataFrame:
        reader = self._folder.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(table_path(self._folder, name, self.SUFFIX).pattern)


def table_path(folder: StoragePath, name: str, suffix: str) -> StoragePath:
    """Resolve a table's path in a directory by its canonical name, falling back to its alias."""
    for candidate in (name, schemas.TABLE_ALIASES.get(name)):
        if candidate and (path := folder / f"{candidate}{suffix}").exists():
            return path
    raise schemas.MissingTableError(f"{folder.location} has no table {name}{suffix}")


def load_parquet_dataset(spark: SparkSession, folder: str) -> Dataset:
    """Load the ``NAME.parquet`` tables in a directory using their declared schemas.

    Accessing a table that lacks a required column raises :class:`DatasetError`. Missing optional
    columns are omitted, so only queries that reference them fail.
    """
    return _ParquetDataset(StoragePath(spark, folder))
