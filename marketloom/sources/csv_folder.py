"""Load a directory of exported CSV tables."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    concat,
    lit,
    raise_error,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    TimestampNTZType,
)

from marketloom.concurrency import run_concurrently
from marketloom.functions.csv_fields import (
    MISSING_MARKS,
    null_if_missing,
    parse_exported,
)
from marketloom.functions.names import column
from marketloom.sources import schemas
from marketloom.sources.csv_text import SUFFIX, read_csv_text
from marketloom.sources.dataset import Dataset
from marketloom.sources.files import StoragePath
from marketloom.sources.schemas import ROW_NUMBER_COL, DatasetError, TableSpec

# Candidate types for undeclared columns, narrowest first, with the regex that values must match.
_INFERRED_TYPES = (
    (LongType(), r"\A[+-]?\d+\z"),
    # Longer digit strings are identifiers, which would lose precision as doubles.
    (
        DoubleType(),
        r"(?i)\A[+-]?((\d{1,19}(\.\d*)?|\.\d+)(e[+-]?\d{1,3})?|inf|infinity)\z",
    ),
    (BooleanType(), r"(?i)\A(true|false)\z"),
    (TimestampNTZType(), r"\A\d{4}-"),
)


def load_csv_dataset(
    spark: SparkSession, folder: str, multi_line: bool = True
) -> Dataset:
    """Load each top-level ``NAME.csv`` in a directory as the table ``NAME``.

    Each entry is a single file or a directory of part files. The extension is case-sensitive.
    Spark cannot read a single file whose name starts with ``.`` or ``_``, so such a file raises
    an error that names it. See :func:`read_csv_table` for how column types are determined.
    """
    root = StoragePath(spark, folder)
    if not root.exists():
        raise DatasetError(f"There is no folder {folder}")
    names = [
        entry.removesuffix(SUFFIX) for entry in root.names() if entry.endswith(SUFFIX)
    ]
    alias_to_name = {
        alias: name
        for name, alias in schemas.TABLE_ALIASES.items()
        if name not in names
    }
    readers = [
        partial(
            read_csv_table,
            spark,
            (root / f"{name}{SUFFIX}").location,
            schemas.TABLES.get(alias_to_name.get(name, name)),
            multi_line=multi_line,
        )
        for name in names
    ]
    return Dataset(dict(zip(names, run_concurrently(spark, readers), strict=True)))


def read_csv_table(
    spark: SparkSession,
    path: str,
    spec: TableSpec | None = None,
    *,
    missing_marks: tuple[str, ...] = MISSING_MARKS,
    multi_line: bool = True,
) -> DataFrame:
    """Read a CSV table, resolving columns by header name rather than by position.

    Columns declared in ``spec`` are cast to their declared type. A malformed value fails the
    query that reads it instead of silently becoming null. All other columns are kept, with their
    types inferred from all values.

    Args:
        missing_marks: Strings read as null when they match an entire field.
        multi_line: See :func:`marketloom.sources.csv_text.read_csv_text`.
    """
    raw_df = read_csv_text(spark, path, multi_line)
    spec = spec or TableSpec({})
    missing_cols = [
        name for name in spec.required_columns if name not in raw_df.columns
    ]
    if missing_cols:
        raise DatasetError(f"{path} lacks the columns {', '.join(missing_cols)}")

    names = raw_df.columns
    cleaned_df = raw_df.select(
        [null_if_missing(column(n), missing_marks).alias(n) for n in names]
    )
    types = {ROW_NUMBER_COL: LongType(), **spec.columns}
    types |= _infer_types(cleaned_df, [name for name in names if name not in types])
    return cleaned_df.select([_cast_column(name, types[name], path) for name in names])


def _infer_types(df: DataFrame, names: list[str]) -> dict[str, DataType]:
    """Infer the narrowest type that fits all values of each named string column, in one scan."""
    if not names:
        return {}

    def all_match(field: Column, data_type: DataType, pattern: str) -> Column:
        is_valid = field.rlike(pattern) & parse_exported(field, data_type).isNotNull()
        return bool_and(when(field.isNotNull(), is_valid))

    type_matches = df.select(
        [
            array([all_match(column(name), *rule) for rule in _INFERRED_TYPES])
            for name in names
        ]
    ).first()
    return {
        name: _INFERRED_TYPES[matches.index(True)][0] if any(matches) else StringType()
        for name, matches in zip(names, type_matches, strict=True)
    }


def _cast_column(name: str, data_type: DataType, path: str) -> Column:
    field = column(name)
    if isinstance(data_type, StringType):
        return field
    error_prefix = lit(f"{path}: unreadable {data_type.simpleString()} in {name}: ")
    parse_error = when(field.isNotNull(), raise_error(concat(error_prefix, field)))
    return coalesce(parse_exported(field, data_type), parse_error).alias(name)
