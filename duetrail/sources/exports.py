"""Load stored exports and validate them against their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, isnan, lit, raise_error, when
from pyspark.sql.types import (
    DateType,
    DoubleType,
    FloatType,
    NullType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from duetrail.functions.cells import number_as_id, number_as_text
from duetrail.functions.money import MONEY_TYPE, parse_money
from duetrail.functions.times import MONTH_FIRST_FORMATS, TIMESTAMP_TYPE, parse_dates
from duetrail.session import run_concurrently
from duetrail.sources.schemas import (
    ALL_SOURCES,
    LAYOUTS,
    SourceError,
    Sources,
    get_column_types,
)
from duetrail.sources.storage import exists

# Read CSV and JSON values as strings to preserve leading zeros in IDs and precision in amounts.
READ_OPTIONS = {
    "parquet": {},
    "orc": {},
    "csv": {
        "header": "true",
        "escape": '"',
        "enforceSchema": "false",
        "mode": "FAILFAST",
    },
    "json": {"primitivesAsString": "true", "mode": "FAILFAST"},
}

_TEMPORAL_TYPES = (DateType, TimestampType, TimestampNTZType)


def get_table_locations(
    data_dir: str, names: Iterable[str] = ALL_SOURCES
) -> dict[str, str]:
    """Map each table name to `<data_dir>/<name>.parquet`."""
    return {name: f"{data_dir}/{name}.parquet" for name in names}


def require_locations(
    spark: SparkSession, locations: Mapping[str, str], names: Iterable[str]
) -> None:
    """Raise `SourceError` listing any `names` whose location is unset or does not exist."""
    missing = [
        f"{name} ({locations.get(name) or 'no location given'})"
        for name in names
        if not locations.get(name) or not exists(spark, locations[name])
    ]
    if missing:
        raise SourceError(f"missing source: {', '.join(missing)}")


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Raise `SourceError` listing any `columns` missing from `df`."""
    existing_columns = set(df.columns)
    missing = [column for column in columns if column not in existing_columns]
    if missing:
        raise SourceError(f"{table_name} lacks the column: {', '.join(missing)}")


def load_table(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Read a Parquet table with its stored schema. Raise `SourceError` if it does not exist."""
    require_locations(spark, {name: location}, [name])
    return spark.read.parquet(location)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table `name` from `data_dir` with its stored schema."""
    return load_table(spark, name, get_table_locations(data_dir, [name])[name])


def _require_parsed(text: Column, parsed: Column, label: str) -> Column:
    parse_error = raise_error(concat(lit(f"{label} cannot be read from: "), text))
    return when(text != "", coalesce(parsed, parse_error))


def _cast_column(
    field: StructField, target_type: str, source: str, date_formats: Sequence[str]
) -> Column:
    value = col(field.name)
    label = f"{source}.{field.name}"
    actual_type = field.dataType
    if actual_type.simpleString() == target_type:
        return value
    if isinstance(actual_type, (FloatType, DoubleType)):
        value = when(~isnan(value), value)
    is_string = isinstance(actual_type, StringType)
    is_numeric = isinstance(actual_type, NumericType)
    is_temporal_target = target_type in (TIMESTAMP_TYPE, "date")

    if isinstance(actual_type, NullType) or (
        is_temporal_target and isinstance(actual_type, _TEMPORAL_TYPES)
    ):
        return value.cast(target_type)
    if is_temporal_target and is_string:
        return _require_parsed(value, parse_dates(value, date_formats), label).cast(
            target_type
        )
    if target_type == MONEY_TYPE and (is_string or is_numeric):
        return (
            _require_parsed(value, parse_money(value), label)
            if is_string
            else value.cast(MONEY_TYPE)
        )
    if target_type == "bigint" and (is_string or is_numeric):
        return number_as_id(value)
    if target_type == "string" and is_numeric:
        return number_as_text(value.cast("string"))
    raise SourceError(
        f"{label} is {actual_type.simpleString()}, which cannot be read as {target_type}"
    )


def conform_to_schema(
    df: DataFrame, source: str, date_formats: Sequence[str] = MONTH_FIRST_FORMATS
) -> DataFrame:
    """Select and cast the columns of `df` to match the declared schema of `source`.

    Columns are matched by name or spreadsheet header; extra columns are dropped. NaN values and
    non-numeric values in numeric ID columns become null. Unparseable dates and amounts fail the
    job rather than silently understating a total.
    """
    existing_columns = set(df.columns)
    renames = {
        field.header: field.name
        for field in LAYOUTS[source]
        if field.name not in existing_columns
    }
    df = df.withColumnsRenamed(renames)
    expected_types = get_column_types(source)
    require_columns(df, expected_types, source)
    if expected_types.items() <= dict(df.dtypes).items():
        return df.select(*expected_types)
    return df.select(
        *(
            _cast_column(df.schema[name], target_type, source, date_formats).alias(name)
            for name, target_type in expected_types.items()
        )
    )


def load_sources(
    spark: SparkSession,
    locations: Mapping[str, str],
    required: Sequence[str] = ALL_SOURCES,
    file_format: str = "parquet",
    date_formats: Sequence[str] = MONTH_FIRST_FORMATS,
) -> Sources:
    """Load the `required` exports, or raise `SourceError` listing what is missing."""
    require_locations(spark, locations, required)

    def load_source(source: str) -> DataFrame:
        reader = spark.read.format(file_format).options(**READ_OPTIONS[file_format])
        return conform_to_schema(reader.load(locations[source]), source, date_formats)

    tables = run_concurrently(
        spark, [partial(load_source, source) for source in required]
    )
    return Sources(**dict(zip(required, tables)))


def read_exports(
    spark: SparkSession, data_dir: str, names: Sequence[str] = ALL_SOURCES
) -> Sources:
    """Read the named exports from `data_dir`, validated and cast to their declared schemas."""
    return load_sources(spark, get_table_locations(data_dir), names)
