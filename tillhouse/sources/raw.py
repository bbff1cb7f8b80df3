"""Bronze layer: batch and streaming readers for raw tables, with up-front schema validation.

A source is either a directory containing one ``<table>.parquet`` file or directory per table, or
``catalog:<database>`` for tables registered in Spark's catalog.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, unix_micros
from pyspark.sql.types import StructType

from tillhouse.sources.files import HadoopFileSystem, escape_glob
from tillhouse.sources.schemas import ITEMS, ORDERS, SCHEMAS, USERS, ShopTables

CATALOG_PREFIX = "catalog:"

# Source types that can be cast losslessly to each declared type.
_COMPATIBLE_TYPES = {
    "bigint": {"int", "smallint", "tinyint"},
    "double": {"float"},
    "timestamp_ntz": {"timestamp"},
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from a raw table or has an incompatible type."""


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read the declared columns of one raw table."""
    raw_df = open_table(spark, source, name)
    return raw_df.select(*_resolve_declared_columns(name, raw_df.schema))


def read_tables(spark: SparkSession, source: str, *names: str) -> list[DataFrame]:
    """Read several raw tables in the given order."""
    return [read_table(spark, source, name) for name in names]


def read_shop(spark: SparkSession, source: str) -> ShopTables:
    """Read the users, orders and items tables."""
    return ShopTables(*read_tables(spark, source, USERS, ORDERS, ITEMS))


def read_stream(
    spark: SparkSession, source: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the declared columns of one raw table as a file stream."""
    schema = open_table(spark, source, name).schema
    # By default, Spark ignores files with a timestamp more than a week older than the latest file's.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if source.startswith(CATALOG_PREFIX):
        stream_df = reader.table(_qualify_table_name(source, name))
    else:
        path = _path(source, name)
        pattern = escape_glob(path)
        if HadoopFileSystem(spark, path).is_file(path):
            # File streams require a directory or a glob, so express a single-file path as a glob.
            pattern = pattern.removesuffix("parquet") + "{parquet}"
        stream_df = reader.schema(schema).parquet(pattern)
    return stream_df.select(*_resolve_declared_columns(name, schema))


def _qualify_table_name(source: str, name: str) -> str:
    return f"{source.removeprefix(CATALOG_PREFIX)}.{name}"


def _path(source: str, name: str) -> str:
    return f"{source.rstrip('/')}/{name}.parquet"


def open_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read any source table without schema validation or casting."""
    if source.startswith(CATALOG_PREFIX):
        return spark.table(_qualify_table_name(source, name))
    path = _path(source, name)
    if not HadoopFileSystem(spark, path).exists(path):
        raise FileNotFoundError(f"There is no raw table at {path}")
    return spark.read.parquet(escape_glob(path))


def _resolve_declared_columns(
    name: str, actual_schema: StructType
) -> list[Column | str]:
    """Return the declared columns, cast where needed, or raise a ``SchemaError`` listing every mismatch."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    columns, errors = [], []
    for field in SCHEMAS[name]:
        declared_type = field.dataType.simpleString()
        actual_type = actual_types.get(field.name)
        if actual_type == declared_type:
            columns.append(field.name)
        elif actual_type in _COMPATIBLE_TYPES.get(declared_type, ()):
            columns.append(
                _cast_to_declared_type(field.name, declared_type).alias(field.name)
            )
        else:
            errors.append(
                f"{field.name} is {actual_type or 'missing'}, expected {declared_type}"
            )
    if errors:
        raise SchemaError(f"{name}: {'; '.join(errors)}")
    return columns


def _cast_to_declared_type(column: str, declared_type: str) -> Column:
    if declared_type == "timestamp_ntz":
        epoch = lit("1970-01-01").cast(declared_type)
        return epoch + unix_micros(column) * expr("INTERVAL '0.000001' SECOND")
    return col(column).cast(declared_type)
