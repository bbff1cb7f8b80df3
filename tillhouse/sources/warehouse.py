"""The warehouse: a directory of tables that jobs write to and BI tools read from."""

import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from tillhouse.operators.profiling import check_key_integrity
from tillhouse.scratch import new_scratch_path
from tillhouse.session import run_in_parallel
from tillhouse.sources.files import HadoopFileSystem
from tillhouse.sources.keyed import KeyedTable
from tillhouse.sources.table import Table

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


class ValidationError(RuntimeError):
    """Raised when a staged table version fails validation and is not published."""


class Warehouse:
    """A directory of tables. Defaults to a scratch directory that is removed when the application exits."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = (location or new_scratch_path(spark, "warehouse")).rstrip("/")
        if not location:
            HadoopFileSystem(spark, self.location).remove_at_exit(self.location)

    def table(
        self,
        name: str,
        partition_by: Column | None = None,
        sorted_by: str | None = None,
    ) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        return Table(self.spark, f"{self.location}/{name}", partition_by, sorted_by)

    def keyed_table(self, name: str, key: str) -> KeyedTable:
        """Return a handle to the named table for merging changes on ``key``."""
        return KeyedTable(self.spark, f"{self.location}/{name}", key)

    def table_names(self) -> list[str]:
        """Return the names of all published tables."""
        return [
            name
            for name in HadoopFileSystem(self.spark, self.location).names(self.location)
            if self.table(name).exists()
        ]

    def read(self, name: str) -> DataFrame:
        """Read the current rows of a keyed or unkeyed table."""
        version = self.table(name).published()
        return (
            self.keyed_table(name, version.key).read()
            if version.key
            else version.read()
        )

    def replace(
        self,
        name: str,
        df: DataFrame,
        unique: str | None = None,
        partition_by: Column | None = None,
    ) -> DataFrame:
        """Create or overwrite a table and return the written data.

        If ``unique`` is set, the data is published only if that column has no nulls or duplicates.
        """
        staged_version = self.table(name, partition_by).stage(df)
        written_df = staged_version.read()
        if unique and (
            violation_count := check_key_integrity(written_df, unique)
            .first()
            .surplus_rows
        ):
            raise ValidationError(
                f"{name} has {violation_count} rows with a null or repeated {unique}"
            )
        staged_version.publish()
        return written_df

    def replace_all(self, tables: Mapping[str, DataFrame]) -> list[DataFrame]:
        """Create or overwrite several tables in parallel and return the written data in input order."""
        return run_in_parallel(
            self.spark,
            *[partial(self.replace, name, df) for name, df in tables.items()],
        )

    def compact(self, name: str) -> None:
        """Compact a table's merges or appends into one directory. Call only between runs of the job that writes it."""
        version = self.table(name).published()
        if version.key:
            self.keyed_table(name, version.key).compact()
        elif len(version.folders) > 1 and not version.is_partitioned():
            self.table(name, sorted_by=version.sorted_by).replace(version.read())

    def progress_folder(self, name: str) -> str:
        """Return the checkpoint location of the stream that writes the named table."""
        return f"{self.location}/_streams/{name}"

    def expose(self, name: str, database: str) -> None:
        """Register a table as the catalog view ``database.name``, which tracks its latest version."""
        self.table(name).published().table.expose(database)

    def export(self, name: str, df: DataFrame) -> str:
        """Export ``df`` as CSV files with headers, replacing the directory ``name``, and return its path.

        Files are written to a staging directory and moved into place once complete. The previous
        export is archived under ``_exports``, like an old table version.
        """
        fs = HadoopFileSystem(self.spark, self.location)
        export_path = f"{self.location}/{name}"
        staging_path, archive_path = (
            f"{self.location}/_exports/{name}/{uuid.uuid4().hex}" for _ in range(2)
        )
        df.write.options(**_CSV_OPTIONS).csv(staging_path)
        if fs.exists(export_path):
            fs.move(export_path, archive_path)
        fs.move(staging_path, export_path)
        return export_path
