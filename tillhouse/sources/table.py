"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet directory deletes it first, so a concurrent read or a crash can expose a partial
table. Instead, each write goes to a new directory, and a small version manifest then lists the
directories that make up the table::

    <table>/data/<write>/...
    <table>/versions/0000000007.json
    <table>/views/<database>

Readers use the latest manifest. Nothing is ever deleted; ``Table.unused_folders`` lists what
a retention policy may expire. Each table expects one writer at a time.
"""

import bisect
import itertools
import json
import logging
import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tillhouse.frames import estimate_size_bytes
from tillhouse.operators.lookup import cluster_by_column
from tillhouse.sources.files import HadoopFileSystem, escape_glob
from tillhouse.sources.views import build_view_query

_log = logging.getLogger(__name__)

Partition = date | int | None

_PARTITION_COLUMN = "_partition"
_VERSION_STATE = ("key", "sorted_by", "folders", "batch_id")

# Once a table has this many directories, an append compacts the most recent ones with the new rows.
MAX_APPENDED_FOLDERS = 12


@dataclass(frozen=True)
class Version:
    """A staged or published table snapshot. ``batch_id`` is the last input batch it includes."""

    table: "Table"
    number: int
    schema: StructType
    key: str | None
    sorted_by: str | None
    folders: list[str]
    batch_id: int | None

    def paths(self, folders: Sequence[str] | None = None) -> list[str]:
        """Return the full paths of ``folders``, defaulting to all data directories in this version."""
        return [
            f"{self.table.path}/data/{folder}"
            for folder in (self.folders if folders is None else folders)
        ]

    def is_partitioned(self) -> bool:
        """Return whether this version's data is partitioned."""
        return any(_PARTITION_COLUMN in folder for folder in self.folders)

    def folders_of(self, partitions: Collection[Partition]) -> list[str]:
        """Return the data directories for the given partitions."""
        names = {
            f"{_PARTITION_COLUMN}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"
            for value in partitions
        }
        return [folder for folder in self.folders if folder.rpartition("/")[2] in names]

    def read(self, folders: Sequence[str] | None = None) -> DataFrame:
        """Read this version, optionally restricted to ``folders``."""
        spark = self.table.spark
        paths = list(map(escape_glob, self.paths(folders)))
        if not paths:
            columns = [
                lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            ]
            return spark.range(1).select(*columns).limit(0)
        return spark.read.schema(self.schema).parquet(*paths)

    def publish(self) -> "Version":
        """Commit this version and refresh the table's views. Fails if another was published since it was staged."""
        metadata = {name: getattr(self, name) for name in _VERSION_STATE}
        manifest_json = json.dumps({**metadata, "schema": self.schema.jsonValue()})
        self.table.files.create(self.table.version_file(self.number), manifest_json)
        _log.info("Published version %d of %s", self.number, self.table.path)
        for database in self.table.files.names(f"{self.table.path}/views"):
            self.point_view(database)
        return self

    def point_view(self, database: str) -> None:
        """Create or replace the table's view in a catalog database.

        A partitioned table also gets ``<name>_by_period``, which supports partition pruning on ``period``.
        """
        spark = self.table.spark
        data_path = self.table.files.absolute(f"{self.table.path}/data")
        name = self.table.path.rpartition("/")[2]
        base_view = f"{database}.`{name}`"
        period_view = f"{database}.`{name}_by_period`"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        for view in (
            (base_view, period_view)
            if self.is_partitioned() or spark.catalog.tableExists(period_view)
            else (base_view,)
        ):
            query = build_view_query(
                data_path, self.folders, self.schema, self.key, view == period_view
            )
            spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")


class Table:
    """A versioned table that supports full overwrites, partition overwrites and appends.

    ``partition_by`` is a low-cardinality date or integer expression, such as a row's month.
    ``sorted_by`` names a column to cluster by instead of partitioning, for ``build_key_filter``.
    ``key`` marks the table as a change log keyed on that column, which ``KeyedTable`` reads.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Column | None = None,
        sorted_by: str | None = None,
        key: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.files = HadoopFileSystem(spark, path)
        self.partition_by = partition_by
        self.sorted_by = sorted_by
        self.key = key

    def version_file(self, number: int) -> str:
        """Return the manifest path for a version number."""
        return f"{self.path}/versions/{number:010d}.json"

    def current(self) -> Version | None:
        """Return the latest published version, if any. Contiguous numbering allows binary search without a listing."""

        def is_missing(number: int) -> bool:
            return not self.files.exists(self.version_file(number))

        upper_bound = next(
            2**power for power in itertools.count() if is_missing(2**power)
        )
        number = (
            bisect.bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        if number == 0:
            return None
        manifest = json.loads(self.files.read(self.version_file(number)))
        return Version(
            self,
            number,
            StructType.fromJson(manifest["schema"]),
            *map(manifest.get, _VERSION_STATE),
        )

    def expose(self, database: str) -> None:
        """Register a catalog view, named after the table, that is refreshed on every publish."""
        if version := self.current():
            version.point_view(database)
        if not self.files.exists(marker := f"{self.path}/views/{database}"):
            self.files.create(marker, "")

    def published(self) -> Version:
        """Return the latest published version, or raise ``FileNotFoundError`` if there is none."""
        version = self.current()
        if version is None:
            raise FileNotFoundError(f"No table has been published at {self.path}")
        return version

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return self.current() is not None

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the latest published version, optionally restricted to ``partitions``."""
        version = self.published()
        return version.read(
            None if partitions is None else version.folders_of(partitions)
        )

    def last_batch(self) -> int | None:
        """Return the highest committed batch id, if any."""
        version = self.current()
        return version.batch_id if version else None

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a batch is already committed and must be skipped on replay."""
        last_batch_id = self.last_batch()
        return last_batch_id is not None and last_batch_id >= batch_id

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Return the distinct partition values in ``df``."""
        return [value for (value,) in df.select(self.partition_by).distinct().collect()]

    def in_partitions(self, partitions: Collection[Partition]) -> Column:
        """Return a predicate that matches rows in any of ``partitions``."""
        predicate = self.partition_by.isin(
            [value for value in partitions if value is not None]
        )
        return (
            predicate | self.partition_by.isNull() if None in partitions else predicate
        )

    def stage(
        self,
        df: DataFrame,
        retained_folders: Sequence[str] = (),
        batch_id: int | None = None,
    ) -> Version:
        """Write ``df`` and return the next version, including ``retained_folders``, without publishing it."""
        previous = self.current()
        number, last_batch_id = (
            (previous.number, previous.batch_id) if previous else (0, None)
        )
        batch_id = max(
            (batch for batch in (last_batch_id, batch_id) if batch is not None),
            default=None,
        )
        folders = [*retained_folders, *self._write(df)]
        return Version(
            self, number + 1, df.schema, self.key, self.sorted_by, folders, batch_id
        )

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[Partition] | None = None,
        batch_id: int | None = None,
    ) -> Version:
        """Overwrite the whole table, or only the given partitions."""
        previous, retained_folders = self.current(), []
        if previous and partitions is not None:
            replaced_folders = set(previous.folders_of(partitions))
            retained_folders = [
                folder for folder in previous.folders if folder not in replaced_folders
            ]
        return self.stage(df, retained_folders, batch_id).publish()

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append ``df`` to the table, unless ``batch_id`` is already committed."""
        if batch_id is not None and self.has_batch(batch_id):
            return
        previous = self.current()
        retained_folders = previous.folders if previous else []
        if len(retained_folders) >= MAX_APPENDED_FOLDERS and self.partition_by is None:
            # To limit write amplification, compact an older directory only once the newer ones add up to its size.
            sizes = [
                estimate_size_bytes(previous.read([folder]))
                for folder in retained_folders
            ]
            cutoff = len(retained_folders) - 1
            while cutoff and sizes[cutoff - 1] <= sum(sizes[cutoff:]):
                cutoff -= 1
            df, retained_folders = (
                df.unionByName(previous.read(retained_folders[cutoff:])),
                retained_folders[:cutoff],
            )
        self.stage(df, retained_folders, batch_id).publish()

    def unused_folders(self) -> list[str]:
        """List directories from earlier versions or aborted runs that the current version does not reference."""
        version = self.current()
        referenced = (
            {folder.partition("/")[0] for folder in version.folders}
            if version
            else set()
        )
        return [
            f"{self.path}/data/{name}"
            for name in self.files.names(f"{self.path}/data")
            if name not in referenced
        ]

    def _write(self, df: DataFrame) -> list[str]:
        """Write ``df`` to a new directory and return that directory, or its partition subdirectories."""
        folder = uuid.uuid4().hex
        path = f"{self.path}/data/{folder}"
        if self.partition_by is None:
            (
                cluster_by_column(df, self.sorted_by) if self.sorted_by else df
            ).write.parquet(path)
            return [folder]
        # Without rebalancing, every task would write a file to every partition.
        rebalanced_df = df.withColumn(_PARTITION_COLUMN, self.partition_by).hint(
            "rebalance", _PARTITION_COLUMN
        )
        rebalanced_df.write.parquet(path, partitionBy=_PARTITION_COLUMN)
        return [
            f"{folder}/{name}"
            for name in self.files.names(path, f"{_PARTITION_COLUMN}=*")
        ]
