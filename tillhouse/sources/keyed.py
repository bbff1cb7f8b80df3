"""Stored tables that support inserts, updates and deletes by key."""

from pyspark.sql import Column, DataFrame, SparkSession

from tillhouse.frames import estimate_size_bytes
from tillhouse.operators.changes import (
    apply_changes,
    snapshot_to_changes,
    batch_to_changes,
    get_latest_changes,
    drop_tombstones,
)
from tillhouse.operators.lookup import build_key_filter
from tillhouse.sources.table import Table, Version

# Deltas are compacted into the base once they exceed this fraction of its size.
FOLD_SHARE = 0.25
# Deltas are compacted into a single delta once they span this many directories.
MAX_PENDING_FOLDERS = 16


class KeyedTable:
    """A merge-on-read table in which the latest change to a key replaces all earlier rows for that key.

    Corrections can affect keys of any age, so rewriting the partitions that a batch touches would
    rewrite nearly all of them. A merge therefore writes only the batch, as a delta alongside the base in
    the table's first directory. Reads apply the pending deltas, and the table is compacted only when
    enough have accumulated to justify the rewrite.
    """

    def __init__(self, spark: SparkSession, path: str, key: str):
        self.key = key
        self.stored = Table(spark, path, sorted_by=key, key=key)

    def exists(self) -> bool:
        """Return whether the table has been loaded or merged into."""
        return self.stored.exists()

    def last_batch(self) -> int | None:
        """Return the id of the last merged batch, if any."""
        return self.stored.last_batch()

    def load(self, df: DataFrame) -> None:
        """Load the initial extract, which may contain duplicate keys. Any change supersedes its rows."""
        self.stored.replace(snapshot_to_changes(df))

    def merge(self, changes: DataFrame, batch_id: int | None = None) -> None:
        """Merge a batch of changes from ``feed_to_changes``. Batches may arrive out of order or be replayed."""
        self._add(get_latest_changes(changes, self.key), batch_id)

    def put(self, df: DataFrame, batch_id: int, deleted: Column | bool = False) -> None:
        """Upsert one recomputed row per key, superseding rows from lower batch ids."""
        self._add(batch_to_changes(df, batch_id, deleted), batch_id)

    def compact(self) -> None:
        """Compact all pending deltas into the base, so that reads are plain scans."""
        self.stored.replace(self._newest())

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the current rows. Passing ``keys`` filters to those keys and reads only their Parquet pages."""
        return drop_tombstones(self._newest(keys))

    def _add(self, changes: DataFrame, batch_id: int | None) -> None:
        version, retained_dirs = self.stored.current(), []
        if version:
            base, deltas = _read_base_and_deltas(version)
            changes = changes.select(*version.schema.names)
            retained_dirs = version.folders
            if estimate_size_bytes(deltas) > FOLD_SHARE * estimate_size_bytes(base):
                changes = apply_changes(base, deltas.union(changes), self.key)
                retained_dirs = []
            elif len(version.folders) > MAX_PENDING_FOLDERS:
                changes = get_latest_changes(deltas.union(changes), self.key)
                retained_dirs = version.folders[:1]
        self.stored.stage(changes, retained_dirs, batch_id).publish()

    def _newest(self, keys: DataFrame | None = None) -> DataFrame:
        version = self.stored.published()
        base, deltas = _read_base_and_deltas(version)
        if keys is not None:
            base, deltas = map(build_key_filter(keys, self.key), (base, deltas))
        latest = (
            apply_changes(base, deltas, self.key) if len(version.folders) > 1 else base
        )
        return latest.select(*version.schema.names)


def _read_base_and_deltas(version: Version) -> tuple[DataFrame, DataFrame]:
    return version.read(version.folders[:1]), version.read(version.folders[1:])
