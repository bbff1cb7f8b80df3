"""Splitting a change feed into batches, and reading an extract with its merged changes applied."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.frames import union_by_name
from tillhouse.operators.changes import (
    apply_changes,
    snapshot_to_changes,
    drop_tombstones,
)
from tillhouse.operators.lookup import build_key_filter
from tillhouse.scratch import materialize
from tillhouse.sources.warehouse import Warehouse


def split_into_batches(messages: DataFrame, max_batches: int) -> list[DataFrame]:
    """Split messages into at most ``max_batches`` batches by contiguous ``update_id`` range."""
    update_id = F.col("update_id")
    min_id, max_id = messages.agg(F.min(update_id), F.max(update_id)).first()
    if min_id is None:
        return []
    step = (max_id - min_id) // max_batches + 1
    return [
        messages.filter(update_id.between(lo, min(lo + step - 1, max_id)))
        for lo in range(min_id, max_id + 1, step)
    ]


class PatchedExtract:
    """Selected columns of a raw extract, plus the changes ``merged`` since it was taken.

    The extract is stored twice, sorted by ``key`` and by the ``group`` column used for recomputation,
    so that a batch reads only the Parquet pages containing its keys and groups.
    """

    def __init__(self, warehouse: Warehouse, name: str, key: str, group: str):
        self.merged = warehouse.keyed_table(f"{name}_changes", key)
        self.by_key, self.by_group = (
            warehouse.table(f"{name}s_by_{col}", sorted_by=col) for col in (key, group)
        )

    def load(self, extract: DataFrame) -> None:
        """Write each sorted copy of the extract if it does not already exist."""
        for table in (self.by_key, self.by_group):
            if not table.exists():
                table.replace(extract)

    def past_versions(self, keys: DataFrame) -> DataFrame:
        """Return the stored row versions for ``keys``, including the current ones."""
        return build_key_filter(keys, self.merged.key)(
            union_by_name(self.by_key.read(), *self._merged())
        )

    def after(
        self, changes: DataFrame, group_filter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return the rows selected by ``group_filter``, with previously merged changes and ``changes`` applied.

        The result also includes changed rows that end up in other groups. Those groups are incomplete, so
        the caller must filter them out or join to the requested groups.
        """
        snapshot = materialize(group_filter(self.by_group.read()))
        key = self.merged.key
        for prior_changes in self._merged():
            keys = materialize(
                union_by_name(snapshot, changes, group_filter(prior_changes)).select(
                    key
                )
            )
            changes = materialize(
                union_by_name(changes, build_key_filter(keys, key)(prior_changes))
            )
        return drop_tombstones(
            apply_changes(snapshot_to_changes(snapshot), changes, key)
        )

    def _merged(self) -> list[DataFrame]:
        return [self.merged.stored.read()] if self.merged.exists() else []
