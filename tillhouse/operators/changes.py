"""Apply change data capture (CDC) upserts and deletes by key, independent of arrival order.

Each change is a full row version with three metadata columns: a timestamp, a sequence number that
breaks timestamp ties, and a delete flag. Deletes are retained as tombstones so that an older,
late-arriving change cannot restore the key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit, max_by, struct

from tillhouse.operators.joins import skew_join

VERSION_COLUMNS = CHANGED_AT, SEQUENCE, DELETED = (
    "_changed_at",
    "_sequence",
    "_deleted",
)


def _with_version_columns(
    df: DataFrame,
    changed_at: Column | None,
    sequence: Column | int | None,
    deleted: Column | bool,
) -> DataFrame:
    return df.withColumns(
        {
            CHANGED_AT: lit(changed_at).cast("timestamp_ntz"),
            SEQUENCE: lit(sequence).cast("long"),
            DELETED: lit(deleted),
        }
    )


def snapshot_to_changes(df: DataFrame) -> DataFrame:
    """Convert snapshot rows to change records that sort before any other change."""
    return _with_version_columns(df, None, None, False)


def feed_to_changes(messages: DataFrame, deleted: Column | bool = False) -> DataFrame:
    """Convert change feed messages to change records versioned by ``updated_at``, then ``update_id``."""
    return _with_version_columns(messages, col("updated_at"), col("update_id"), deleted)


def batch_to_changes(
    df: DataFrame, batch_id: int, deleted: Column | bool = False
) -> DataFrame:
    """Convert a batch's recomputed rows to change records that supersede those of earlier batches."""
    return _with_version_columns(df, None, batch_id, deleted)


def get_latest_changes(changes: DataFrame, key: str) -> DataFrame:
    """Return the latest change for each non-null key. Partial aggregation shuffles one row per key from each task."""
    latest_change = max_by(struct(*changes.columns), struct(CHANGED_AT, SEQUENCE))
    return (
        changes.filter(isnotnull(key))
        .groupBy(key)
        .agg(latest_change.alias("newest"))
        .select("newest.*")
    )


def apply_changes(target: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Upsert ``changes`` into ``target``, keeping only each changed key's latest version, which may be the existing one."""
    unchanged = skew_join(target, changes, key, "left_anti").select(*target.columns)
    existing_versions = target.filter(isnotnull(SEQUENCE)).join(
        changes.select(key).distinct(), key, "left_semi"
    )
    return unchanged.unionByName(
        get_latest_changes(existing_versions.unionByName(changes), key)
    )


def drop_tombstones(versions: DataFrame) -> DataFrame:
    """Filter out deleted rows and drop the version columns."""
    return versions.filter(~col(DELETED)).drop(*VERSION_COLUMNS)


def with_feed_applied(extract: DataFrame, messages: DataFrame, key: str) -> DataFrame:
    """Apply a full change feed to an extract. The feed's optional ``deleted`` column marks keys for deletion."""
    changes = feed_to_changes(
        messages, col("deleted") if "deleted" in messages.columns else False
    )
    return drop_tombstones(
        apply_changes(
            snapshot_to_changes(extract),
            changes.select(*extract.columns, *VERSION_COLUMNS),
            key,
        )
    )
