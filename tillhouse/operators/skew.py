"""Data skew detection: find hot keys, such as a shared guest account, with too many rows for one task."""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, desc, expr, lit, posexplode, xxhash64

from tillhouse.frames import fits_broadcast

_log = logging.getLogger(__name__)

# Fraction of rows sampled to count keys. Sampling affects partitioning, never which rows are kept.
COUNTED_SHARE = 0.01
# A key with fewer occurrences than this in the sample may be sampling noise.
MIN_OCCURRENCES = 4
# A key is hot when it would fill more than this fraction of an average shuffle partition.
HOT_PARTITION_FRACTION = 1 / 4
# Hot keys are split into salt buckets of about this fraction of an average shuffle partition.
SLICE_PARTITION_FRACTION = 1 / 16


@dataclass(frozen=True)
class HotKeys:
    """Hot values of the key formed by ``columns``. ``slices`` maps each value's hash to its salt bucket count."""

    columns: Sequence[str]
    slices: Mapping[int, int]

    def __bool__(self) -> bool:
        return bool(self.slices)

    def is_hot(self) -> Column:
        """Return whether a row has a hot key; never null."""
        return xxhash64(*self.columns).isin(*self.slices) if self else lit(False)

    def slice_count(self) -> Column:
        """Return the number of salt buckets for a row's key, which must be hot."""
        entries = ", ".join(
            f"{key_hash}L, {count}" for key_hash, count in self.slices.items()
        )
        return expr(f"map({entries})")[xxhash64(*self.columns)]


NO_HOT_KEYS = HotKeys((), {})


@dataclass(frozen=True)
class ShopSkew:
    """Hot keys of the users and cleaned orders, for reuse across joins. Each join detects any not provided."""

    accounts: HotKeys | None = None
    orders: HotKeys | None = None
    buyers: HotKeys | None = None

    @classmethod
    def find(cls, users: DataFrame, clean_orders: DataFrame) -> Self:
        """Detect hot keys in both tables, scanning each once."""
        hot_accounts = find_hot_keys(
            users.select(col("id").alias("user_id")), ["user_id"]
        )
        return cls(
            hot_accounts, *find_hot_keys_of(clean_orders, ["order_id"], ["user_id"])
        )


UNKNOWN_SKEW = ShopSkew()


def find_hot_keys(rows: DataFrame, columns: Sequence[str]) -> HotKeys:
    """Detect hot values of a key, including null, in a single scan of its columns."""
    return find_hot_keys_of(rows, columns)[0]


def find_hot_keys_of(rows: DataFrame, *keys: Sequence[str]) -> list[HotKeys]:
    """Detect hot values of several keys in a single scan. A table small enough to broadcast has none."""
    if fits_broadcast(rows):
        return [NO_HOT_KEYS] * len(keys)
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_counts = (
        rows.select(*dict.fromkeys(column for columns in keys for column in columns))
        .sample(fraction=COUNTED_SHARE, seed=0)
        .select(
            posexplode(array(*[xxhash64(*columns) for columns in keys])).alias(
                "key", "key_hash"
            )
        )
        .rollup("key", "key_hash")
        .count()
        .filter(col("count") >= MIN_OCCURRENCES)
        .orderBy(desc("count"), "key", "key_hash")
    )
    # At most this many values per key can exceed the threshold, so the limit never drops a hot value.
    max_hot_values = math.ceil(num_partitions / HOT_PARTITION_FRACTION)
    top_counts = sample_counts.take(len(keys) * (max_hot_values + 1) + 1)
    counts_per_key = [
        {key_hash: count for key, key_hash, count in top_counts if key == index}
        for index in range(len(keys))
    ]
    return [
        _select_hot_keys(columns, counts, num_partitions)
        for columns, counts in zip(keys, counts_per_key, strict=True)
    ]


def _select_hot_keys(
    columns: Sequence[str], counts: dict[int | None, int], num_partitions: int
) -> HotKeys:
    avg_partition_size = counts.pop(None, 0) / num_partitions
    salt_counts = {
        key_hash: math.ceil(count / (avg_partition_size * SLICE_PARTITION_FRACTION))
        for key_hash, count in counts.items()
        if count > avg_partition_size * HOT_PARTITION_FRACTION
    }
    if salt_counts:
        _log.info("Found %d hot values of %s", len(salt_counts), ", ".join(columns))
    return HotKeys(columns, salt_counts)
