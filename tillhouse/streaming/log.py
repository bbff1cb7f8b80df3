"""A persistent micro-batch log for matching arbitrarily late data against earlier batches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillhouse.operators.lookup import build_key_filter
from tillhouse.sources.warehouse import Warehouse


class BatchLog:
    """An append-only table of rows tagged with their ``batch_id`` and clustered by an integer ``key``."""

    def __init__(self, warehouse: Warehouse, name: str, key: str):
        self.key = key
        self.table = warehouse.table(name, sorted_by=key)

    def add(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch, unless it is a replay, and return its rows as originally written."""
        self.table.append(_with_batch_id(df, batch_id), batch_id)
        return self.table.read().filter(col("batch_id") == batch_id)

    def earlier(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Return rows logged before ``batch_id`` whose keys appear in ``df``."""
        if not self.table.exists():
            return _with_batch_id(df, batch_id).limit(0)
        return build_key_filter(df, self.key)(
            self.table.read().filter(col("batch_id") < batch_id)
        )


def _with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn("batch_id", lit(batch_id).cast("long"))
