"""Persist fitted models in the warehouse as single-row tables."""

from dataclasses import asdict, fields, is_dataclass
from typing import Self

from pyspark.sql import Row

from tillhouse.frames import create_single_row_df
from tillhouse.sources.warehouse import Warehouse


class SerializableModel:
    """Base class for dataclasses containing only numbers, strings, lists of those and nested serializable models."""

    def save(self, warehouse: Warehouse, table_name: str) -> None:
        """Save the model to ``table_name``, replacing any existing table."""
        warehouse.replace(
            table_name, create_single_row_df(warehouse.spark, **asdict(self))
        )

    @classmethod
    def load(cls, warehouse: Warehouse, table_name: str) -> Self:
        """Load a saved model from the warehouse."""
        return cls._from_row(warehouse.read(table_name).first())

    @classmethod
    def _from_row(cls, row: Row) -> Self:
        values = {field.name: (field.type, row[field.name]) for field in fields(cls)}
        return cls(
            **{
                name: type_._from_row(value) if is_dataclass(type_) else value
                for name, (type_, value) in values.items()
            }
        )
