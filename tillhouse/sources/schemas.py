"""Names and declared schemas of the raw tables. Timestamps are UTC, stored without a time zone."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

USERS = "shop_users"
ORDERS = "shop_orders"
ITEMS = "shop_order_items"
USER_UPDATES = "user_updates"
ORDER_UPDATES = "order_updates"
ITEM_UPDATES = "item_updates"
USER_EXPORT_LINES = "user_export_lines"
COUNTRY_ALIASES = "country_aliases"

_LONG = LongType()
_TEXT = StringType()
_TIME = TimestampNTZType()

_MESSAGE_FIELDS = {"update_id": _LONG, "updated_at": _TIME}
_LIFECYCLE_FIELDS = {
    "created_at": _TIME,
    "shipped_at": _TIME,
    "delivered_at": _TIME,
    "returned_at": _TIME,
}
_USER_FIELDS = {
    "id": _LONG,
    "email": _TEXT,
    "first_name": _TEXT,
    "last_name": _TEXT,
    "age": _LONG,
    "gender": _TEXT,
    "country": _TEXT,
    "state": _TEXT,
    "city": _TEXT,
    "postal_code": _TEXT,
    "created_at": _TIME,
}
_ORDER_FIELDS = {
    "order_id": _LONG,
    "user_id": _LONG,
    "status": _TEXT,
    **_LIFECYCLE_FIELDS,
    "num_of_item": _LONG,
}
_ITEM_FIELDS = {
    "id": _LONG,
    "order_id": _LONG,
    "user_id": _LONG,
    "product_id": _LONG,
    "status": _TEXT,
    "sale_price": DoubleType(),
    **_LIFECYCLE_FIELDS,
}


def _build_schema(columns: dict[str, DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    USERS: _build_schema(_USER_FIELDS),
    ORDERS: _build_schema(_ORDER_FIELDS),
    ITEMS: _build_schema(_ITEM_FIELDS),
    USER_UPDATES: _build_schema(
        {**_MESSAGE_FIELDS, **_USER_FIELDS, "deleted": BooleanType()}
    ),
    ORDER_UPDATES: _build_schema({**_MESSAGE_FIELDS, **_ORDER_FIELDS}),
    ITEM_UPDATES: _build_schema({**_MESSAGE_FIELDS, **_ITEM_FIELDS}),
    USER_EXPORT_LINES: _build_schema(
        {"line_id": _LONG, "file_name": _TEXT, "line": _TEXT}
    ),
    COUNTRY_ALIASES: _build_schema({"alias": _TEXT, "country": _TEXT}),
}


class ShopTables(NamedTuple):
    """The three shop tables, raw or cleaned."""

    users: DataFrame
    orders: DataFrame
    items: DataFrame
