"""The item-level analytical base table and reconciliation checks for its joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, xxhash64

from tillhouse.frames import alias_columns, union_by_name
from tillhouse.functions.numbers import (
    from_cents,
    to_cents,
    null_to_zero,
    ratio,
    sum_where,
)
from tillhouse.operators.joins import skew_join
from tillhouse.operators.ordering import flag_one_row_per_key
from tillhouse.operators.skew import (
    UNKNOWN_SKEW,
    ShopSkew,
    find_hot_keys,
    find_hot_keys_of,
)
from tillhouse.sources.schemas import ShopTables

_ITEM_KEYS = ("item_id", "order_id", "user_id", "product_id")
_USER_COLUMNS = (
    "email",
    "country",
    "state",
    "city",
    "age",
    "gender",
    "faixa_etaria",
    "safra_cadastro",
    "user_created_at",
)
_ORDER_COLUMNS = (
    "order_status",
    "num_of_item",
    "order_created_at",
    "shipped_at",
    "delivered_at",
    "returned_at",
    "dias_para_envio",
    "dias_para_entrega",
    "envio_atrasado",
)
_ITEM_VALUE_COLUMNS = ("item_status", "sale_price", "receita_liquida", "foi_devolvido")


def join_item_base(silver: ShopTables, skew: ShopSkew = UNKNOWN_SKEW) -> DataFrame:
    """Left join silver items to all matching order and user rows, using each item's own ``user_id``."""
    items = silver.items.withColumnRenamed("status", "item_status").select(
        *_ITEM_KEYS, *_ITEM_VALUE_COLUMNS
    )
    users = silver.users.withColumnRenamed("created_at", "user_created_at")
    # Pack columns into a struct, which sorts and joins copy as one block of bytes instead of field by field.
    orders = silver.orders.select("order_id", struct(*_ORDER_COLUMNS).alias("order"))
    users = users.select("user_id", struct(*_USER_COLUMNS).alias("user"))
    hot_orders, hot_users = find_hot_keys_of(items, ["order_id"], ["user_id"])
    with_orders = skew_join(
        items,
        orders,
        "order_id",
        right_repeats=True,
        hot_left=hot_orders,
        hot_right=skew.orders,
    )
    joined = skew_join(
        with_orders,
        users,
        "user_id",
        right_repeats=True,
        hot_left=hot_users,
        hot_right=skew.accounts,
    )
    return joined.select(*_ITEM_KEYS, "user.*", "order.*", *_ITEM_VALUE_COLUMNS)


def compute_control_totals(silver: ShopTables) -> DataFrame:
    """Return one row of expected totals for ``join_item_base`` without building the base table.

    Items are joined to one summary row per order, summed per user and multiplied by the user's row
    count. Duplicate keys therefore have the same weight as in the base table, without join fan-out.
    """
    order_aggs = {
        "late": count_if("envio_atrasado"),
        "ship_days": F.sum("dias_para_envio"),
        "shipped": count("dias_para_envio"),
        "delivery_days": F.sum("dias_para_entrega"),
        "delivered": count("dias_para_entrega"),
    }
    orders = silver.orders.groupBy("order_id").agg(
        count("*").alias("order_rows"), *alias_columns(order_aggs)
    )
    users = silver.users.groupBy("user_id").agg(
        count("*").alias("user_rows"), count("country").alias("located")
    )
    items = silver.items.select("order_id", "user_id", "sale_price", "receita_liquida")

    order_rows, user_rows = (
        coalesce(name, lit(1)) for name in ("order_rows", "user_rows")
    )
    user_aggs = {
        "lines": F.sum(order_rows),
        "gross": F.sum(to_cents("sale_price") * order_rows),
        "net": F.sum(to_cents("receita_liquida") * order_rows),
        **{name: F.sum(name) for name in order_aggs},
    }
    hot_keys = find_hot_keys(items, ["order_id"])
    joined = skew_join(
        flag_one_row_per_key(items, "order_id", "counted", hot_keys),
        orders,
        "order_id",
        hot_left=hot_keys,
    )
    buyers = joined.groupBy("user_id").agg(
        *alias_columns(user_aggs), count_if("counted").alias("orders")
    )
    totals = {name: F.sum(col(name) * user_rows) for name in user_aggs}
    return buyers.join(users, "user_id", "left").agg(
        null_to_zero(totals["lines"]).alias("total_itens"),
        null_to_zero(F.sum("orders")).alias("pedidos_unicos"),
        count("*").alias("usuarios_unicos"),
        from_cents(totals["gross"]).alias("receita_bruta_total"),
        from_cents(totals["net"]).alias("receita_liquida_total"),
        from_cents(totals["gross"] - totals["net"]).alias("perda_por_devolucoes"),
        null_to_zero(F.sum(col("lines") * (user_rows - null_to_zero("located")))).alias(
            "itens_sem_pais"
        ),
        null_to_zero(totals["late"]).alias("envios_atrasados"),
        ratio(totals["ship_days"], totals["shipped"], 1).alias("avg_dias_para_envio"),
        ratio(totals["delivery_days"], totals["delivered"], 1).alias(
            "avg_dias_para_entrega"
        ),
    )


def compute_item_coverage(items: DataFrame, base: DataFrame) -> DataFrame:
    """Return one row counting the silver items missing from the base table and the rows added by duplicate keys.

    Row counts are compared per item, using a 64-bit hash of its keys, so that extra rows for one
    item cannot mask the loss of another.
    """
    item_hash = xxhash64(*_ITEM_KEYS).alias("item")
    combined = union_by_name(
        items.select(item_hash, lit(False).alias("joined")),
        base.select(item_hash, lit(True).alias("joined")),
    )
    item_counts = combined.groupBy("item").agg(
        count_if(~col("joined")).alias("before"), count_if("joined").alias("after")
    )
    count_diff = col("after") - col("before")
    return item_counts.agg(
        null_to_zero(F.sum("before")).alias("clean_items"),
        null_to_zero(F.sum("after")).alias("base_rows"),
        sum_where(count_diff < 0, -count_diff).alias("lost_items"),
        sum_where(count_diff > 0, count_diff).alias("rows_added_by_repeats"),
    )
