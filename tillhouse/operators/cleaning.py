"""Raw-to-silver transformations: normalisation, derived columns, invalid row filtering and deduplication."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    trim,
    when,
    xxhash64,
)

from tillhouse.frames import union_by_name
from tillhouse.functions.dates import days_between, year_of
from tillhouse.functions.nulls import any_null, all_not_null
from tillhouse.functions.numbers import null_to_zero, percent, round_money
from tillhouse.functions.revenue import has_status, net_item_price
from tillhouse.functions.segments import age_band, is_late
from tillhouse.functions.text import (
    normalise_lower,
    normalise_upper_or_null,
    normalise_upper,
)
from tillhouse.operators.joins import skew_join
from tillhouse.operators.profiling import count_conditions, count_by_key
from tillhouse.rules import (
    AGE_BAND_FLOORS,
    DEFAULT_RULES,
    RETURNED,
    RETURNS,
    SILVER_AGE_BANDS,
    Rules,
)
from tillhouse.sources.schemas import ITEMS, ORDERS, USERS, ShopTables

# Columns that must be non-null for a raw row to be loaded into the silver layer.
REQUIRED_COLUMNS = {
    USERS: ("id",),
    ORDERS: ("user_id",),
    ITEMS: ("order_id", "user_id"),
}

_USER_DETAILS = (
    "email",
    "first_name",
    "last_name",
    "age",
    "gender",
    "country",
    "state",
    "city",
    "postal_code",
)


def normalise_users(users: DataFrame) -> DataFrame:
    """Normalise email, country and state. Null ages are set to 0 rather than estimated."""
    return users.withColumnRenamed("id", "user_id").withColumns(
        {
            "email": normalise_lower("email"),
            "country": normalise_upper("country"),
            "state": normalise_upper("state"),
            "age": null_to_zero("age"),
        }
    )


def clean_users(users: DataFrame) -> DataFrame:
    """Normalise users with a non-null id and add their sign-up cohort and age band."""
    return normalise_users(
        users.filter(all_not_null(*REQUIRED_COLUMNS[USERS]))
    ).withColumns(
        {
            "safra_cadastro": year_of("created_at"),
            "faixa_etaria": age_band(col("age"), SILVER_AGE_BANDS),
        }
    )


def clean_orders(orders: DataFrame) -> DataFrame:
    """Drop orders with a null user id."""
    return orders.filter(all_not_null(*REQUIRED_COLUMNS[ORDERS]))


def shipping_measures(
    created_at_column: str, rules: Rules = DEFAULT_RULES
) -> dict[str, Column]:
    """Return expressions for the days from ``created_at_column`` to shipping and delivery, and the late flag."""
    days_to_ship = days_between(created_at_column, "shipped_at")
    return {
        "dias_para_envio": days_to_ship,
        "dias_para_entrega": days_between(created_at_column, "delivered_at"),
        "envio_atrasado": is_late(days_to_ship, rules),
    }


def clean_orders_with_sla(orders: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Clean orders, add shipping measures and rename columns that would collide with item columns."""
    renamed = clean_orders(orders).select(
        "order_id",
        "user_id",
        col("status").alias("order_status"),
        "num_of_item",
        col("created_at").alias("order_created_at"),
        "shipped_at",
        "delivered_at",
        "returned_at",
    )
    return renamed.withColumns(shipping_measures("order_created_at", rules))


def price_items(items: DataFrame) -> DataFrame:
    """Round prices to cents and add the returned flag and revenue net of returns."""
    rounded = items.withColumnRenamed("id", "item_id").withColumn(
        "sale_price", round_money("sale_price")
    )
    return rounded.withColumns(
        {
            "foi_devolvido": has_status(RETURNED),
            "receita_liquida": net_item_price(col("sale_price"), RETURNS),
        }
    )


def clean_items(items: DataFrame) -> DataFrame:
    """Drop items with a null order or user id and add the pricing columns."""
    return price_items(items.filter(all_not_null(*REQUIRED_COLUMNS[ITEMS])))


def clean_shop(raw: ShopTables, rules: Rules = DEFAULT_RULES) -> ShopTables:
    """Build the silver users, orders and items tables."""
    return ShopTables(
        clean_users(raw.users),
        clean_orders_with_sla(raw.orders, rules),
        clean_items(raw.items),
    )


def find_incomplete_rows(df: DataFrame, *required_columns: str) -> DataFrame:
    """Return rows with a null in any required column; ``reason`` is ``null_<column>`` for the first such column."""
    reason = coalesce(
        *[when(isnull(column), f"null_{column}") for column in required_columns]
    )
    return df.filter(any_null(*required_columns)).select(reason.alias("reason"), "*")


def find_rejected_rows(raw: ShopTables) -> DataFrame:
    """Return the full raw rows rejected by cleaning, with their source table and rejection reason."""
    rejected_dfs = [
        find_incomplete_rows(df, *REQUIRED_COLUMNS[table_name]).select(
            lit(table_name).alias("table_name"), "*"
        )
        for table_name, df in {
            USERS: raw.users,
            ORDERS: raw.orders,
            ITEMS: raw.items,
        }.items()
    ]
    return union_by_name(*rejected_dfs)


def summarise_cleaning_impact(users: DataFrame) -> DataFrame:
    """Return a single row with counts of the user rows each cleaning rule changes or cannot classify."""
    age = null_to_zero("age")
    return count_conditions(
        users,
        "total_registros",
        {
            "nulos_age_antes": isnull("age"),
            "pais_nao_padronizado_antes": trim("country") != normalise_upper("country"),
            "substituidos_por_zero": age == 0,
            "sem_faixa_etaria": age < AGE_BAND_FLOORS[0],
        },
    )


def preview_cleaned_users(users: DataFrame, limit: int) -> DataFrame:
    """Return cleaned ages and sign-up times for the first ``limit`` users by id."""
    preview = users.select(
        "id",
        null_to_zero("age").alias("age_limpa"),
        year_of("created_at").alias("ano_cadastro"),
        col("created_at").alias("data_cadastro_ts"),
    )
    return preview.orderBy(
        *map(asc_nulls_last, ["id", "data_cadastro_ts", "age_limpa"])
    ).limit(limit)


def deduplicate_users(users: DataFrame) -> DataFrame:
    """Keep the row with the latest sign-up per id, breaking ties on the other columns ascending, nulls last.

    Taking the minimum of a sort key allows partial aggregation, so each task shuffles one candidate
    per id. Duplicates are flagged as conflicting when the 64-bit hashes of their sort keys differ.
    """
    created_at_desc = lit("1970-01-01").cast("timestamp_ntz") - col("created_at")
    sort_columns = [
        isnull("created_at").alias("undated"),
        created_at_desc.alias("age_of_row"),
        "created_at",
    ]
    for column in _USER_DETAILS:
        sort_columns += [isnull(column).alias(f"no_{column}"), column]
    return (
        users.filter(all_not_null("id"))
        .select("id", struct(*sort_columns).alias("row"))
        .withColumn("hash", xxhash64("row"))
        .groupBy("id")
        .agg(
            F.min("row").alias("row"),
            count("*").alias("source_rows"),
            (F.min("hash") != F.max("hash")).alias("conflicting"),
        )
        .select(
            "id",
            *[f"row.{column}" for column in (*_USER_DETAILS, "created_at")],
            "source_rows",
            "conflicting",
        )
    )


def apply_country_aliases(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Map ``country`` to its canonical name, falling back to the normalised value; ``mapped`` flags alias matches."""
    alias_lookup = aliases.select("alias", col("country").alias("_meant"))
    resolved = skew_join(
        df.withColumn("alias", normalise_upper_or_null("country")),
        alias_lookup,
        "alias",
    ).withColumns(
        {"country": coalesce("_meant", "alias"), "mapped": isnotnull("_meant")}
    )
    return resolved.select(*df.columns, "mapped")


def count_users_by_canonical_country(users: DataFrame, aliases: DataFrame) -> DataFrame:
    """Count user rows per canonical country; unmapped values are grouped by their normalised spelling."""
    variant_counts = count_by_key(users, "country", "rows").withColumn(
        "raw", col("country")
    )
    return (
        apply_country_aliases(variant_counts, aliases)
        .groupBy("country", "mapped")
        .agg(F.sum("rows").alias("user_rows"), count("raw").alias("raw_spellings"))
        .withColumn("pct_of_rows", percent("user_rows", users.agg(count("*")).scalar()))
    )
