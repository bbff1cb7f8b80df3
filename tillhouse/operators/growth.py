"""Monthly revenue and growth metrics. All windows run over data already aggregated by month."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    count_if,
    lag,
    lead,
    when,
)

from tillhouse.functions.dates import explode_months, truncate_to_month
from tillhouse.functions.nulls import all_not_null
from tillhouse.functions.numbers import (
    from_cents,
    to_cents,
    null_to_zero,
    percent_change,
    round_money,
    sum_columns,
)
from tillhouse.functions.revenue import gross_revenue
from tillhouse.operators.joins import skew_join
from tillhouse.operators.ordering import flag_one_row_per_key
from tillhouse.operators.rollups import item_totals, with_country
from tillhouse.operators.skew import NO_HOT_KEYS, find_hot_keys
from tillhouse.rules import RETURNS_AND_CANCELLATIONS

_AMOUNT_COLUMNS = {
    "gross": "receita_bruta",
    "net": "receita_liquida",
    "lost": "perda_devolucoes",
}


def compute_monthly_revenue(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute revenue, order count and active and new customer counts by item sale month.

    Items are summed per order and month, then joined to orders once, so duplicate order rows multiply
    their item totals. All metrics are derived from a single aggregation by user and month.
    """
    order_totals = item_totals(
        items, RETURNS_AND_CANCELLATIONS, truncate_to_month("created_at").alias("mes")
    )
    order_rows = orders.filter(all_not_null("order_id")).select(
        "order_id", "user_id", truncate_to_month("created_at").alias("ordered")
    )
    hot_keys = find_hot_keys(order_rows, ["order_id"])
    order_rows = flag_one_row_per_key(order_rows, "order_id", "counted", hot_keys)
    joined = skew_join(
        order_totals,
        order_rows,
        "order_id",
        right_repeats=True,
        hot_left=NO_HOT_KEYS,
        hot_right=hot_keys,
    )
    first_month = F.min("ordered").over(Window.partitionBy("user_id"))
    return (
        joined.groupBy("user_id", "mes")
        .agg(
            *sum_columns(*_AMOUNT_COLUMNS),
            count_if("counted").alias("orders"),
            F.min("ordered").alias("ordered"),
        )
        .withColumn("new", all_not_null("user_id") & (col("ordered") == first_month))
        .groupBy("mes")
        .agg(
            *[
                round_money(F.sum(name)).alias(label)
                for name, label in _AMOUNT_COLUMNS.items()
            ],
            F.sum("orders").alias("total_pedidos"),
            count("user_id").alias("clientes_ativos"),
            count_if("new").alias("novos_clientes"),
        )
    )


def with_growth(monthly_revenue: DataFrame) -> DataFrame:
    """Add MoM and YoY growth and a three-month moving average to the output of ``compute_monthly_revenue``.

    The windows are row-based (lags of 1 and 12), so months without sales, which have no row, shift the
    comparison. ``compute_growth_by_country`` fills these gaps.
    """
    window = Window.orderBy("mes")
    rolling_window = window.rowsBetween(-2, 0)
    gross = to_cents("receita_bruta")
    prev_month_gross = lag(gross, 1).over(window)
    prev_year_gross = lag(gross, 12).over(window)
    return monthly_revenue.withColumns(
        {
            "receita_mes_anterior": from_cents(prev_month_gross),
            "variacao_mom_pct": percent_change(gross, prev_month_gross, 1),
            "receita_ano_anterior": from_cents(prev_year_gross),
            "variacao_yoy_pct": percent_change(gross, prev_year_gross, 1),
            "media_movel_3m": from_cents(avg(gross).over(rolling_window)),
        }
    ).orderBy("mes")


def compute_monthly_country_revenue(items: DataFrame, users: DataFrame) -> DataFrame:
    """Compute unrounded ``gross_revenue`` per country and month from items with an order ID and a timestamp."""
    sales = items.filter(all_not_null("order_id", "created_at"))
    sales = sales.select(
        "user_id", truncate_to_month("created_at").alias("month"), "sale_price"
    )
    sales_with_country = with_country(sales, users, left_keys=items)
    return sales_with_country.groupBy("country", "month").agg(
        gross_revenue().alias("gross_revenue")
    )


def compute_growth_by_country(items: DataFrame, users: DataFrame) -> DataFrame:
    """Compute growth per country over gap-filled months, from its first sale to the last sales month overall."""
    window = Window.partitionBy("country").orderBy("month")
    last_month = (
        items.filter(all_not_null("order_id"))
        .agg(truncate_to_month(F.max("created_at")))
        .scalar()
    )
    observed_revenue = when(col("filled") == col("month"), col("gross_revenue"))
    gap_filled = (
        compute_monthly_country_revenue(items, users)
        .withColumn("until", add_months(lead("month").over(window), -1))
        .withColumn("until", coalesce("until", last_month))
        .withColumn("filled", explode_months(col("month"), col("until")))
        .select(
            "country",
            col("filled").alias("month"),
            round_money(null_to_zero(observed_revenue)).alias("gross_revenue"),
        )
    )
    gross = to_cents("gross_revenue")
    rolling_window = window.rowsBetween(-2, 0)
    return gap_filled.withColumns(
        {
            "mom_pct": percent_change(gross, lag(gross, 1).over(window)),
            "yoy_pct": percent_change(gross, lag(gross, 12).over(window)),
            "moving_mean_3m": avg(gross).over(rolling_window) / 100,
        }
    )
