"""Sales metrics by order, country, product and customer demographics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping_id,
    isnotnull,
    lit,
    when,
)

from tillhouse.frames import alias_columns
from tillhouse.functions.dates import days_between, truncate_to_month
from tillhouse.functions.nulls import all_not_null
from tillhouse.functions.numbers import (
    from_cents,
    to_cents,
    null_to_zero,
    percent,
    ratio,
    round_money,
    sum_where,
    sum_columns,
)
from tillhouse.functions.revenue import (
    gross_revenue,
    has_status,
    net_item_price,
    net_revenue,
)
from tillhouse.functions.segments import age_band
from tillhouse.functions.text import normalise_upper
from tillhouse.operators.cleaning import shipping_measures
from tillhouse.operators.joins import skew_join
from tillhouse.operators.quantiles import compute_exact_medians
from tillhouse.operators.rollups import (
    EMPTY_TOTALS,
    SharedTotals,
    deduplicate_orders,
    aggregate_by_account,
    get_user_countries,
    with_country,
)
from tillhouse.operators.skew import UNKNOWN_SKEW, ShopSkew
from tillhouse.rules import (
    CANCELLED,
    DEFAULT_RULES,
    GOLD_AGE_BANDS,
    RETURNED,
    RETURNS,
    Rules,
)
from tillhouse.scratch import materialize


def filter_shipped_orders(orders: DataFrame) -> DataFrame:
    """Return order rows with a non-null ``user_id`` and ``shipped_at``, regardless of status."""
    return orders.filter(all_not_null("user_id", "shipped_at"))


def _select_user_countries(users: DataFrame) -> DataFrame:
    return users.select(
        col("id").alias("user_id"), normalise_upper("country").alias("country")
    )


def join_shipped_lines(
    users: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Left-join each shipped order row to all of its matching user and item rows."""
    shipped = filter_shipped_orders(orders).select(
        "order_id",
        "user_id",
        col("created_at").alias("order_created_at"),
        "shipped_at",
        "delivered_at",
        col("status").alias("order_status"),
    )
    prices = items.select(
        "order_id",
        "sale_price",
        net_item_price(col("sale_price"), RETURNS).alias("receita_liquida"),
    )
    orders_with_country = skew_join(
        shipped, _select_user_countries(users), "user_id", right_repeats=True
    )
    return (
        skew_join(
            orders_with_country,
            prices,
            "order_id",
            right_repeats=True,
            left_keys=shipped,
        )
        .select(*shipped.columns, "country", "sale_price", "receita_liquida")
        .withColumns(shipping_measures("order_created_at"))
        .drop("envio_atrasado")
    )


def _compute_country_totals(
    users: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    rules: Rules,
    skew: ShopSkew = UNKNOWN_SKEW,
    totals: SharedTotals = EMPTY_TOTALS,
) -> DataFrame:
    """Compute the totals of ``join_shipped_lines`` per non-null country without the join fan-out.

    Users and items are pre-aggregated to counts, and each order row is weighted by the number of
    lines the join would have produced for it.
    """
    shipped = filter_shipped_orders(orders).withColumns(
        shipping_measures("created_at", rules)
    )
    shipped = shipped.select(
        "order_id", "user_id", "dias_para_envio", "dias_para_entrega", "envio_atrasado"
    )
    user_countries = _select_user_countries(users).filter(
        all_not_null("user_id", "country")
    )
    user_countries = user_countries.groupBy("user_id", "country").agg(
        count("*").alias("copies")
    )
    orders_with_country = skew_join(
        shipped, user_countries, "user_id", "inner", hot_left=skew.buyers
    )
    orders_with_totals = skew_join(
        orders_with_country,
        totals.of(items, RETURNS),
        "order_id",
        left_keys=shipped,
        hot_left=skew.orders,
    )

    line_count = col("copies") * coalesce("items", lit(1))
    measures = {
        "lines": line_count,
        "late_lines": when(col("envio_atrasado"), line_count).otherwise(0),
        **{name: col(name) * col("copies") for name in ("priced", "gross", "net")},
    }
    for name, days_col in {
        "ship": "dias_para_envio",
        "delivery": "dias_para_entrega",
    }.items():
        measures[f"{name}_days"] = col(days_col) * line_count
        measures[f"{name}_lines"] = when(isnotnull(days_col), line_count)
    return (
        orders_with_totals.groupBy("order_id", "country")
        .agg(*[F.sum(measure).alias(name) for name, measure in measures.items()])
        .groupBy("country")
        .agg(count("*").alias("total_pedidos"), *sum_columns(*measures))
    )


def _avg_lead_times() -> list[Column]:
    return [
        ratio("ship_days", "ship_lines", 1).alias("avg_dias_envio"),
        ratio("delivery_days", "delivery_lines", 1).alias("avg_dias_entrega"),
    ]


def compute_performance_by_country(
    users: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    rules: Rules = DEFAULT_RULES,
    skew: ShopSkew = UNKNOWN_SKEW,
    totals: SharedTotals = EMPTY_TOTALS,
) -> DataFrame:
    """Compute order count, revenue, return loss and shipping performance of shipped orders by country."""
    return _compute_country_totals(users, orders, items, rules, skew, totals).select(
        "country",
        "total_pedidos",
        col("lines").alias("total_itens"),
        round_money("gross").alias("receita_bruta"),
        round_money("net").alias("receita_liquida"),
        round_money(col("gross") - col("net")).alias("perda_devolucoes"),
        ratio("gross", "priced", 2).alias("ticket_medio"),
        *_avg_lead_times(),
        percent("late_lines", "lines", 1).alias("pct_envio_atrasado"),
    )


def compute_shipping_sla_by_country(
    users: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    limit: int,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute shipping metrics for the top ``limit`` countries by order count, rounding prices to cents first."""
    totals = _compute_country_totals(
        users, orders, items.withColumn("sale_price", to_cents("sale_price")), rules
    )
    report = totals.select(
        "country",
        "total_pedidos",
        *_avg_lead_times(),
        col("late_lines").alias("envios_atrasados"),
        percent("late_lines", "lines", 1).alias("pct_atraso"),
        from_cents(ratio("gross", "priced")).alias("ticket_medio"),
        from_cents("net").alias("receita_liquida_total"),
    )
    return report.orderBy(desc("total_pedidos"), "country").limit(limit)


def build_order_facts(
    users: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    rules: Rules = DEFAULT_RULES,
    skew: ShopSkew = UNKNOWN_SKEW,
    totals: SharedTotals = EMPTY_TOTALS,
) -> DataFrame:
    """Build exactly one fact row per shipped order, with its country, amounts and shipping measures."""
    shipped = filter_shipped_orders(orders)
    orders_with_totals = deduplicate_orders(shipped).join(
        totals.of(items, RETURNS), "order_id", "left"
    )
    return (
        with_country(orders_with_totals, users, left_keys=shipped, hot_left=skew.buyers)
        .select(
            "order_id",
            "user_id",
            "country",
            col("created_at").alias("order_created_at"),
            "shipped_at",
            "delivered_at",
            null_to_zero("items").alias("total_itens"),
            round_money(null_to_zero("gross")).alias("receita_bruta"),
            round_money(null_to_zero("net")).alias("receita_liquida"),
            round_money(null_to_zero("lost")).alias("perda_devolucoes"),
            ratio("gross", "priced", 2).alias("ticket_medio"),
        )
        .withColumns(shipping_measures("order_created_at", rules))
    )


def compute_returns_by_country(items: DataFrame, users: DataFrame) -> DataFrame:
    """Compute the count and value of returned and cancelled items per country, ranked by returned items."""
    is_returned = has_status(RETURNED)
    is_cancelled = has_status(CANCELLED)
    measures = {
        "item_count": count("*"),
        "returned_items": count_if(is_returned),
        "cancelled_items": count_if(is_cancelled),
        "gross_revenue": gross_revenue(),
        "returned_value": sum_where(is_returned, "sale_price"),
        "cancelled_value": sum_where(is_cancelled, "sale_price"),
    }
    country_totals = (
        items.groupBy("user_id")
        .agg(*alias_columns(measures))
        .join(get_user_countries(users), "user_id", "left")
        .groupBy("country")
        .agg(*sum_columns(*measures))
    )
    rank = F.rank().over(Window.orderBy(desc("returned_items"))).cast("long")
    return country_totals.withColumns(
        {"return_pct": percent("returned_items", "item_count"), "return_rank": rank}
    )


def compute_returns_by_product(items: DataFrame) -> DataFrame:
    """Compute units, buyers, revenue, returns and mean days from delivery to return for each product."""
    is_returned = has_status(RETURNED)
    return items.groupBy("product_id").agg(
        count("*").alias("units"),
        count_distinct("user_id").alias("buyers"),
        count_if(is_returned).alias("returned_units"),
        gross_revenue().alias("gross_revenue"),
        sum_where(is_returned, "sale_price").alias("returned_value"),
        percent(count_if(is_returned), count("*")).alias("return_pct"),
        avg(when(is_returned, days_between("delivered_at", "returned_at"))).alias(
            "mean_days_to_return"
        ),
    )


def compute_monthly_order_value(items: DataFrame) -> DataFrame:
    """Compute the mean and exact median order value and the mean item price for each month."""
    order_totals = materialize(
        items.filter(all_not_null("order_id", "sale_price"))
        .groupBy("order_id")
        .agg(
            truncate_to_month(F.min("created_at")).alias("month"),
            count("*").alias("items"),
            gross_revenue().alias("gross"),
            net_revenue().alias("net"),
        )
        .drop("order_id")
    )
    means = order_totals.groupBy("month").agg(
        count("*").alias("order_count"),
        F.sum("items").alias("item_count"),
        ratio(F.sum("gross"), F.sum("items")).alias("mean_item_price"),
        avg("gross").alias("mean_gross_ticket"),
        avg("net").alias("mean_net_ticket"),
    )
    medians = compute_exact_medians(order_totals, "month", "gross").toDF(
        "median_month", "median_gross_ticket"
    )
    return means.join(medians, col("month").eqNullSafe(col("median_month"))).drop(
        "median_month"
    )


def build_demographic_cube(items: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate items, buyers and revenue by country, age band and gender, with all subtotals.

    Each buyer belongs to exactly one cell, so the buyer count is additive and the cube can be
    built from the pre-aggregated cells instead of the item rows.
    """
    dimensions = ["country", "faixa_etaria", "gender"]
    measures = {
        "item_count": count("*"),
        "buyers": isnotnull("user_id").cast("int"),
        "gross_revenue": gross_revenue(),
        "net_revenue": net_revenue(),
    }
    demographics = aggregate_by_account(
        users,
        F.min("age").alias("age"),
        F.min(normalise_upper("country")).alias("country"),
        F.min(normalise_upper("gender")).alias("gender"),
    )
    cells = (
        items.groupBy("user_id")
        .agg(*alias_columns(measures))
        .join(demographics, "user_id", "left")
        .withColumn("faixa_etaria", age_band(col("age"), GOLD_AGE_BANDS))
        .groupBy(*dimensions)
        .agg(*sum_columns(*measures))
    )
    cube = cells.cube(*dimensions).agg(
        grouping_id().cast("long").alias("subtotal_level"), *sum_columns(*measures)
    )
    return cube.select("subtotal_level", *dimensions, *measures)
