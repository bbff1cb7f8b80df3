"""Customer purchase metrics, segmentation and rankings."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    isnull,
    lit,
    row_number,
    when,
)

from tillhouse.frames import alias_columns
from tillhouse.functions.dates import days_between, year_of
from tillhouse.functions.nulls import all_not_null
from tillhouse.functions.numbers import (
    from_cents,
    to_cents,
    null_to_zero,
    percent,
    ratio,
    round_money,
)
from tillhouse.functions.revenue import has_status, net_revenue
from tillhouse.functions.segments import (
    age_band,
    frequency_segment,
    recency_segment,
    value_segment,
)
from tillhouse.functions.text import normalise_upper
from tillhouse.operators.cleaning import clean_orders, normalise_users
from tillhouse.operators.joins import skew_join
from tillhouse.operators.ordering import sliced_scan
from tillhouse.operators.quantiles import get_values_at_ranks
from tillhouse.operators.rollups import (
    EMPTY_TOTALS,
    SharedTotals,
    get_account_ids,
    compute_net_revenue_by_user,
    get_user_countries,
)
from tillhouse.operators.skew import UNKNOWN_SKEW, ShopSkew
from tillhouse.rules import (
    CHURNED,
    COMPLETE,
    DEFAULT_RULES,
    GOLD_AGE_BANDS,
    NEW,
    RETURNING,
    RETURNS_AND_CANCELLATIONS,
    Rules,
)
from tillhouse.scratch import materialize

SEGMENT_COLUMNS = ("segmento_recencia", "segmento_frequencia", "segmento_valor")

_AMOUNT_COLUMNS = (
    "receita_bruta",
    "receita_liquida",
    "perda_devolucoes",
    "ticket_medio",
)
_ITEM_TOTAL_COLUMNS = ("priced", "gross", "net", "lost")


def _aggregate_customer_orders(
    orders: DataFrame,
    items: DataFrame,
    skew: ShopSkew = UNKNOWN_SKEW,
    totals: SharedTotals = EMPTY_TOTALS,
) -> DataFrame:
    """Return one row per customer and order, with its item totals and its order row count in ``copies``.

    The aggregation reuses the join's partitioning by order, and the subsequent per-customer rollup is
    pre-aggregated, so a shared account's orders are never all shuffled to one task.
    """
    cleaned = clean_orders(orders).select(
        "order_id", "user_id", "created_at", has_status(COMPLETE).alias("complete")
    )
    return (
        skew_join(
            cleaned,
            totals.of(items, RETURNS_AND_CANCELLATIONS),
            "order_id",
            hot_left=skew.orders,
        )
        .groupBy("order_id", "user_id")
        .agg(
            count("*").alias("copies"),
            F.max("complete").alias("complete"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
            *[F.max(name).alias(name) for name in _ITEM_TOTAL_COLUMNS],
        )
        .withColumn("lost", when(isnull("priced"), 0).otherwise(col("lost")))
    )


def compute_purchase_metrics(
    orders: DataFrame,
    items: DataFrame,
    as_of: date,
    skew: ShopSkew = UNKNOWN_SKEW,
    totals: SharedTotals = EMPTY_TOTALS,
) -> DataFrame:
    """Compute order counts, purchase dates and amounts for each customer with orders.

    If an order has duplicate rows, its items are counted once per row.
    """
    priced, gross, net, lost = (
        F.sum(col(name) * col("copies")) for name in _ITEM_TOTAL_COLUMNS
    )
    return (
        _aggregate_customer_orders(orders, items, skew, totals)
        .groupBy("user_id")
        .agg(
            count("*").alias("total_pedidos"),
            count_if("complete").alias("pedidos_completos"),
            F.max("last_at").alias("ultima_compra_at"),
            F.min("first_at").alias("primeira_compra_at"),
            days_between(F.max("last_at"), as_of).alias("dias_inativo"),
            round_money(gross).alias("receita_bruta"),
            round_money(net).alias("receita_liquida"),
            round_money(lost).alias("perda_devolucoes"),
            ratio(gross, priced, 2).alias("ticket_medio"),
        )
    )


def compute_customer_value(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute distinct order count, last order time and net revenue per customer, counting each item once."""
    return (
        _aggregate_customer_orders(orders, items)
        .groupBy("user_id")
        .agg(
            count("*").alias("order_count"),
            F.max("last_at").alias("last_order_at"),
            round_money(null_to_zero(F.sum("net"))).alias("net_revenue"),
        )
    )


def _segment_labels(
    days_inactive: Column, order_count: Column, revenue: Column, rules: Rules
) -> dict[str, Column]:
    labels = (
        recency_segment(days_inactive, rules),
        frequency_segment(order_count, rules),
        value_segment(revenue, rules),
    )
    return dict(zip(SEGMENT_COLUMNS, labels, strict=True))


def with_segments(metrics: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the independent recency, frequency and value segments to the output of ``compute_purchase_metrics``."""
    segments = _segment_labels(
        col("dias_inativo"), col("total_pedidos"), col("receita_liquida"), rules
    )
    return metrics.withColumns(segments)


def build_customer_dimension(
    users: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    as_of: date,
    rules: Rules = DEFAULT_RULES,
    skew: ShopSkew = UNKNOWN_SKEW,
    totals: SharedTotals = EMPTY_TOTALS,
) -> DataFrame:
    """Enrich every user row with purchase metrics and segments. Users with no purchases get zeros."""
    profiles = normalise_users(users).select(
        "user_id",
        "email",
        "first_name",
        "last_name",
        "age",
        age_band(col("age"), GOLD_AGE_BANDS).alias("faixa_etaria"),
        normalise_upper("gender").alias("gender"),
        "country",
        "state",
        "city",
        col("created_at").alias("user_created_at"),
        year_of("created_at").alias("safra_cadastro"),
    )
    metrics = compute_purchase_metrics(orders, items, as_of, skew, totals)
    enriched = skew_join(profiles, metrics, "user_id", hot_left=skew.accounts)
    return with_segments(enriched, rules).select(
        *profiles.columns,
        *[
            null_to_zero(name).alias(name)
            for name in ("total_pedidos", "pedidos_completos", "dias_inativo")
        ],
        "primeira_compra_at",
        "ultima_compra_at",
        *[null_to_zero(name).alias(name) for name in _AMOUNT_COLUMNS],
        *SEGMENT_COLUMNS,
        days_between("user_created_at", as_of).alias("dias_como_cliente"),
    )


def segment_customers(
    customers: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    as_of: date,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Add the ``compute_customer_value`` metrics and the three segments to all customers, including non-buyers.

    ``customers`` must have one row per ``user_id``.
    """
    labels = _segment_labels(
        days_between("last_order_at", as_of),
        col("order_count"),
        col("net_revenue"),
        rules,
    )
    enriched = customers.join(compute_customer_value(orders, items), "user_id", "left")
    return enriched.fillna(0, ["order_count", "net_revenue"]).withColumns(labels)


def build_segment_matrix(
    users: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    as_of: date,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Aggregate account count and net revenue for each combination of the three segments."""
    segment_totals = (
        segment_customers(get_account_ids(users), orders, items, as_of, rules)
        .groupBy(*SEGMENT_COLUMNS)
        .agg(
            count("*").alias("customers"),
            from_cents(F.sum(to_cents("net_revenue"))).alias("net_revenue"),
        )
    )
    share = percent("customers", F.sum("customers").over(Window.partitionBy()))
    return segment_totals.select(
        *SEGMENT_COLUMNS, "customers", share.alias("pct_of_customers"), "net_revenue"
    )


def compute_order_activity(orders: DataFrame, as_of: date) -> DataFrame:
    """Compute days since the last order and the order row count for each customer with orders."""
    return (
        clean_orders(orders)
        .groupBy("user_id")
        .agg(
            days_between(F.max("created_at"), as_of).alias("dias_inativo"),
            count("*").alias("total_pedidos"),
        )
    )


def assign_lifecycle_status(
    orders: DataFrame, items: DataFrame, as_of: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Classify each customer with orders as churned, new or returning, and add their net revenue."""
    active_status = when(col("total_pedidos") > 1, RETURNING).otherwise(NEW)
    status = when(col("dias_inativo") > rules.churn_days, CHURNED).otherwise(
        active_status
    )
    return (
        compute_order_activity(orders, as_of)
        .join(compute_net_revenue_by_user(items), "user_id", "left")
        .withColumns(
            {"receita_total": null_to_zero("net_revenue"), "status_cliente": status}
        )
        .drop("net_revenue")
    )


def summarise_status(statuses: DataFrame) -> DataFrame:
    """Summarise customer count, revenue, inactivity and orders per status, sorted by descending revenue.

    ``statuses`` is the output of ``assign_lifecycle_status``.
    """
    customer_count = count("*")
    revenue_cents = F.sum(to_cents("receita_total"))
    return (
        statuses.groupBy("status_cliente")
        .agg(
            customer_count.alias("total_clientes"),
            percent(
                customer_count, F.sum(customer_count).over(Window.partitionBy()), 1
            ).alias("pct_da_base"),
            from_cents(revenue_cents).alias("receita_gerada"),
            from_cents(ratio(revenue_cents, customer_count)).alias(
                "receita_media_por_cliente"
            ),
            ratio(F.sum("dias_inativo"), count("dias_inativo"), 0).alias(
                "avg_dias_inativo"
            ),
            ratio(F.sum("total_pedidos"), customer_count, 1).alias("avg_pedidos"),
        )
        .orderBy(desc("receita_gerada"), "status_cliente")
    )


def get_top_customers_by_country(
    items: DataFrame, users: DataFrame, limit: int
) -> DataFrame:
    """Return the top ``limit`` buyers by net revenue in each country.

    Spark applies the rank filter within each task before the shuffle, so a country's task
    receives only ``limit`` candidates from each upstream task.
    """
    buyers = (
        items.filter(all_not_null("user_id"))
        .groupBy("user_id")
        .agg(
            round_money(net_revenue()).alias("net_revenue"),
            count_distinct("order_id").alias("order_count"),
        )
    )
    rank = row_number().over(
        Window.partitionBy("country").orderBy(desc("net_revenue"), "user_id")
    )
    return (
        buyers.join(get_user_countries(users), "user_id", "left")
        .withColumn("rank", rank)
        .filter(col("rank") <= limit)
        .select(
            "country",
            col("rank").cast("long").alias("revenue_rank"),
            "user_id",
            "net_revenue",
            "order_count",
        )
    )


def compute_revenue_concentration(items: DataFrame) -> DataFrame:
    """Rank buyers with positive net revenue, highest first, and add their cumulative revenue share and decile."""
    buyers = (
        compute_net_revenue_by_user(items)
        .filter(col("net_revenue") > 0)
        .withColumn("cents", to_cents("net_revenue"))
    )
    return sliced_scan(
        buyers, [], [desc("net_revenue"), "user_id"], sums=["cents"]
    ).select(
        "user_id",
        "net_revenue",
        col("position").alias("revenue_rank"),
        (ratio("running_cents", "total_cents") * 100).alias("cumulative_pct"),
        expr("1 + 10 * (position - 1) div group_size").alias("decile"),
    )


def compute_rfm_scores(
    orders: DataFrame, items: DataFrame, as_of: date, levels: int = 5
) -> DataFrame:
    """Score recency, frequency and value from 1 to ``levels`` by the share of customers who rank lower.

    A score increases by one for each exact quantile of the measure that the customer strictly exceeds.
    Comparing against a few cut points avoids a global sort of the customers.
    """
    customers = materialize(
        orders.filter(all_not_null("user_id", "created_at"))
        .groupBy("user_id")
        .agg(
            days_between(F.max("created_at"), as_of).alias("days_inactive"),
            count_distinct("order_id").alias("order_count"),
        )
        .join(compute_net_revenue_by_user(items), "user_id", "left")
        .fillna({"net_revenue": 0})
    )
    measures = {
        "recency_score": -col("days_inactive"),
        "frequency_score": col("order_count"),
        "value_score": col("net_revenue"),
    }
    ranks = {
        f"cut_{cut}": expr(f"({cut} * group_size + {levels - 1}) div {levels}")
        for cut in range(1, levels)
    }
    quantiles = get_values_at_ranks(
        customers.unpivot([], alias_columns(measures), "measure", "merit"),
        "measure",
        "merit",
        ranks,
    )
    cut_points = {measure: cuts for measure, *cuts in quantiles.collect()}
    scores = {
        name: sum(
            ((value > cut).cast("int") for cut in cut_points.get(name, [])), lit(1)
        ).cast("long")
        for name, value in measures.items()
    }
    return customers.withColumns(scores)
