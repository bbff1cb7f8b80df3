"""Streaming jobs for customer recency, late shipments and order feed quality."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, hour, isnull, lit, unix_date

from tillhouse.frames import union_by_name
from tillhouse.functions.dates import day_of, days_between, truncate_to_hour
from tillhouse.functions.nulls import all_not_null
from tillhouse.functions.revenue import has_status
from tillhouse.functions.segments import frequency_segment, recency_segment
from tillhouse.operators.changes import feed_to_changes
from tillhouse.operators.cleaning import clean_orders
from tillhouse.operators.shipping import is_awaiting_shipment, evaluate_shipping_sla
from tillhouse.rules import (
    CANCELLED,
    DEFAULT_RULES,
    EXTRACT_DATE,
    RETURNED,
    STATUSES,
    Rules,
)
from tillhouse.scratch import materialize
from tillhouse.sources.raw import read_stream
from tillhouse.sources.schemas import ORDER_UPDATES, ORDERS
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.log import BatchLog
from tillhouse.streaming.runner import CATCH_UP, Pace, run_stream

_PURCHASE_TIME_COLUMNS = ("primeira_compra_at", "ultima_compra_at")


def stream_customer_recency(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: date = EXTRACT_DATE,
    rules: Rules = DEFAULT_RULES,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain each customer's distinct order count and first and last order times in ``customer_recency``.

    Orders are deduplicated across all batches. Recency changes even without new orders, so the
    returned segments are computed at read time relative to ``as_of`` and are not persisted.
    """
    warehouse = Warehouse(spark, output)
    customers_table = warehouse.keyed_table("customer_recency", "user_id")
    order_log = BatchLog(warehouse, "customer_recency_orders", "order_id")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if customers_table.stored.has_batch(batch_id):
            return
        order_keys_df = batch_df.select("user_id", "order_id")
        history_df = order_log.earlier(order_keys_df, batch_id)
        new_orders_df = order_log.add(
            order_keys_df.distinct().join(
                history_df, order_keys_df.columns, "left_anti"
            ),
            batch_id,
        )
        purchase_times_df = batch_df.select("user_id", "created_at", "created_at").toDF(
            "user_id", *_PURCHASE_TIME_COLUMNS
        )
        totals_df = union_by_name(
            new_orders_df.select("user_id", lit(1).alias("total_pedidos")),
            purchase_times_df,
        )
        customers_table.put(
            _aggregate_by_customer(
                union_by_name(totals_df, customers_table.read(batch_df))
                if customers_table.exists()
                else totals_df
            ),
            batch_id,
        )

    orders_df = clean_orders(read_stream(spark, source, ORDERS, pace.files_per_batch))
    run_stream(orders_df, warehouse, "customer_recency", process_batch, pace)
    return customers_table.read().withColumns(
        {
            "segmento_recencia": recency_segment(
                days_between("ultima_compra_at", as_of), rules
            ),
            "segmento_frequencia": frequency_segment(col("total_pedidos"), rules),
        }
    )


def stream_late_shipments(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Track orders that shipped late or are overdue for shipment in ``late_shipments``.

    The SLA is evaluated as of the feed's latest event date. Each batch checks its own orders and all
    pending ones, which are kept in a small state table because they can become overdue without an update.
    """
    warehouse = Warehouse(spark, output)
    orders_table = warehouse.keyed_table("late_shipments_orders", "order_id")
    breaches_table = warehouse.keyed_table("late_shipments", "order_id")
    pending_table = warehouse.table("late_shipments_waiting")
    event_time_table = warehouse.table("late_shipments_clock")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if breaches_table.stored.has_batch(batch_id):
            return
        orders_table.merge(feed_to_changes(batch_df).drop("update_id"), batch_id)
        event_times_df = (
            union_by_name(batch_df, event_time_table.read())
            if event_time_table.exists()
            else batch_df
        )
        max_event_time_df = event_time_table.replace(
            event_times_df.agg(F.max("updated_at").alias("updated_at")),
            batch_id=batch_id,
        ).read()
        (as_of,) = max_event_time_df.select(day_of("updated_at")).first()

        candidates_df = materialize(orders_table.read(batch_df))
        if pending_table.exists():
            candidates_df = union_by_name(
                candidates_df,
                pending_table.read().join(candidates_df, "order_id", "left_anti"),
            )
        pending_table.replace(
            candidates_df.filter(is_awaiting_shipment()), batch_id=batch_id
        )
        evaluated_df = evaluate_shipping_sla(candidates_df, as_of, rules)
        changes_df = evaluated_df.filter(all_not_null("breach"))
        if breaches_table.exists():
            resolved_df = evaluated_df.filter(isnull("breach")).join(
                breaches_table.read(batch_df), "order_id", "left_semi"
            )
            changes_df = union_by_name(changes_df, resolved_df)
        breaches_table.put(changes_df, batch_id, deleted=isnull("breach"))

    feed_df = read_stream(spark, source, ORDER_UPDATES, pace.files_per_batch)
    run_stream(
        feed_df.drop("delivered_at", "returned_at", "num_of_item"),
        warehouse,
        "late_shipments",
        process_batch,
        pace,
    )
    return breaches_table.read()


def stream_feed_quality(
    spark: SparkSession, source: str, output: str | None = None, pace: Pace = CATCH_UP
) -> DataFrame:
    """Maintain the order feed's hourly redelivery, missing-value and status counts in ``feed_quality``.

    Messages are bucketed by event hour and deduplicated before counting, except for ``received``.
    Each batch recomputes only the affected hours from a persistent message log, so duplicates are
    detected however late they arrive, while the state for other hours stays on disk.
    """
    warehouse = Warehouse(spark, output)
    message_log = BatchLog(warehouse, "feed_quality_messages", "hour")
    quality_table = warehouse.keyed_table("feed_quality", "hour_start")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_hours_df = union_by_name(
            message_log.earlier(batch_df, batch_id), message_log.add(batch_df, batch_id)
        )
        quality_table.put(
            _aggregate_by_hour(affected_hours_df.drop("hour", "batch_id")), batch_id
        )

    metrics_df = _extract_message_metrics(
        read_stream(spark, source, ORDER_UPDATES, pace.files_per_batch)
    )
    run_stream(metrics_df, warehouse, "feed_quality", process_batch, pace)
    return quality_table.read()


def _aggregate_by_customer(df: DataFrame) -> DataFrame:
    aggregations = {
        "total_pedidos": F.sum,
        "primeira_compra_at": F.min,
        "ultima_compra_at": F.max,
    }
    return df.groupBy("user_id").agg(
        *[agg_func(name).alias(name) for name, agg_func in aggregations.items()]
    )


def _extract_message_metrics(messages_df: DataFrame) -> DataFrame:
    """Select each message's id, its event hour as an integer and a timestamp, and one flag per metric."""
    return messages_df.select(
        "update_id",
        (unix_date(day_of("updated_at")).cast("long") * 24 + hour("updated_at")).alias(
            "hour"
        ),
        truncate_to_hour("updated_at").alias("hour_start"),
        isnull("user_id").alias("no_user"),
        isnull("created_at").alias("no_date"),
        has_status(CANCELLED).alias("cancelled"),
        has_status(RETURNED).alias("returned"),
        (~has_status(*STATUSES)).alias("unknown_status"),
    )


def _aggregate_by_hour(metrics_df: DataFrame) -> DataFrame:
    flag_columns = metrics_df.drop("update_id", "hour_start").columns
    received_count = F.sum("count")
    distinct_count = count("*")
    return (
        metrics_df.groupBy(*metrics_df.columns)
        .count()
        .groupBy("hour_start")
        .agg(
            received_count.alias("received"),
            distinct_count.alias("updates"),
            (received_count - distinct_count).alias("redelivered"),
            *[count_if(flag).alias(flag) for flag in flag_columns],
        )
    )
