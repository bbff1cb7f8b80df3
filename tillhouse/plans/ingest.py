"""Jobs that ingest customer spreadsheet exports into bronze and reconcile them with the user accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnull, when

from tillhouse.frames import union_by_name
from tillhouse.operators.csv_lines import parse_lines
from tillhouse.operators.sheets import OUTCOMES, reconcile_sheets
from tillhouse.scratch import materialize, scratch_scope
from tillhouse.session import run_in_parallel
from tillhouse.sources.raw import read_table, read_tables
from tillhouse.sources.schemas import SCHEMAS, USER_EXPORT_LINES, USER_UPDATES, USERS
from tillhouse.sources.table import Table
from tillhouse.sources.warehouse import Warehouse

_LINE_KEY = ["line_id", "file_name"]


def users_csv_ingest(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Parse spreadsheet lines into ``bronze_users`` and quarantine the invalid ones.

    A line is written verbatim to ``bronze_users_quarantine`` if it is malformed, has no valid id,
    or has an unparseable age or timestamp. The load is idempotent: lines already in either table are
    skipped, so reloading a file or retrying after a failure between the two writes adds no
    duplicates. Returns the outcome of every line ingested so far.
    """
    warehouse = Warehouse(spark, output)
    schema = SCHEMAS[USERS]
    bronze = warehouse.table("bronze_users")
    quarantine = warehouse.table("bronze_users_quarantine")
    lines = _exclude_ingested_lines(
        _exclude_ingested_lines(read_table(spark, source, USER_EXPORT_LINES), bronze),
        quarantine,
    )
    is_valid = isnull("reject_reason")
    with scratch_scope(spark):
        parsed = parse_lines(lines, "line", schema, required=["id"])
        parsed = materialize(parsed.withColumn("line", when(~is_valid, col("line"))))
        run_in_parallel(
            spark,
            lambda: bronze.append(
                parsed.filter(is_valid).select(*_LINE_KEY, *schema.names)
            ),
            lambda: quarantine.append(
                parsed.filter(~is_valid).select(*_LINE_KEY, "reject_reason", "line")
            ),
        )
    return union_by_name(bronze.read(), quarantine.read()).select(
        *_LINE_KEY, "reject_reason", *schema.names
    )


def spreadsheet_reconciliation(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Reconcile valid spreadsheet lines with the accounts after applying the user change feed, and write the result.

    A line ``agrees`` or ``differs`` on contact details (trimmed, case-insensitive), or references a
    ``closed`` or ``unknown`` account. ``spreadsheet_reconciliation_files`` counts each file's lines
    by outcome, with lines that ``users_csv_ingest`` would reject counted as ``unreadable``.
    """
    warehouse = Warehouse(spark, output)
    lines, users, updates = read_tables(
        spark, source, USER_EXPORT_LINES, USERS, USER_UPDATES
    )
    is_valid = isnull("reject_reason")
    with scratch_scope(spark):
        parsed = materialize(
            parse_lines(lines, "line", SCHEMAS[USERS], required=["id"]).drop("line")
        )
        report = warehouse.replace(
            "spreadsheet_reconciliation",
            reconcile_sheets(parsed.filter(is_valid), users, updates),
        )
        counts = [
            count_if(col("outcome") == outcome).alias(outcome) for outcome in OUTCOMES
        ]
        by_file = union_by_name(report, parsed.filter(~is_valid)).groupBy("file_name")
        warehouse.replace(
            "spreadsheet_reconciliation_files",
            by_file.agg(*counts, count_if(~is_valid).alias("unreadable")),
        )
    return report


def _exclude_ingested_lines(lines: DataFrame, table: Table) -> DataFrame:
    return lines.join(table.read(), _LINE_KEY, "left_anti") if table.exists() else lines
