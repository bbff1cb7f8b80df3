"""SQL generation for the catalog views that expose warehouse tables to BI tools."""

from collections.abc import Sequence

from pyspark.sql.types import StructType

from tillhouse.operators.changes import CHANGED_AT, DELETED, SEQUENCE, VERSION_COLUMNS
from tillhouse.sources.files import escape_glob

# Start date of a file's year, month or day partition, parsed from its path. Spark filters on it before opening the file.
_PERIOD_EXPR = (
    "try_cast(regexp_extract(_metadata.file_path, '=([^/]+)/[^/]+$') AS DATE) AS period"
)


def build_view_query(
    data_path: str,
    folders: Sequence[str],
    schema: StructType,
    key: str | None,
    by_period: bool = False,
) -> str:
    """Build a query for the current rows in ``folders`` under ``data_path``, read as a change log if ``key`` is set.

    With ``by_period``, an unkeyed table also exposes each row's partition as a ``period`` column.
    """
    fields = [field for field in schema if field.name not in VERSION_COLUMNS]
    if not folders:
        null_columns = ", ".join(
            f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in fields
        )
        return f"SELECT {null_columns}{', CAST(NULL AS DATE) AS period' if by_period else ''} WHERE FALSE"
    columns = ", ".join(f"`{field.name}`" for field in fields)
    relation = (
        f"parquet.`{escape_glob(data_path).replace('`', '``')}/{{{','.join(folders)}}}`"
    )
    if key is None:
        return (
            f"SELECT {columns}, {_PERIOD_EXPR} FROM {relation}"
            if by_period
            else f"SELECT {columns} FROM {relation}"
        )
    if len(folders) == 1:
        return f"SELECT {columns} FROM {relation} WHERE NOT {DELETED}"
    return f"""
        WITH newest AS (
            SELECT change.* FROM (
                SELECT max_by(struct(*), struct({CHANGED_AT}, {SEQUENCE})) AS change
                FROM {relation} WHERE {SEQUENCE} IS NOT NULL GROUP BY `{key}`
            )
        )
        SELECT {columns} FROM newest WHERE NOT {DELETED}
        UNION ALL
        SELECT {columns} FROM {relation} AS stored LEFT ANTI JOIN newest USING (`{key}`)
    """
