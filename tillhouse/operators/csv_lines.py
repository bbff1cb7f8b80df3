"""Parse CSV lines against a schema, recording a reject reason for each invalid line.

Spark's CSV reader pads short lines, tolerates misplaced quotes and accepts many number and timestamp
formats. Ingestion must be strict, so the line structure and each value are validated exactly instead.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    get,
    isnull,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)
from pyspark.sql.types import StructField, StructType

from tillhouse.functions.text import empty_to_null

# An RFC 4180 field: quoted with inner quotes doubled, or unquoted. Possessive quantifiers prevent backtracking.
_FIELD_PATTERN = r'(?:(?:"[^"]*+")++|[^",]*+)'

# The only accepted format for each non-string type.
_TYPE_PATTERNS = {
    "bigint": r"-?[0-9]{1,18}",
    "timestamp_ntz": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
}


def parse_lines(
    df: DataFrame, line_col: str, schema: StructType, required: Collection[str] = ()
) -> DataFrame:
    """Parse each line into the columns of ``schema`` and add ``reject_reason``, skipping header lines.

    The reason is ``shape`` for a wrong field count or invalid quoting, or else the first column that
    is malformed or is empty but ``required``. All parsed columns are null for a rejected line.
    Materialize the result before filtering it, or Spark repeats the parsing inside the filter.
    """
    header_prefix = "".join(f"{name}," for name in schema.names[:2])
    raw_values = {
        field.name: empty_to_null(get("_fields", index))
        for index, field in enumerate(schema)
    }
    reasons = [when(~array_size("_fields").eqNullSafe(len(schema)), "shape")]
    for name, raw_value in raw_values.items():
        reasons.append(
            when(isnull(name) & (lit(name in required) | raw_value.isNotNull()), name)
        )
    return (
        df.filter(~col(line_col).startswith(header_prefix))
        .withColumn("_fields", _split_fields(col(line_col)))
        .withColumns(
            {field.name: _cast_field(raw_values[field.name], field) for field in schema}
        )
        .withColumn("reject_reason", coalesce(*reasons))
        .withColumns(
            {name: when(isnull("reject_reason"), col(name)) for name in raw_values}
        )
        .select(*df.columns, "reject_reason", *raw_values)
    )


def _split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null for invalid quoting. Most lines need only a plain split."""
    well_formed = line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")
    fields = transform(
        regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),")),
        _unquote,
    )
    return when(~line.contains('"'), split(line, ",")).when(well_formed, fields)


def _unquote(field: Column) -> Column:
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)


def _cast_field(text: Column, field: StructField) -> Column:
    dtype = field.dataType.simpleString()
    return (
        text
        if dtype == "string"
        else when(text.rlike(rf"\A{_TYPE_PATTERNS[dtype]}\z"), text.try_cast(dtype))
    )
