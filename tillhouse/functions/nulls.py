"""Null-check predicates. Unlike ``dropna``, these support Parquet predicate pushdown."""

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import isnotnull, isnull


def all_not_null(*columns: str) -> Column:
    """Check whether all of ``columns`` are non-null."""
    return reduce(and_, map(isnotnull, columns))


def any_null(*columns: str) -> Column:
    """Check whether any of ``columns`` is null."""
    return reduce(or_, map(isnull, columns))
