"""Normalisation functions for manually entered text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    lit,
    lower,
    octet_length,
    trim,
    upper,
    when,
)

# Space, tab and no-break space.
EXTENDED_WHITESPACE = " \t\u00a0"


def normalise_lower(text: Column | str) -> Column:
    """Trim spaces and convert to lower case. Used for emails and names."""
    return lower(trim(text))


def normalise_upper(text: Column | str) -> Column:
    """Trim spaces and convert to upper case. Used for countries, states and genders."""
    return upper(trim(text))


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null so that they never match."""
    return when(text != "", text)


def match_key(text: Column | str) -> Column:
    """Build a normalised key for account matching. Blank text becomes null and never matches."""
    return empty_to_null(normalise_lower(text))


def composite_key(*parts: Column) -> Column:
    """Concatenate length-prefixed ``parts`` into a collision-free key, or null if any part is null."""
    return concat(
        *[
            expr
            for part in parts
            for expr in (octet_length(part).cast("string"), lit(":"), part)
        ]
    )


def normalise_upper_or_null(text: Column | str) -> Column:
    """Like ``normalise_upper``, but also trim tabs and no-break spaces, and return null if empty."""
    return empty_to_null(upper(btrim(text, lit(EXTENDED_WHITESPACE))))
