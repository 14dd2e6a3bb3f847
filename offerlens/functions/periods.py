"""Promotional period formats, normalised to 'N months' (N as written)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from offerlens.functions.text import first_match

# Regular expressions of the period formats.
ANY = r"(?i)(\d+)\s*(months?|mths?)"
FOR = r"For (\d+) months|for\s+(\d+)\s+months?"
FIRST_OR_FOR = r"(?i)(?:first|for)\s+(\d+)\s+months?"


def _months(n: Column, text: Column) -> Column:
    return F.when(text.isNull(), F.lit(None).cast("string")).otherwise(
        F.coalesce(F.concat(n, F.lit(" months")), F.lit(""))
    )


def period_any(text: Column) -> Column:
    """'N month(s)' or 'N mth(s)', any case."""
    return _months(first_match(text, ANY), text)


def period_for(text: Column) -> Column:
    """'For N months' or 'for N month(s)', case as written."""
    n = F.coalesce(
        F.nullif(first_match(text, FOR, 1), F.lit("")),
        F.nullif(first_match(text, FOR, 2), F.lit("")),
    )
    return _months(n, text)


def period_first_or_for(text: Column) -> Column:
    """'first' or 'for', any case, then 'N month(s)'."""
    return _months(first_match(text, FIRST_OR_FOR), text)


PERIOD_FORMATS = {"any": period_any, "for": period_for, "first_or_for": period_first_or_for}

FOR_LOWER = r"for\s+(\d+)\s+months?"


def period_for_lower(text: Column) -> Column:
    """'for N month(s)' in lower case only, as price blocks write it."""
    return _months(first_match(text, FOR_LOWER), text)
