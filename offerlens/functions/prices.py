"""Ways to read a price from text.

Each function takes a text column and returns a DOUBLE column. The first match counts; no match, or one
that is not a number, gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from offerlens.functions.text import first_match, to_double

#: A well-formed amount, and any run of digits and dots.
AMOUNT = r"(\d+(?:\.\d+)?)"
RUN = r"([\d.]+)"


def _read(text: Column, pattern: str) -> Column:
    # Without a match the text is empty, which is no number.
    return to_double(F.regexp_extract(text, pattern, 1))


def digits(text: Column) -> Column:
    """Delete everything but digits and dots, then read a number.

    Lossy on purpose: "-5" reads 5 and "$89 for 6 months" reads 896; "1.2.3" and "free" read null.
    """
    return to_double(F.regexp_replace(text, r"[^0-9.]", ""))


def loose(text: Column) -> Column:
    """The first run of digits and dots."""
    return _read(text, RUN)


def number(text: Column) -> Column:
    """The first well-formed amount."""
    return _read(text, AMOUNT)


def dollar(text: Column) -> Column:
    """The amount after a dollar sign, spaces allowed."""
    return _read(text, rf"\$\s*{AMOUNT}")


def per_month(text: Column) -> Column:
    """The amount in '$N/mth'."""
    return _read(text, rf"\${AMOUNT}/mth")


def then(text: Column) -> Column:
    """What is due after a promotion: the amount after 'then' with a dollar sign before it or '/mth' behind it."""
    return F.coalesce(_read(text, rf"then\s*\$\s*{AMOUNT}"), _read(text, rf"then\s*{AMOUNT}\s*/mth"))


def split_cents(text: Column) -> Column:
    """A monthly amount whose cents stand before or behind '/mth': '$64.99/mth', '$64/mth.99' or '$64/mth'."""
    pattern = r"\$\s*(\d+)(\.\d+)?\s*/mth\s*(\.\d+)?"
    part = lambda i: first_match(text, pattern, i)
    return to_double(F.concat(part(1), F.coalesce(F.nullif(part(3), F.lit("")), part(2))))


PRICE_FORMATS = {f.__name__: f for f in (digits, loose, number, dollar, per_month, then, split_cents)}
