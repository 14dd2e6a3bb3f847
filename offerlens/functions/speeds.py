"""Ways to read a speed from text. Units are never converted: '1 Gbps' reads 1."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from offerlens.functions.text import first_match, strip_ws, to_double, to_long

DECIMAL = r"(\d*\.?\d+)"
PAIR = r"(\d+)/(\d+)"


def first_int(text: Column) -> Column:
    """The first run of digits ('1,000' reads 1); in a plan name, often its speed."""
    return to_long(F.regexp_extract(text, r"(\d+)", 1))


def range_top(text: Column) -> Column:
    """The upper end of a range at the start ('2-23' reads 23), else the first integer."""
    return F.coalesce(to_long(first_match(strip_ws(text), r"^\d+-(\d+)")), first_int(text))


def mbps(text: Column) -> Column:
    """The decimal directly before 'Mbps', in any case, spaces allowed."""
    return to_double(first_match(text, rf"(?i){DECIMAL}\s*mbps"))


def pair_down(text: Column) -> Column:
    """The first integer of 'down/up'."""
    return to_long(first_match(text, PAIR, 1))


def pair_up(text: Column) -> Column:
    """The second integer of 'down/up'."""
    return to_long(first_match(text, PAIR, 2))


def before_label(text: Column, label: str) -> Column:
    """The speed that a label follows, as in '50Mbps Download'."""
    return to_double(first_match(text, rf"(?i){DECIMAL}\s*mbps\s*{label}"))


def after_label(text: Column, label: str) -> Column:
    """The speed behind a label, as in 'Download: 50 Mbps'; of a range, as in 'Upload 15-20 Mbps', the upper end."""
    return to_long(first_match(text, rf"(?i){label}\D*(?:\d+-)?(\d+)\s*mbps"))
