"""Text cleaning built from JVM-side expressions."""

from __future__ import annotations

import html

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# White space as Python's str.strip() sees it: Unicode White_Space plus the
# four ASCII information separators (0x1C-0x1F).
_WS = "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def strip_ws(col: Column) -> Column:
    """Trim leading and trailing Unicode white space; null stays null. Looks at both ends only, however long the text."""
    return F.btrim(col, F.lit(_WS))


def provider_key(col: Column) -> Column:
    """A provider key as written (mixed case, padded) to its registry form."""
    return F.lower(strip_ws(col))


def first_match(text: Column, pattern: str, group: int = 1) -> Column:
    """Group ``group`` of the first match of ``pattern``, or null without a match."""
    return F.when(text.rlike(pattern), F.regexp_extract(text, pattern, group))


def to_double(s: Column) -> Column:
    return s.try_cast("double")


def written_number(s: Column) -> Column:
    """The number that a text spells out in digits; words such as "NaN" and suffixed literals such as "50d" are none."""
    return F.when(s.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"), F.trim(s).try_cast("double"))


def to_long(s: Column) -> Column:
    return s.try_cast("bigint")


@pandas_udf(StringType())
def unescaped(text: pd.Series) -> pd.Series:
    """Character references such as ``&amp;`` as the characters they stand for (Arrow-batched)."""
    return text.map(html.unescape, na_action="ignore")
