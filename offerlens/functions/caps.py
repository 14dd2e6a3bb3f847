"""Data allowances in plan text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An allowance as advertised: a number, GB or TB, then the word DATA.
CAP = r"(\d+(?:\.\d+)?)\s*(GB|TB)\s*DATA"
UNLIMITED = "UNLIMITED"


def data_cap(text: Column) -> Column:
    """'UNLIMITED' when the text says so (any case), else the first 'N GB DATA'
    or 'N TB DATA' as written (upper case), else null."""
    upper = F.upper(text)
    return F.when(upper.contains(UNLIMITED), F.lit(UNLIMITED)).when(upper.rlike(CAP), F.regexp_extract(upper, CAP, 0))


def data_cap_gb(cap: Column) -> Column:
    """The allowance in GB (TB counts 1000 GB); null when unlimited or unknown."""
    n = F.regexp_extract(cap, CAP, 1).try_cast("double")
    unit = F.regexp_extract(cap, CAP, 2)
    return F.when(cap.rlike(CAP), F.when(unit == "TB", n * 1000).otherwise(n))
