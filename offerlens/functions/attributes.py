"""Attributes that some layouts do not show, derived from what they do show."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from offerlens.functions.text import strip_ws
from offerlens.operators.pricing import tier_label, tier_of

#: Where nothing else is known, uploads are this part of downloads.
UPLOAD_PART = 5

ALL_CONNECTIONS = "all nbn connections"
ALL_CONNECTIONS_LABEL = "NBN (all connections)"
DEFAULT_NETWORK = "NBN"


def marketing_tier(download: Column) -> Column:
    """The name of the speed tier that comparisons put a download speed in."""
    return tier_label(tier_of(download))


def upload_from_download(download: Column, usual: dict[int, int] | None = None) -> Column:
    """The upload speed that ``usual`` gives for a download speed, else a fixed part of the download (floor)."""
    found = F.floor(download / UPLOAD_PART)
    for down, up in (usual or {}).items():
        found = F.when(download == down, F.lit(up)).otherwise(found)
    return found.cast("bigint")


def network_from_disclaimer(text: Column) -> Column:
    """The text after a disclaimer's last colon; 'all nbn connections' reads
    'NBN (all connections)'; no colon reads 'NBN'."""
    after = strip_ws(F.substring_index(text, ":", -1))
    return (
        F.when(~text.contains(":"), F.lit(DEFAULT_NETWORK))
        .when(F.lower(after) == ALL_CONNECTIONS, F.lit(ALL_CONNECTIONS_LABEL))
        .otherwise(after)
    )


def network_from_name(name: Column, default: Column) -> Column:
    """'5G' or 'Satellite (Starlink)' when the plan name says so, else ``default``."""
    return (
        F.when(name.contains("5G"), F.lit("5G"))
        .when(name.contains("Satellite") | F.lower(name).contains("starlink"), F.lit("Satellite (Starlink)"))
        .otherwise(default)
    )


def composed_name(brand: Column, download: Column, badge: Column | None = None) -> Column:
    """'[badge ]<brand> <marketing tier> <download>Mbps'."""
    parts = [brand, F.lit(" "), marketing_tier(download), F.lit(" "), download.cast("string"), F.lit("Mbps")]
    if badge is not None:
        parts = [badge] + parts
    return strip_ws(F.concat(*parts))
