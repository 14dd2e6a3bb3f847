"""DuckDB SQL stating what some jobs return, kept beside the jobs as tests.

Each statement runs over the monitoring tables registered as views under
their own names. Offer queries are prefixed with the shared ingest CTE.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
NEEDS_INGEST = {
    "quarantine_report", "plan_price_timeline", "plan_lifecycle", "dedup_first_offers", "dedup_best_offers",
    "stream_daily_tier_prices",
}


def statement(name: str) -> str:
    body = (SQL_DIR / f"{name}.sql").read_text()
    if name not in NEEDS_INGEST:
        return body
    lines = [ln for ln in body.splitlines() if not ln.lstrip().startswith("--")]
    query = "\n".join(lines).lstrip()
    if query.upper().startswith("WITH"):
        query = "," + query[4:]
    return (SQL_DIR / "ingested_offers.sql").read_text() + "\n" + query


def statements() -> dict[str, str]:
    names = sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != "ingested_offers")
    return {n: statement(n) for n in names}
