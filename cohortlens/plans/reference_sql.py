"""Reference SQL (DuckDB dialect) for the queries whose result SQL can state exactly.

Each query's SQL lives in ``sql/<query>.sql`` beside this module and reads
the raw tables as views named after them. Queries over the canonical tables
are prefixed with the shared ``sql/canonical_tables.sql`` definitions.
They use the default parameters: segment ``acquisition_channel``, gross
margin 0.75, coverage 0.20, reactivation window 3.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Queries that read only raw tables, without the canonical definitions.
RAW_ONLY = {
    "late_billing_rows", "validate_inputs", "clean_transactions", "monthly_revenue",
    "customers_from_transactions", "snapshot_to_billing", "weibull_projection", "sbg_projection",
    "transaction_diagnostics", "snapshot_diagnostics", "snapshot_survival", "snapshot_censoring_check",
    "quarantine_invalid_rows", "return_after_silence", "revenue_revisions",
}


def _text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def query_sql(name: str) -> str:
    body = _text(name).strip().rstrip(";")
    if name in RAW_ONLY:
        return body
    canonical = "\n".join(line for line in _text("canonical_tables").splitlines() if not line.startswith("--"))
    return f"WITH {canonical.strip()},\n_result AS (\n{body}\n)\nSELECT * FROM _result"


def reference_sql() -> dict[str, str]:
    """Query name to reference SQL, for every query that has one."""
    names = sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != "canonical_tables")
    return {name: query_sql(name) for name in names}
