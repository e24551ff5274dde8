"""Reference SQL for DuckDB that states what many jobs return.

Each ``<job>.sql`` file beside a module restates one job's result in plain
SQL over views named after the stored tables (``parent_orders``, ``fills``,
``fill_feed``, ``audit_ledger``, ``order_updates``).  The SQL follows the rules directly, e.g.
the wash check as a plain self-join and percentiles by window ranks, so it
checks the distributed plans independently.  Jobs with parameters are stated
for their default parameters.
"""

from __future__ import annotations

from importlib import resources

SQL_PACKAGES = ("fillwatch.operators", "fillwatch.sources", "fillwatch.plans")


def reference_sql_files() -> dict[str, str]:
    """Every reference query by job name."""
    found = {}
    for package in SQL_PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                found[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(found.items()))


def reference_sql(name: str) -> str:
    return reference_sql_files()[name]
