"""DataFrame-to-DataFrame operators: ledger, rates, portfolio, reports, checks, prices.

Beside the modules sit plain SQL files that state, for DuckDB over the same
tables, what several operators return; the tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of the SQL file ``<name>.sql`` that sits beside the operator modules."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
