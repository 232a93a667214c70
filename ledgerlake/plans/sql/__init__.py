"""DuckDB reference SQL for queries whose result SQL can state exactly.

Each ``<query>.sql`` file computes the same result as the Spark job of that name over the
stored tables registered as views under their table names.  Tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    out = {}
    for f in resources.files(__name__).iterdir():
        if f.name.endswith(".sql"):
            out[f.name[:-4]] = f.read_text(encoding="utf-8")
    return out
