"""Reference SQL for queries whose result plain SQL can state.

Each query with one has a <query>.sql file beside its operator module. The statements run
on DuckDB over the tables registered as views under their table names, and tests compare
them with the Spark jobs.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def reference_queries() -> dict[str, str]:
    """Map each query name to its reference SQL text."""
    out = {}
    for folder, _, files in os.walk(_HERE):
        for f in sorted(files):
            if f.endswith(".sql"):
                with open(os.path.join(folder, f), encoding="utf-8") as fh:
                    out[f[: -len(".sql")]] = fh.read()
    return out
