"""Reference SQL (DuckDB dialect) that states what some jobs compute by a
different route, for checking them."""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def reference_sql(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql")) as f:
        return f.read()
