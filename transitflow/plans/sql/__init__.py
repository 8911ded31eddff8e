"""Plain SQL statements of what some queries return, for checking them with another engine.

Each ``<query>.sql`` file is a self-contained SELECT over the warehouse tables registered
as views under their own names (DuckDB dialect), with the standard arguments of
``transitflow.plans.queries`` written in.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def result_statements() -> dict[str, str]:
    out = {}
    for name in sorted(os.listdir(_HERE)):
        if name.endswith(".sql"):
            with open(os.path.join(_HERE, name), encoding="utf-8") as f:
                out[name[:-4]] = f.read()
    # Statements about stop times contain the one that estimates them.
    return {name: text.replace("{daily_stop_times}", out["daily_stop_times"]) for name, text in out.items()}
