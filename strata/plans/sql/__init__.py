"""DuckDB expected-result SQL for the warehouse's queries.

Each ``<query>.sql`` file states what one query returns.  Most read the raw tables,
registered as views under their own names; ``layers.sql`` defines the cleaned
layer and ``extract_layers.sql`` the parsed extract files as common table
expressions for them.  Reports read the star schema instead: register
``dim_customers``, ``dim_products`` and ``fact_sales`` to run those.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent


LAYER_FILES = ("layers", "extract_layers")
_STAR = re.compile(r"\b(dim_customers|dim_products|fact_sales)\b")


def layer_ctes() -> str:
    return ",\n".join((_HERE / f"{name}.sql").read_text().strip() for name in LAYER_FILES)


def report_sql() -> dict[str, str]:
    """Query name -> DuckDB statement, for the queries that read the star schema."""
    return {name: sql for name, sql in _statements().items() if _STAR.search(sql)}


def expected_sql() -> dict[str, str]:
    """Query name -> DuckDB statement, for the queries that need only the raw tables."""
    return {name: sql for name, sql in _statements().items() if not _STAR.search(sql)}


def _statements() -> dict[str, str]:
    out = {}
    for path in sorted(_HERE.glob("*.sql")):
        if path.stem in LAYER_FILES:
            continue
        lines = path.read_text().strip().splitlines()
        comments = [line for line in lines if line.startswith("--")]
        body = "\n".join(line for line in lines if not line.startswith("--"))
        ctes = "\n".join(comments + [layer_ctes()]) if comments else layer_ctes()
        if body[:4].upper() == "WITH":
            out[path.stem] = f"WITH {ctes},\n{body[4:].lstrip()}"
        else:
            out[path.stem] = f"WITH {ctes}\n{body}"
    return out
