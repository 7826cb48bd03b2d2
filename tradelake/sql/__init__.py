"""DuckDB SQL that states what each query returns, used to test the Spark plans.

Each ``<name>.sql`` file in this folder is one query's statement over the raw
tables; ``warehouse.sql`` defines, as common table expressions, the warehouse
tables they build on. :func:`reference_queries` prefixes every statement with
those definitions.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text(encoding="utf-8")


def reference_queries() -> dict[str, str]:
    """Query name to a complete DuckDB statement."""
    prefix = _read("warehouse.sql").strip().rstrip(",")
    out = {}
    for entry in sorted(resources.files(__package__).iterdir(), key=lambda p: p.name):
        name = entry.name
        if not name.endswith(".sql") or name == "warehouse.sql":
            continue
        body = entry.read_text(encoding="utf-8").strip().rstrip(";")
        out[name[: -len(".sql")]] = f"{prefix}\n{body}"
    return out
