"""DuckDB SQL that states what queries return, used to test the Spark jobs.

Each query's SQL lives in a ``.sql`` file beside this module, named after the
query; the SQL reads the tables as views named after them.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL, for every ``<name>.sql`` file in ``postlens/plans/sql``."""
    folder = resources.files("postlens.plans").joinpath("sql")
    if not folder.is_dir():
        return {}
    return {
        f.name[: -len(".sql")]: f.read_text(encoding="utf-8")
        for f in sorted(folder.iterdir(), key=lambda p: p.name)
        if f.name.endswith(".sql")
    }
