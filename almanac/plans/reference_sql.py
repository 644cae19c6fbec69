"""Reference SQL for DuckDB stating what each batch job returns.

Each ``sql/<name>.sql`` file is a query over views named like the tables of
:mod:`almanac.sources.tables`; tests compare the Spark job with
it.  Jobs whose result SQL cannot state (streams, CSV text parsing) are
tested against brute-force Python instead.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    folder = resources.files("almanac.plans").joinpath("sql")
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    return resources.files("almanac.plans").joinpath("sql", f"{name}.sql").read_text()
