"""Plain SQL statements of what some jobs compute, kept beside the jobs' code.

Each ``<job>.sql`` file states a job's result as one SQL query over the source
tables, registered under their file names (``user_orders``, ``products``,
``order_products_prior``, ``order_products_train``, ``aisles``,
``departments``, ``order_feed``).  The tests run these statements in DuckDB
and compare them with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources

_FOLDERS = ("cartwise.plans.sql", "cartwise.operators.sql", "cartwise.streaming.sql")


def statement_names() -> list[str]:
    names = []
    for pkg in _FOLDERS:
        for entry in resources.files(pkg).iterdir():
            if entry.name.endswith(".sql"):
                names.append(entry.name[: -len(".sql")])
    return sorted(names)


def statement(name: str) -> str:
    for pkg in _FOLDERS:
        entry = resources.files(pkg).joinpath(f"{name}.sql")
        if entry.is_file():
            return entry.read_text()
    raise KeyError(name)
