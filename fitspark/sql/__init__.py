"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<job>.sql`` file computes the same rows as the job of that name, over the input
tables registered as views under their table names. The test suite runs both and
compares them; the jobs themselves never use this SQL.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def text(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
