"""DuckDB statements that state independently what the batch jobs compute.

Each file holds one statement over the raw tables registered as views under their own names.
They are written in a different form from the Spark plans (window ends by cross join, bursts
and rolling counts by self-join) and serve as exact checks of the jobs on small data.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The SQL text of ``<name>.sql``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
