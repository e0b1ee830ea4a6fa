"""Load the SQL files kept beside the jobs.

Each job that can be stated in plain SQL has its statement in a ``.sql`` file
next to its module; tests run it in DuckDB over the same tables and compare.
"""

from __future__ import annotations

from importlib import resources


def load_sql(package: str, name: str) -> str:
    return resources.files(package).joinpath(f"{name}.sql").read_text()
