"""Independent SQL statements of what jobs return, for testing.

Each ``sql/<job>.sql`` is plain SQL over the five tables registered as views
under their names. It states a job's result without sharing any of its code,
so running both on the same tables and comparing checks the job.
"""

from __future__ import annotations

from importlib import resources


def check_sql_names() -> list[str]:
    folder = resources.files("stockrecon.jobs").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def check_sql(name: str) -> str:
    return resources.files("stockrecon.jobs").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
