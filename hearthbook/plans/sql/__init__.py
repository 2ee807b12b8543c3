"""Expected results of the jobs, stated as SQL for DuckDB over the stored tables
registered as views under their own names, with the jobs' default
parameters (as_of 2024-06-30, the first quarter of 2024 for the ledger
filter, k = 5, horizon 30 days). Tests run each statement next to the Spark
job and compare the rows."""

from __future__ import annotations

from importlib import resources


def expected_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def expected_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
