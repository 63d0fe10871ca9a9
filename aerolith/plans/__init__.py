"""Reports, dimensions, quality checks and analytics over the aviation tables.

Each module offers DataFrame-to-DataFrame functions and ``*_job(spark,
tables_dir)`` entry points that read the input tables from a folder.  Where a
result can be stated in plain SQL, a ``<name>.sql`` file beside the module
holds that statement; the tests run it on DuckDB and compare.
"""

from __future__ import annotations

from importlib import resources


def sql_statement(name: str) -> str:
    """The plain-SQL statement of what the job ``name`` returns."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
