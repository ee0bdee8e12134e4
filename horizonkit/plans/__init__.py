"""End-to-end jobs over a folder of input tables, one function per job.

Where a job's result can be stated in SQL, the statement sits beside the job
as ``<job>.sql``: plain SQL over the input tables, registered as views under
their table names.  :func:`reference_sql` returns it; the tests run it on
DuckDB and compare it with the Spark job.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL statement that states the result of job ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
