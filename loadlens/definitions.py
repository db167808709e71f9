"""Reference SQL queries that define the jobs' expected output, stored alongside the jobs and checked in the tests.

The queries run on DuckDB against views named after the tables. An ``-- include NAME`` line expands to the
common table expressions in ``plans/sql/shared/NAME.sql``.
"""

from importlib import resources

_SQL_DIRS = [
    resources.files("loadlens") / package / "sql" for package in ("plans", "streaming")
]


def list_sql_jobs() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    filenames = (
        entry.name
        for sql_dir in _SQL_DIRS
        for entry in sql_dir.iterdir()
        if entry.is_file()
    )
    return sorted(name.removesuffix(".sql") for name in filenames)


def load_job_sql(job_name: str) -> str:
    """Load a job's reference query and expand its includes."""
    (sql_file,) = (
        path for sql_dir in _SQL_DIRS if (path := sql_dir / f"{job_name}.sql").is_file()
    )
    return "\n".join(
        (
            load_job_sql(f"shared/{line.split()[-1]}")
            if line.startswith("-- include ")
            else line
        )
        for line in sql_file.read_text(encoding="utf-8").splitlines()
    )
