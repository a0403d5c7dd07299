"""Reference SQL statements that specify each job's output.

A job whose result can be expressed exactly in SQL has ``sql/<job name>.sql`` next to its module.
The statements are written for DuckDB, favor clarity over speed, and query the source tables by
name. They document the expected results, and the tests compare every job with its statement.
"""

from collections.abc import Callable
from importlib.resources import files


def read_job_statement(job: Callable) -> str | None:
    package = job.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = files(package) / "sql" / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
