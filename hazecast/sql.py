"""DuckDB reference queries that the tests compare job results against.

Each query is stored under the job's name in the ``sql`` folder of its package and reads the input
tables as views. ``${name}`` expands to the shared fragment in ``plans/sql/parts/name.sql``.
"""

import re
from collections.abc import Callable
from importlib.resources import files


def get_job_sql(job: Callable) -> str | None:
    """Return a job's reference query, or None if its result cannot be expressed in SQL."""
    sql_file = files(job.__module__.rpartition(".")[0]) / "sql" / f"{job.__name__}.sql"
    return (
        expand_sql_template(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )


def expand_sql_template(template: str) -> str:
    """Recursively replace ``${name}`` placeholders with shared SQL fragments."""
    fragments_dir = files("hazecast.plans") / "sql" / "parts"
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: expand_sql_template(
            (fragments_dir / f"{match[1]}.sql").read_text(encoding="utf-8")
        ),
        template,
    )
