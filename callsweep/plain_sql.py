"""Load the DuckDB reference queries that the tests compare each job's output against.

The queries favour clarity over performance. Each is stored next to its job's module as
``<job name>.sql``, assumes the job's default settings, and may use the definitions in
``retention_rules.sql``.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_RULES_SQL_PATH = Path(__file__).with_name("retention_rules.sql")


def get_sql_path(job: Callable) -> Path:
    """Return the path of the reference SQL for ``job``. The file may not exist."""
    return Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")


def load_job_sql(job: Callable) -> str:
    """Return the reference query for ``job``, including the shared definitions."""
    return prepend_rules(get_sql_path(job).read_text(encoding="utf-8"))


def prepend_rules(query: str) -> str:
    """Prepend the shared retention rule definitions to ``query``."""
    return f"{_RULES_SQL_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{query}\n)"
