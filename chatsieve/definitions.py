"""Reference implementations of the deterministic jobs in plain DuckDB SQL.

Jobs never run this SQL. It defines the expected results for the tests and is not optimized for performance.
"""

import inspect
from pathlib import Path
from string import Template

from chatsieve.functions.cleaning import EMOJI_NAMES
from chatsieve.jobs import Job

_SHARED_SQL = Path(__file__).parent / "plans" / "shared_sql"


def load_job_sql(job_func: Job) -> str | None:
    """Load `<job name>.sql` from the directory of the job's module, or return None if it does not exist.

    Each `$name` placeholder expands to the common table expressions in `plans/shared_sql/name.sql`.
    """
    path = Path(inspect.getfile(job_func)).with_name(f"{job_func.__name__}.sql")
    if not path.exists():
        return None
    shared_ctes = {
        cte_path.stem: cte_path.read_text("utf-8").strip()
        for cte_path in _SHARED_SQL.glob("*.sql")
    }
    sql = path.read_text("utf-8")
    while "$" in sql:
        sql = Template(sql).substitute(shared_ctes, emoji_names="|".join(EMOJI_NAMES))
    return sql
