"""Built-in jobs for the tables of a data synchronization service.

Each job takes a SparkSession and a directory of Parquet tables, and returns a DataFrame. Jobs that
write tables also take a `work_dir`, which defaults to a new directory under spark.checkpoint.dir.
Reusing a `work_dir` reruns or resumes the job against the same tables.

Jobs that can be expressed in plain SQL have a reference query alongside them in `<job_name>.sql`.
"""

import inspect
from collections.abc import Callable
from pathlib import Path


def get_reference_sql(job: Callable) -> str | None:
    """Return the DuckDB query that computes a job's expected output from its inputs, if any."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
