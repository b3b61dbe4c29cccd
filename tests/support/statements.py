"""Look up the reference SQL that defines each job's expected result."""

import importlib
import importlib.util

from tablemend.catalog import discover_jobs

JOBS = discover_jobs()


def get_reference_sql(job):
    """Return ``<JOB_NAME>_SQL`` from the job's sibling ``sql`` module, or None if undefined."""
    module_name = f"{job.__module__.rpartition('.')[0]}.sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(
        importlib.import_module(module_name), f"{job.__name__.upper()}_SQL", None
    )


JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_reference_sql(job)]
