"""Check that each job with a reference SQL query returns the same columns, types and rows as DuckDB."""

import pytest

from tests.support.background import submit_selected_cases
from tests.support.statements import JOBS, JOBS_WITH_SQL, get_reference_sql
from tests.support.tables import assert_same_table, run_sql

# The edge-case dataset also runs in an unusual session time zone, with automatic broadcast joins
# and partition coalescing disabled so that joins and shuffles behave as they do on large tables.
SETTINGS = {
    "small_dir": {},
    "empty_dir": {},
    "odd_dir": {
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
    },
}


@pytest.fixture(scope="module", params=list(SETTINGS))
def results(request, spark):
    data_dir = request.getfixturevalue(request.param)
    session = spark.newSession()
    for setting in SETTINGS[request.param].items():
        session.conf.set(*setting)

    def run_job_and_reference_sql(name):
        return JOBS[name](session, data_dir).toArrow(), run_sql(
            data_dir, get_reference_sql(JOBS[name])
        )

    return submit_selected_cases(
        request, test_job_matches_its_sql, run_job_and_reference_sql
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_its_sql(results, name):
    assert_same_table(*results[name].result())
