"""Results must not change when Spark recomputes shuffle output after losing an executor."""

import pytest

from flockroll.jobs import get_all_jobs
from flockroll.plans.sql import load_sql
from tests.comparing import assert_matches_sql


@pytest.mark.parametrize("name", ["roster_import", "contact_edits"])
def test_job_result_is_unchanged_after_executor_loss(
    spark, messy_dir, hot_groups, failing_machine, name
):
    assert_matches_sql(
        get_all_jobs()[name](spark, messy_dir), load_sql(name), messy_dir
    )
