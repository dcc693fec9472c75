"""Test that every query with a SQL equivalent returns the same rows as DuckDB."""

from functools import partial

import pytest

from placewise.catalog import available_jobs, get_equivalent_sql
from placewise.operators.skew import HOT_KEY_ROWS_SETTING
from tests.support import assert_matches_sql, submit_for_selected_tests

JOBS = {name: job for name, job in available_jobs().items() if get_equivalent_sql(job)}


def compare(spark, data, name):
    assert_matches_sql(JOBS[name](spark, data), get_equivalent_sql(JOBS[name]), data)


@pytest.fixture(scope="module")
def sample_comparisons(request, spark, small_data):
    yield from submit_for_selected_tests(request, partial(compare, spark, small_data))


@pytest.fixture(scope="module")
def awkward_comparisons(request, spark, awkward_data):
    hot_key_session = spark.newSession()
    hot_key_session.conf.set(HOT_KEY_ROWS_SETTING, 45)
    yield from submit_for_selected_tests(
        request, partial(compare, hot_key_session, awkward_data)
    )


@pytest.mark.parametrize("name", JOBS)
def test_matches_sql_on_sample_tables(sample_comparisons, name):
    sample_comparisons[name].result()


@pytest.mark.parametrize("name", JOBS)
def test_matches_sql_on_edge_case_tables_with_hot_keys(awkward_comparisons, name):
    awkward_comparisons[name].result()


@pytest.mark.parametrize(
    "mistake",
    [
        "SELECT * REPLACE (damage_mean * 1.000001 AS damage_mean) FROM ({})",
        "SELECT * REPLACE (teams::INT AS teams) FROM ({})",
        "SELECT * FROM ({}) OFFSET 1",
    ],
)
def test_sql_comparison_detects_small_differences(spark, small_data, mistake):
    job = JOBS["match_summary"]
    with pytest.raises(AssertionError):
        assert_matches_sql(
            job(spark, small_data), mistake.format(get_equivalent_sql(job)), small_data
        )
