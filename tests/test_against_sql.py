"""Compare each job that has an SQL equivalent against its reference query on three datasets."""

import pytest

from daybook import plain_sql
from daybook.jobs import JOBS
from tests.comparison import assert_matches_sql
from tests.odd_rows import SEGMENTS, TARGETS

pytestmark = pytest.mark.parametrize(
    "name", [name for name in JOBS if name in plain_sql.names()]
)


def check(spark, name, source):
    assert_matches_sql(
        JOBS[name](spark, source), source, plain_sql.load_statement(name)
    )


def test_matches_sql_on_sample_tables(spark, name, sample_tables):
    check(spark, name, sample_tables)


@pytest.mark.usefixtures("as_if_large")
def test_large_data_code_paths_match_sql_on_edge_cases(
    spark, name, odd_source, configure
):
    configure("spark.sql.session.timeZone", "America/Los_Angeles")
    check(spark, name, odd_source)


def test_matches_sql_with_dimensions_but_no_facts(spark, name, warehouse):
    warehouse.add("dim_segment", *SEGMENTS).add("dim_target", *TARGETS)
    warehouse.add("stats_daily", ("2024-03-30",))
    check(spark, name, warehouse.path)
