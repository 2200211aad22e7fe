"""Compare every exact query with its reference SQL on the sample and edge-case feeds."""

import re
from collections.abc import Callable
from typing import NamedTuple

import pytest

from eventweir.session import SHUFFLE_PARTITIONS_KEY, scoped_settings
from eventweir.streaming.replay import ROWS_PER_BATCH_CONF
from tests.catalog import STREAM_QUERIES, TABLE_QUERIES
from tests.support import assert_matches_sql, get_physical_plan, run_cases_concurrently

# The only batch query allowed to process rows in Python workers, outside the JVM.
QUERIES_USING_PYTHON = {"window_apply_outliers"}

# Splits each edge-case feed into two or three micro-batches, with a restart after each.
MULTI_BATCH_SETTINGS = {ROWS_PER_BATCH_CONF: "450", SHUFFLE_PARTITIONS_KEY: "2"}


class QueryCase(NamedTuple):
    query: Callable
    sql: str
    feeds: str

    def __str__(self):
        return f"{self.query.__name__}-{self.feeds}"


CASES = [
    *(QueryCase(query, sql, "sample") for query, sql in TABLE_QUERIES.items()),
    *(
        QueryCase(query, sql, "awkward")
        for query, sql in (TABLE_QUERIES | STREAM_QUERIES).items()
    ),
]


@pytest.fixture(scope="module")
def folders(sample_dir, awkward_dir):
    return {"sample": sample_dir, "awkward": awkward_dir}


@pytest.fixture(scope="module")
def outcomes(request, spark, folders):
    """Run the selected cases concurrently and provide each one's physical plan and result rows."""

    def run_case(case):
        session = spark.newSession()
        with scoped_settings(
            session, MULTI_BATCH_SETTINGS if case.query in STREAM_QUERIES else {}
        ):
            result_df = case.query(session, folders[case.feeds])
        return get_physical_plan(result_df), result_df.toArrow()

    yield from run_cases_concurrently(request, run_case)


@pytest.mark.parametrize("case", CASES, ids=str)
def test_query_matches_reference_sql_and_avoids_expensive_operators(
    outcomes, folders, case
):
    plan, rows = outcomes[case].result()
    assert assert_matches_sql(rows, case.sql, folders[case.feeds]) > 0
    assert not re.search("CartesianProduct|NestedLoopJoin", plan)
    assert bool(re.search("Python|InArrow|InPandas", plan)) == (
        case.query.__name__ in QUERIES_USING_PYTHON
    )
