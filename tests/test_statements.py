"""Check that every job expressible in SQL returns the same result as its reference SQL statement.

Each job runs twice: on ordinary data, and on dirty, skewed data using the code paths for large tables.
"""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from fourleaf import plans
from fourleaf.cli import discover_jobs
from tests.support import assert_matches_statement

JOBS = discover_jobs()
STATEMENTS = {
    path.stem: path.stem
    for path in sorted(Path(plans.__file__).parent.glob("*/sql/*.sql"))
    if path.stem in JOBS
}
STATEMENTS |= {
    "stream_customer_profiles": "customer_compact_profile",
    "stream_game_index": "latest_game_vectors",
    "stream_search_requests": "answered_requests",
    "stream_money_flows": "money_flow_counts",
}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def assert_scalable(df):
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.fixture(scope="module")
def inspected_stages(spark):
    """Apply `assert_scalable` to every intermediate DataFrame that a job writes or checkpoints."""

    def with_plan_check(method, get_df):
        def wrapper(instance, *args, **kwargs):
            assert_scalable(get_df(instance))
            return method(instance, *args, **kwargs)

        return wrapper

    dataframe_cls = type(spark.range(0))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrameWriter,
            "parquet",
            with_plan_check(DataFrameWriter.parquet, lambda writer: writer._df),
        )
        patch.setattr(
            dataframe_cls,
            "checkpoint",
            with_plan_check(dataframe_cls.checkpoint, lambda df: df),
        )
        yield


@pytest.fixture(scope="module")
def checks(request, spark, cluster, data_dir, odd_dir, inspected_stages):
    """Submit the selected test cases to a thread pool and yield their futures, keyed by (job, data)."""
    setups = {"ordinary": (spark, data_dir), "odd": (cluster, odd_dir)}

    def check_job(job, data):
        session, input_dir = setups[data]
        result_df = JOBS[job](session, input_dir)
        assert_scalable(result_df)
        assert_matches_statement(result_df, input_dir, STATEMENTS[job])

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["job"], case["data"]): pool.submit(check_job, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["ordinary", "odd"])
@pytest.mark.parametrize("job", STATEMENTS)
def test_job_matches_reference_sql(checks, job, data):
    checks[job, data].result()
