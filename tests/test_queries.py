"""Run every query on sample, edge-case and empty inputs, comparing with its DuckDB reference SQL where applicable."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from hazeline.queries import get_all_queries
from hazeline.queries.expected import load_expected_sql, has_expected_sql
from tests.awkward_inputs import EdgeCaseInputGenerator
from tests.builders import get_executed_plan, land
from tests.comparison import assert_matches_sql

QUERIES = get_all_queries()

# Matches row-at-a-time Python UDFs, joins without a join key, and unpartitioned windows.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"BatchEvalPython|CartesianProduct|NestedLoopJoin|windowspecdefinition\([^,]* (ASC|DESC) "
)

# These queries report on a fixed set of items, so they return rows even for empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "dq_suite": 16,
    "feed_freshness": 3,
    "flu_exposure_model": 2,
    "ingest_summary": 2,
    "nightly_run": 11,
    "publish_models": 8,
    "row_count": 3,
    "week_coverage": 313,
}


def check(spark, name, inputs, data_dir):
    result_df = QUERIES[name](spark, data_dir)
    if inputs == "empty":
        assert len(result_df.collect()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
    elif has_expected_sql(name):
        assert_matches_sql(result_df, load_expected_sql(name), data_dir)
    else:
        # Estimates and forecasts are covered by separate accuracy tests.
        assert result_df.toArrow().num_rows > 0
    assert not UNSCALABLE_PLAN_PATTERN.search(get_executed_plan(result_df))


@pytest.fixture(scope="module")
def outcomes(request, spark, data_root, tmp_path_factory):
    """Yield a future per selected case. Cases run concurrently because each mostly waits on small Spark jobs."""
    data_dirs = {
        "sample": str(data_root / "sf0.01"),
        "awkward": EdgeCaseInputGenerator(seed=1).land(
            tmp_path_factory.mktemp("awkward")
        ),
        "empty": land(tmp_path_factory.mktemp("empty")).folder,
    }
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = [(params["name"], params["inputs"]) for params in selected_params]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (name, inputs): pool.submit(check, spark, name, inputs, data_dirs[inputs])
        for name, inputs in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("inputs", ["sample", "awkward", "empty"])
def test_query(outcomes, name, inputs):
    outcomes[name, inputs].result()
