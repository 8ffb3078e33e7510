"""Physical plans stay JVM-side and pairwise-free; results ignore partitioning."""

from __future__ import annotations

import contextlib
import io

import pytest

from bloomscan.operators import hotspots as HS
from bloomscan.operators import weather as WE
from bloomscan.plans import jobs
from bloomscan.sources.tables import read_raw_observations, read_table
from tests.conftest import rows_of_spark

BATCH_JOBS = [
    name for name in dir(jobs)
    if not name.startswith("_") and callable(getattr(jobs, name)) and getattr(getattr(jobs, name), "__module__", "") == jobs.__name__
    and not name.startswith("stream_")
]
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(BATCH_JOBS))
def test_plan_has_no_pairwise_or_python_nodes(spark, tiny_dir, name):
    fn = getattr(jobs, name)
    try:
        df = fn(spark, tiny_dir)
    except TypeError:
        pytest.skip("not a (spark, data_dir) job")
    plan = _plan(df)
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans a {node}"


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    raw = read_raw_observations(spark, odd_dir)
    assert rows_of_spark(HS.hotspot_map(raw)) == rows_of_spark(HS.hotspot_map(raw.repartition(7)))
    daily = WE.weather_daily(read_table(spark, odd_dir, "weather_responses"))
    obs = jobs.ingest_observations(spark, odd_dir)
    assert rows_of_spark(WE.trailing_weather(obs, daily)) == rows_of_spark(
        WE.trailing_weather(obs.repartition(5), daily.repartition(3))
    )


def test_enriched_rows_are_written_without_sorting_them_into_years(spark, tiny_dir):
    files = jobs.enrich_observations(spark, tiny_dir).inputFiles()
    assert files and not any("/year=" in file for file in files)
