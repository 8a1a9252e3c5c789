"""Plans stay in the JVM and never funnel an unbounded input through one task."""

import inspect
import re

import pytest

from vitrine.plans import reports

HELPERS = {"layers", "top_creator", "busiest_topic", "latest_video_date", "first_video_date"}
WRITERS = {"daily_transform", "quality_gate", "raw_batch_sink", "publish_api_results"}
# Reports whose unpartitioned window runs over a bounded top-n.
BOUNDED_TOP_N = {"leaderboard_positions"}


def report_names():
    names = []
    for name, fn in inspect.getmembers(reports, inspect.isfunction):
        if fn.__module__ != reports.__name__ or name.startswith("_") or name in HELPERS | WRITERS:
            continue
        if list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]:
            names.append(name)
    return sorted(names)


@pytest.mark.parametrize("name", report_names())
def test_plan_has_no_python_and_no_unbounded_global_window(spark, sf0001, name):
    df = getattr(reports, name)(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    for order in unpartitioned_window_orders(plan):
        assert "_part" in order or name in BOUNDED_TOP_N, f"unpartitioned window ordered by {order}"


def unpartitioned_window_orders(plan: str) -> list[str]:
    """Order specs of window functions without partition keys.

    In ``windowspecdefinition(...)`` order keys carry ASC or DESC and partition
    keys do not, so a spec whose keys all carry a direction has no partition.
    """
    orders = []
    for spec in re.findall(r"windowspecdefinition\((.*?),? ?specifiedwindowframe", plan):
        keys = [k for k in spec.split(", ") if k]
        if all(re.search(r"\b(ASC|DESC)\b", k) for k in keys):
            orders.append(spec)
    return orders


def test_detects_an_unpartitioned_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    df = df.withColumn("s", F.row_number().over(Window.partitionBy("r").orderBy("id")))
    assert len(unpartitioned_window_orders(df._jdf.queryExecution().executedPlan().toString())) == 1
