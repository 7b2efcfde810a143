"""Checks on the physical plan of a DataFrame."""

import re

from pyspark.sql import DataFrame

_NON_SCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)
_WINDOW_WITHOUT_PARTITIONS = re.compile(
    r"windowspecdefinition\((\w+#\d+L? (ASC|DESC)|specified)"
)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text; it is final only after an action on this same DataFrame."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_bytes(df: DataFrame) -> int:
    """Return the last shuffle's in-memory data size. Requires an executed plan without joins."""
    node = df._jdf.queryExecution().executedPlan().executedPlan()
    while node.nodeName() != "Exchange":
        node = (
            node.plan()
            if node.nodeName().endswith("QueryStage")
            else node.children().head()
        )
    return node.metrics().apply("dataSize").value()


def assert_distributed(df: DataFrame) -> None:
    """Assert that the plan has no cross join, row-wise Python UDF or unpartitioned window."""
    plan = get_physical_plan(df)
    assert not [node for node in _NON_SCALABLE_OPERATORS if node in plan], plan
    assert not _WINDOW_WITHOUT_PARTITIONS.search(plan), plan


def assert_scan_filtered_by(plan: str, folder: str, column: str) -> None:
    """Assert that ``folder`` is scanned, always with an IN or = filter on ``column`` pushed down."""
    scans = [
        line for line in plan.splitlines() if "FileScan" in line and folder in line
    ]
    pushed_filter = re.compile(rf"PushedFilters: .*(In|EqualTo)\({column},")
    assert scans and all(pushed_filter.search(scan) for scan in scans), plan


def assert_no_grouping_before_single_shuffle(plan: str) -> None:
    """Assert that the plan has one shuffle and no map-side aggregate or sort that buffers rows."""
    _, before_shuffle = plan.partition("== Initial Plan ==")[0].split("Exchange ")
    assert "Aggregate" not in before_shuffle and "Sort" not in before_shuffle, plan
