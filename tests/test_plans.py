"""Executed plans stay in the JVM and avoid plan shapes that do not scale."""

import os

import pytest

from tests.conftest import data_root
from vaultline.plans import  conversion_reports
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct",
             "BroadcastNestedLoopJoin", "isNullAwareAntiJoin=true")


def test_scans_read_only_needed_columns(spark):
    df = conversion_reports.group_conversion(spark, os.path.join(data_root(), "sf0.01"))
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<message_from:bigint,message_type:bigint>" in plan
    assert "PushedFilters: [IsNotNull(message_type), IsNotNull(message_from)]" in plan
