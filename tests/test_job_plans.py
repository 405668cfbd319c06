"""Every job stays on the JVM: no Python UDF evaluation anywhere in its plan."""

from __future__ import annotations

import inspect

import pytest

from tallyline.plans import jobs

JOB_NAMES = sorted(name for name, fn in vars(jobs).items()
                   if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
                   and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"])


def test_every_job_is_listed():
    assert len(JOB_NAMES) >= 75


@pytest.mark.parametrize("name", JOB_NAMES)
def test_no_python_evaluation(spark, sf0001, name):
    df = getattr(jobs, name)(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                   "MapInPandas"):
        assert marker not in plan, f"{name} evaluates Python: {marker}"
