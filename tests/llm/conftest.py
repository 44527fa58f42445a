from __future__ import annotations

import re

import pytest


@pytest.fixture
def inside_the_jvm(spark):
    """Fail the test if any executed plan, including intermediate ones, used a Python UDF."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_recent_executions() -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return [
            executions.apply(i)
            for i in range(max(executions.size() - 60, 0), executions.size())
        ]

    previous_ids = {execution.executionId() for execution in get_recent_executions()}
    yield
    plans = [
        e.physicalPlanDescription()
        for e in get_recent_executions()
        if e.executionId() not in previous_ids
    ]
    assert plans
    assert not [
        plan for plan in plans if re.search("EvalPython|InPandas|InArrow", plan)
    ]
