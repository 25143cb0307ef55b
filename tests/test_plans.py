"""Plan shape of the temporal joins: never a nested-loop or Cartesian join."""

import pytest

from meterwise.plans import pricing
from meterwise.plans.accounts import agreement_overlap_audit

FORBIDDEN = ("BroadcastNestedLoopJoin", "CartesianProduct")


def _plan(df) -> str:
    jvm = df.sparkSession._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize(
    "build",
    [
        pricing.priced_readings_containment,
        pricing.priced_readings_asof,
        pricing.tariff_comparison,
        agreement_overlap_audit,
    ],
)
def test_no_nested_loop_join(spark, sf0001, build):
    plan = _plan(build(spark, sf0001))
    assert not any(word in plan for word in FORBIDDEN), plan
