"""Tests for wide-table jobs in a SparkSession created outside the library."""

import pytest
from riskframe.quality import correlations
from riskframe.session import METHOD_LIMIT_SETTING
from tests.helpers import session_settings


@pytest.fixture(params=[None, "20000"])
def own_limit(spark, request):
    with session_settings(spark, {METHOD_LIMIT_SETTING: "20000"}):
        if request.param is None:
            spark.conf.unset(METHOD_LIMIT_SETTING)
        yield request.param
        assert spark.conf.get(METHOD_LIMIT_SETTING, None) == request.param


def test_correlations_use_jit_method_size_limit_unless_overridden(
    spark, own_limit, monkeypatch
):
    observed_limits = []
    monkeypatch.setattr(
        correlations,
        "materialize",
        lambda _: observed_limits.append(spark.conf.get(METHOD_LIMIT_SETTING)),
    )
    correlations.train_correlations(
        spark.range(3).selectExpr("id AS x", "-id AS y", "'TRAIN' AS sample")
    )
    assert observed_limits == [own_limit or "8000"]
