"""The command-line entry point knows every job and passes parameters through."""

import os

import pytest

from placement_analytics.__main__ import _value, job_names, main
from tests.conftest import data_root


def test_every_job_is_offered():
    names = job_names()
    for name in ("governance_report", "feed_load", "audit_suite", "streaming_site_day_totals"):
        assert name in names


def test_values_read_as_json_when_they_can():
    assert (_value("50"), _value("null"), _value('["MLA"]'), _value("MLB")) == (50, None, ["MLA"], "MLB")


def test_writes_a_job_result(spark, scratch):
    out = os.path.join(scratch, "report")
    code = main(
        ["governance_report", os.path.join(data_root(), "sf0.001"), "--as-of", "2025-05-08T04:00:00Z",
         "--param", "site_id=MLB", "--output", out]
    )
    assert code == 0 and spark.read.parquet(out).count() > 0


def test_rejects_an_instant_for_a_job_without_one():
    with pytest.raises(SystemExit):
        main(["site_daily_delivery", "/nowhere", "--as-of", "2025-05-08T04:00:00Z"])
