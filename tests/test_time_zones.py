"""Hours of naive timestamps don't depend on the session's time zone."""

import pytest

from deliverlens import jobs


@pytest.mark.parametrize("job", [jobs.courier_shift_utilisation, jobs.courier_idle_gaps])
def test_rows_are_equal_in_a_zone_with_a_skipped_hour(spark, sf0001, job):
    """Santiago skipped the hour after midnight on 2022-09-11."""
    utc = sorted(map(str, job(spark, sf0001).collect()))
    spark.conf.set("spark.sql.session.timeZone", "America/Santiago")
    try:
        assert sorted(map(str, job(spark, sf0001).collect())) == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
