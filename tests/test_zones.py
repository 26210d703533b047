"""Results are the same instants and UTC days whatever the session time zone is."""

import pytest

from eventlens.plans import access, behavior, logins, orders

from .compare import spark_rows

JOBS = [behavior.daily_top_items, behavior.behavior_type_counts, access.parse_access_log, access.hot_urls_daily,
        logins.login_failure_hourly, orders.order_outcome_summary, access.url_report]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_result_in_other_session_zone(spark, data_dir, job):
    folder = str(data_dir / "odd")
    utc = spark_rows(job(spark, folder))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = spark_rows(job(spark, folder))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other
