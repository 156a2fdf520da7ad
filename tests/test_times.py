"""Audit period rounding."""

import datetime as dt

from tracelake.jobs.loads import load_central
from tracelake.plans.master import audit_day, audit_period, round_time
from tracelake.session import ZONE_SETTING


def test_round_time_halves_up_within_the_hour():
    assert round_time(dt.datetime(2026, 2, 24, 10, 7, 30), 15) == dt.datetime(2026, 2, 24, 10, 15)
    assert round_time(dt.datetime(2026, 2, 24, 10, 7, 29), 15) == dt.datetime(2026, 2, 24, 10, 0)
    assert round_time(dt.datetime(2026, 2, 24, 9, 52, 30), 15) == dt.datetime(2026, 2, 24, 10, 0)


def test_master_slice():
    start, end = audit_period(dt.datetime(2026, 2, 25, 10, 7, 30), dt.timedelta(days=1), 15)
    assert (start, end) == (dt.datetime(2026, 2, 24, 10, 0), dt.datetime(2026, 2, 24, 10, 15))


def test_whole_day_two_days_back():
    assert audit_day(dt.datetime(2026, 3, 16, 8, 40), 2) == (dt.datetime(2026, 3, 14), dt.datetime(2026, 3, 15))
    # Rounding to the hour can move the day: 23:30 rounds up to midnight.
    assert audit_day(dt.datetime(2026, 3, 16, 23, 30), 2) == (dt.datetime(2026, 3, 15), dt.datetime(2026, 3, 16))


def test_run_times_follow_the_zone_that_the_caller_names(spark, data_root):
    spark.conf.set(ZONE_SETTING, "Asia/Tokyo")
    try:
        loaded_at = load_central(spark, f"{data_root}/odd", "scrap").agg({"loaded_at": "max"}).first()[0]
    finally:
        spark.conf.unset(ZONE_SETTING)
    ahead = loaded_at - dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    assert dt.timedelta(hours=8, minutes=55) < ahead < dt.timedelta(hours=9, minutes=1)
