"""Days, hours and load stamps are UTC whatever the session's and the machine's time zones."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import functions as F

from feedlens import runtime
from feedlens.functions.times import utc_day, utc_hour


def test_days_and_hours_ignore_the_session_zone(spark):
    moments = spark.range(1).select(F.timestamp_seconds(F.lit(1_780_281_000)).alias("at"))  # 2026-06-01 02:30 UTC
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("America/New_York", "Asia/Kolkata", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", name)
            day, hour = moments.select(utc_day("at"), F.unix_seconds(utc_hour("at"))).first()
            assert (day, hour) == (dt.date(2026, 6, 1), 1_780_279_200)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_load_stamp_ignores_the_machine_zone(spark, monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        clock = runtime.load_clock()
        stored = spark.range(1).select(F.unix_seconds(F.lit(clock))).first()[0]
    finally:
        monkeypatch.undo()
        time.tzset()
    assert abs(stored - time.time()) < 60
