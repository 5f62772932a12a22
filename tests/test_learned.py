"""Learned checks flag what is planted and leave ordinary reports alone."""

from __future__ import annotations

import datetime as dt

from pingwatch.operators.intervals import weighted_intervals
from pingwatch.operators.learned import reporting_anomalies, speed_plausibility

BASE = dt.datetime(2024, 1, 1, 8, tzinfo=dt.timezone.utc)


def test_planted_silence_and_burst_are_flagged(spark):
    # Made-up reports: three buses on one line every 30 s, one silence of 40 min and one 1 s burst.
    rows = []
    for bus in ("B1", "B2", "B3"):
        t = 0
        for i in range(120):
            t += 30
            if bus == "B1" and i == 60:
                t += 2400
            if bus == "B2" and i == 80:
                t -= 29
            rows.append((bus, "L1", BASE + dt.timedelta(seconds=t)))
    df = spark.createDataFrame(rows, "bus_id string, line_code string, updated_at timestamp")
    out = reporting_anomalies(weighted_intervals(df, label="line_code"), prior_rows=10).collect()
    flagged = {(r.bus_id, r.is_anomaly) for r in out if r.is_anomaly != 0}
    assert ("B1", 1) in flagged and ("B2", -1) in flagged
    assert sum(1 for r in out if r.is_anomaly != 0) <= 4


def test_planted_speed_glitch_is_implausible(spark):
    # Made-up reports: one bus moving about 30 km/h, then a 290 km/h glitch at the same position.
    rows = []
    for i in range(60):
        rows.append(("B1", "L1", 30.0 + (i % 5), BASE + dt.timedelta(seconds=20 * i), -16.7 + i * 0.0015, -49.3))
    rows.append(("B1", "L1", 290.0, BASE + dt.timedelta(seconds=20 * 60), -16.7 + 59 * 0.0015, -49.3))
    df = spark.createDataFrame(rows, "bus_id string, line_code string, bus_speed double, updated_at timestamp, lat double, lon double")
    out = speed_plausibility(df, prior_rows=10).collect()
    assert all(0.0 <= r.plausibility <= 1.0 for r in out)
    glitch = [r for r in out if r.bus_speed == 290.0][0]
    assert not glitch.is_plausible
    assert sum(1 for r in out if not r.is_plausible) == 1
