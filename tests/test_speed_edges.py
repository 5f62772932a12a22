"""Speed edge cases per line, and every summary on empty input."""

from __future__ import annotations

import math

import pytest

from pingwatch.operators import accuracy, completeness, consistency, gaps, temporal
from pingwatch.operators.intervals import weighted_intervals

NAN = float("nan")

# Line -> speeds, chosen to pin exact limits, NULL denominators, NaN and a NULL line.
SPEED_EDGES = {
    "ALLNULL": [None, None],
    "CLEAN": [10.0, 110.0, 140.0],
    "AT40": [0.0, 0.0, 5.0, 5.0, 5.0],
    "OVER": [0.0, 0.0, 0.0, None, 141.0],
    "ODD": [-1.0, NAN],
    None: [0.0, 110.5, 20.0, 20.0],
}


@pytest.fixture(scope="module")
def speeds(spark):
    rows = [(line, v) for line, values in SPEED_EDGES.items() for v in values]
    return spark.createDataFrame(rows, "line_code string, bus_speed double")


def test_zero_and_null_profiles(speeds):
    zero = {r.line_code: (r.has_zero_speed, r.percent_zero_speed) for r in accuracy.zero_speed_by_line(speeds).collect()}
    assert zero == {
        "ALLNULL": (0, 0.0), "CLEAN": (0, 0.0), "AT40": (1, 40.0), "OVER": (1, 60.0), "ODD": (0, 0.0), None: (1, 25.0),
    }
    null = completeness.null_speed_class_by_line(completeness.null_speed_by_line(speeds)).collect()
    classes = {r.line_code: (r.has_null_speed, r.percent_null_speed, r.category) for r in null}
    assert classes == {
        "ALLNULL": (1, 100.0, "all_null"), "CLEAN": (0, 0.0, "no_null"), "AT40": (0, 0.0, "no_null"),
        "OVER": (1, 20.0, "partly_null"), "ODD": (0, 0.0, "no_null"), None: (0, 0.0, "no_null"),
    }


def test_summaries(speeds):
    zero = accuracy.zero_speed_summary(accuracy.zero_speed_by_line(speeds)).collect()[0]
    assert zero.avg_percent_zero == pytest.approx(125 / 3)
    assert zero.lines_over_threshold == 1
    assert zero.percent_lines_over_threshold == pytest.approx(100 / 3)
    null = completeness.null_speed_summary(
        completeness.null_speed_class_by_line(completeness.null_speed_by_line(speeds))
    ).collect()[0]
    assert (null.total_lines, null.all_null_lines, null.no_null_lines, null.partly_null_lines) == (6, 1, 4, 1)
    domain = consistency.speed_domain_summary(consistency.valid_speed_pings(speeds)).collect()[0]
    assert (domain.total_valid, domain.above_110, domain.above_140) == (17, 4, 2)
    assert domain.percent_above_110 == pytest.approx(4 / 17 * 100)
    lines = {r.line_code for r in accuracy.lines_over_zero_threshold(speeds).collect()}
    assert lines == {"OVER"}


def test_percentages_divide_first(spark):
    df = spark.createDataFrame([("L", 0.0)] * 7 + [("L", 1.0)] * 93, "line_code string, bus_speed double")
    assert accuracy.zero_speed_by_line(df).collect()[0].percent_zero_speed == 7 / 100 * 100


def test_every_summary_is_one_row_on_empty_input(spark):
    speeds = spark.createDataFrame([], "line_code string, bus_speed double")
    times = spark.createDataFrame([], "bus_id string, updated_at timestamp")
    assert tuple(accuracy.zero_speed_summary(accuracy.zero_speed_by_line(speeds)).collect()[0]) == (None, 0, 0.0)
    null = completeness.null_speed_summary(
        completeness.null_speed_class_by_line(completeness.null_speed_by_line(speeds))
    ).collect()[0]
    assert tuple(null) == (0, 0, 0.0, 0, 0.0, 0, 0.0)
    domain = consistency.speed_domain_summary(consistency.valid_speed_pings(speeds)).collect()[0]
    assert tuple(domain) == (0, 0, 0.0, 0, 0.0)
    assert tuple(completeness.duplicate_rate(times).collect()[0]) == (0, 0, 0.0)
    iv = weighted_intervals(times)
    assert tuple(gaps.gap_metrics_global(gaps.gap_metrics_by_bus(iv)).collect()[0]) == (0, None, None, None)
    assert tuple(gaps.fleet_gap_metrics(iv).collect()[0]) == (0, None, None, None)
    assert tuple(temporal.avg_interval_overall(iv).collect()[0]) == (None, None)


def test_nan_speed_counts_everywhere_above(speeds):
    high = consistency.high_speed_pings(speeds).collect()
    assert any(r.bus_speed is not None and math.isnan(r.bus_speed) for r in high)
    bands = {r.band_start: r.speeds for r in consistency.speed_band_counts(speeds).collect()}
    assert len(bands) == 21 and bands[200] == 1 and sum(bands.values()) == 17
