"""Lead times and thresholds of alerts against plain loops over rows made up for the tests."""

import random
from datetime import datetime, timedelta

import pytest

from plantaudit.operators.alerts import alert_lead_times, alert_thresholds

START = datetime(2026, 1, 1)


def plain_lead_times(rows):
    found = []
    for machine in {r[1] for r in rows}:
        previous, warnings = None, []
        for reading, _, ts, failure, prediction in sorted((r for r in rows if r[1] == machine), key=lambda r: (r[2], r[0])):
            if failure:
                first = warnings[0] if warnings else None
                found.append((reading, machine, ts, previous, len(warnings), first,
                              (ts - first) / timedelta(hours=1) if warnings else None, prediction == 1))
                previous, warnings = ts, []
            elif prediction:
                warnings.append(ts)
    return sorted(found)


@pytest.mark.parametrize("failures,alerts", [(0.02, 0.05), (0.3, 0.3), (0.001, 0.5)])
def test_lead_times_equal_a_plain_loop(spark, failures, alerts):
    rng = random.Random(7)
    rows = []
    for i in range(3000):  # machine 1 has most readings; some share their time, some days have none
        ts = START + timedelta(minutes=30 * rng.randrange(1500))
        rows.append((i, 1 if rng.random() < 0.7 else rng.randrange(2, 30), ts, int(rng.random() < failures), int(rng.random() < alerts)))
    data = spark.createDataFrame(rows, "reading_id long, machine_id long, ts timestamp, failure int, prediction int")
    found = sorted(map(tuple, alert_lead_times(data.repartition(6)).collect()))
    assert len(found) > 0
    for row, expected in zip(found, plain_lead_times(rows), strict=True):
        assert row[:6] == expected[:6] and row[7] == expected[7] and row[6] == pytest.approx(expected[6])


def plain_thresholds(rows):
    found = []
    for kind in {r[0] for r in rows if r[0] is not None and r[1]}:
        own = [(round(p, 9), f) for k, f, p in rows if k == kind]
        bad, good = [p for p, f in own if f], [p for p, f in own if not f]
        t = max(p for p, _ in own if sum(b < p for b in bad) * 100 <= 8 * len(bad))
        tp, fp = sum(b >= t for b in bad), sum(g >= t for g in good)
        auc = sum((b > g) + (b == g) / 2 for b in bad for g in good) / len(bad) / len(good) if good else None
        found.append((kind, t, tp, fp, len(bad) - tp, len(good) - fp, 1 - tp / len(bad), fp / len(good) if good else 0.0, auc))
    return sorted(found)


def test_thresholds_equal_a_plain_loop(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["L", "M", None]), int(rng.random() < 0.2), round(rng.random(), 2)) for _ in range(900)]
    rows += [("H", 1, i / 100) for i in range(25)]  # 2 of 25 is 8 %, which is allowed; no reading without failure
    rows += [("N", 0, 0.5)] * 3  # no failure
    rows += [("T", 1, 0.25), ("T", 0, 0.25), ("T", 0, 0.25 + 1e-11)]  # equal to nine decimals
    data = spark.createDataFrame(rows, "machine_type string, failure int, failure_prob double")
    found = sorted(map(tuple, alert_thresholds(data).collect()))
    for row, expected in zip(found, plain_thresholds(rows), strict=True):
        assert row[:6] == expected[:6] and row[6:] == pytest.approx(expected[6:])
    assert [r[:6] for r in found if r[0] in "HT"] == [("H", 0.02, 23, 0, 2, 0), ("T", 0.25, 1, 2, 0, 0)]


def test_no_readings(spark):
    nothing = spark.createDataFrame([], "reading_id long, machine_id long, machine_type string, ts timestamp, failure int, "
                                        "prediction int, failure_prob double")
    assert alert_lead_times(nothing).collect() == alert_thresholds(nothing).collect() == []
