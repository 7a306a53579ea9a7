"""Incidents of close events against a plain pass over sorted times."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta, timezone

from tidewatch.operators.incidents import with_incidents


def test_incidents_equal_a_pass_over_sorted_times(spark):
    rng, start = random.Random(2), datetime(2026, 3, 2, tzinfo=timezone.utc)
    rows = [(g, start + timedelta(seconds=rng.choice([rng.randrange(40_000), 600 * rng.randrange(60)])))
            for g in (1, 1, 2, None) for _ in range(60)]
    rows += [rows[0], (1, None), (3, None), (4, start), (4, start + timedelta(seconds=600)),
             (4, start + timedelta(seconds=1200, microseconds=1))]
    expected = Counter()
    for group in {g for g, _ in rows}:
        begin = last = None
        for time in sorted(t for g, t in rows if g == group and t):
            if last is None or time - last > timedelta(seconds=600):
                begin = time
            last = time
            expected[group, time, begin] += 1
    expected += Counter({(1, None, None): 1, (3, None, None): 1})
    events = spark.createDataFrame(rows, "sensor long, time timestamp").repartition(5)
    utc = lambda t: t and t.astimezone(timezone.utc)
    got = Counter((r.sensor, utc(r.time), utc(r.begin))
                  for r in with_incidents(events, "sensor", "time", 600, "begin").collect())
    assert got == expected
    assert with_incidents(events.limit(0), "sensor", "time", 600).count() == 0
