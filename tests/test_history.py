"""Version history and day-to-day reports against plain loops; all rows are made up."""

from __future__ import annotations

import datetime as dt
import random
import statistics
from collections import defaultdict
from decimal import Decimal

import pytest

from tidemark.plans import history

STAGES = ["Prospecting", "Qualification", "Closed Won", "Closed Lost", None]
SNAPSHOT = "opportunity_id string, snapshot_date date, stage_name string, amount decimal(38,9), probability decimal(38,9)"


@pytest.fixture(scope="module")
def days():
    """Snapshots with gaps, returns to a stage, double days, repeated rows, NULL ids and amounts."""
    draw, rows = random.Random(8), []
    for deal in [f"d{i}" for i in range(60)] + [None, None]:
        for day in (1, 2, 3, 5, 6, 9, 12):
            for _ in range(draw.choice([0, 1, 1, 1, 1, 2])):
                amount = draw.choice([None, Decimal(draw.randrange(-50, 500))])
                rows.append((deal, dt.date(2026, 2, day), draw.choice(STAGES), amount, Decimal(50)))
    return rows + rows[::7]


def test_stage_velocity_equals_walking_through_the_days(spark, days):
    stages, first = defaultdict(lambda: defaultdict(set)), min(d[1] for d in days)
    for deal, day, stage, *_ in days:
        if deal and stage:
            stages[deal][day].add(stage)
    lengths = defaultdict(list)
    for seen in stages.values():
        single = [(day, *seen[day]) for day in sorted(seen) if len(seen[day]) == 1]
        stays = [s for i, s in enumerate(single) if i == 0 or single[i - 1][1] != s[1]]
        for i, (day, stage) in enumerate(stays):
            complete = day > first and i + 1 < len(stays)
            lengths[stage].append((stays[i + 1][0] - day).days if complete else None)
    expected = {}
    for stage, own in lengths.items():
        complete = [n for n in own if n is not None]
        expected[stage] = (len(complete), statistics.median(complete) if complete else None, len(own) - len(complete))
    found = history.stage_velocity(spark.createDataFrame(days, SNAPSHOT)).collect()
    assert {r.stage_name: (r.completed_stays, r.median_days, r.other_stays) for r in found} == expected


def test_bridge_adds_up_and_names_each_cause_once(spark, days):
    per_day = defaultdict(lambda: defaultdict(list))
    for deal, day, stage, amount, _ in set(days):
        per_day[day][deal].append((stage, amount or 0))
    closed = ("Closed Won", "Closed Lost", None)
    total = lambda rows: sum(a for s, a in rows if s not in closed) if any(s not in closed for s, _ in rows) else None
    expected, dates = {}, sorted(per_day)
    for before, after in zip(dates, dates[1:], strict=False):
        causes = dict.fromkeys(["added", "raised", "lowered", "won", "lost", "dropped"], 0)
        for deal in {*per_day[before], *per_day[after]}:
            rows = per_day[after].get(deal, [])
            was, now = total(per_day[before].get(deal, [])), total(rows)
            if was is None and now is not None:
                causes["added"] += now
            elif was is not None and now is not None:
                causes["raised" if now > was else "lowered"] += now - was
            elif was is not None:
                stages = {s for s, _ in rows}
                causes["won" if "Closed Won" in stages else "lost" if "Closed Lost" in stages else "dropped"] -= was
        expected[after] = causes
    found = history.open_amount_bridge(spark.createDataFrame(days, SNAPSHOT)).collect()
    assert {r.snapshot_date: {cause: r[cause] for cause in expected[r.snapshot_date]} for r in found} == expected
    assert all(r.opening_amount + sum(r[c] for c in expected[r.snapshot_date]) == r.closing_amount for r in found)


def test_version_spans_have_no_gaps_and_one_is_current(spark, sf001):
    from tidemark.plans import reports

    spans = defaultdict(list)
    for r in reports.opportunity_version_history(spark, sf001).collect():
        spans[r.opportunity_id].append((r.valid_from, r.valid_to, r.is_current))
    for own in spans.values():
        own.sort()
        assert [to for _, to, _ in own] == [begin for begin, _, _ in own[1:]] + [None]
        assert [current for *_, current in own] == [False] * (len(own) - 1) + [True]
