"""Space to reserve, volume to move and mergeable file profiles, against plain Python over small made-up rows."""

import datetime as dt
import os
import random
import statistics
from collections import defaultdict

import pytest

from shipcast.operators.planning import NO_ROOM, relief_moves
from shipcast.operators.reserve import reserve_forecast
from shipcast.plans import planning

MONDAY = dt.date(2024, 1, 1)


def poured(load):
    """Serve the largest excess first, each from the largest room down."""
    weeks, moves = defaultdict(list), {}
    for week, name, volume, capacity in load:
        if capacity is not None and capacity > 0:
            weeks[week].append((name, volume - capacity))
    for week, gaps in weeks.items():
        room = {name: -gap for name, gap in sorted(gaps, key=lambda g: (g[1], g[0])) if gap < 0}
        for name, excess in sorted(gaps, key=lambda g: (-g[1], g[0])):
            for other in room:
                moved = min(excess, room[other])
                if moved > 0:
                    moves[week, name, other] = moved
                    excess, room[other] = excess - moved, room[other] - moved
            if excess > 0:
                moves[week, name, NO_ROOM] = excess
    return moves


def test_relief_moves_pour_excess_into_room(spark):
    rng = random.Random(5)
    # Small whole numbers, so that ties, exact fits and weeks without room or excess all occur.
    load = [(MONDAY + dt.timedelta(weeks=w), f"K{k}", float(rng.randrange(12)), rng.choice([None, 0.0, 3.0, 5.0, 8.0]))
            for w in range(60) for k in range(rng.randrange(1, 8))]
    rows = spark.createDataFrame(load, "week_start date, whseid string, predicted_cbm double, weekly_capacity_cbm double")
    got = {tuple(r[:3]): r[3] for r in relief_moves(rows).collect()}
    assert got == poured(load) and any(k[2] == NO_ROOM for k in got)
    assert relief_moves(rows.limit(0)).count() == 0


PANEL = "week_start date, category string, brand string, whseid string, total_qty double, total_cbm double"


def test_reserve_reads_nothing_later_than_four_weeks_before(spark):
    rng = random.Random(8)
    weeks = [MONDAY + dt.timedelta(weeks=w) for w in range(70)]
    rows = [(w, "DRY", "OAK", k, 1.0, rng.uniform(50, 150)) for w in weeks for k in ("K1", "K2") if k == "K1" or w > weeks[30]]
    calendar = spark.createDataFrame([("tet", dt.date(2024, 2, 10), 28), ("tet", dt.date(2025, 1, 29), 28)],
                                     "name string, date date, pre_window_days int")
    start, last = dt.date(2025, 1, 6), weeks[-1]

    def forecast(rows):
        found = reserve_forecast(spark.createDataFrame(rows, PANEL), calendar, start).collect()
        return {(r.whseid, r.week_start): (r.typical_cbm, r.reserve_cbm) for r in found}

    before, cut = forecast(rows), weeks[60]
    after = forecast([(*r[:5], r[5] * (40 if r[0] >= cut else 1)) for r in rows])
    assert {w for _, w in before} == {start + dt.timedelta(weeks=n) for n in range((last - start).days // 7 + 5)}
    early = [k for k in before if k[1] < cut + dt.timedelta(weeks=4)]
    assert [before[k] for k in early] == [after[k] for k in early] and before != after
    assert all(0 <= typical <= reserve for typical, reserve in before.values())


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_reserve_suffices_nine_weeks_in_ten(spark, data_root, scale):
    rows = planning.reserve_warehouse_space(spark, os.path.join(data_root, scale)).toPandas()
    known = rows[rows.actual_cbm.notna()]
    assert 0.8 <= (known.actual_cbm <= known.reserve_cbm).mean() <= 0.97
    volumes = known.pivot(index="week_start", columns="whseid", values="actual_cbm")
    typical = known.pivot(index="week_start", columns="whseid", values="typical_cbm")
    later = volumes.index[4:]
    assert (volumes - typical).abs().loc[later].sum().sum() < (volumes - volumes.shift(4)).abs().loc[later].sum().sum()
