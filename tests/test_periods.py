"""Bursts and periods of steady rating against plain readings of the same rows, which are made up for the tests."""

import random
from datetime import datetime, timedelta
from itertools import combinations

import numpy as np
import pytest

from reviewscope.operators.periods import best_division, postings, rating_periods, review_bursts


def test_bursts_equal_a_walk_through_all_postings(spark):
    rng = random.Random(6)
    start = datetime(2020, 1, 1)
    rows = [(f"r{n}", rng.choice("aab"), str(start + timedelta(seconds=rng.randrange(400 * 86400))), rng.choice([None, 1.0, 5.0])) for n in range(150)]
    rows += [("x", "c", f"2021-03-{day:02} 12:00:00", None) for day in (1, 8, 15)] + [("y", "d", f"2021-03-{day:02} 12:00:0{day % 2}", None) for day in (1, 8, 16)]
    odd = [(None, "a", "2020-01-01 00:00:00", 1.0), ("o", None, "2020-01-01 00:00:00", 1.0), ("o", "a", "2020-02-30 00:00:00", 1.0), *rows[:20]]
    want, runs = [], {}
    for _, business, date, stars in sorted(rows, key=lambda r: r[2]):
        time = datetime.fromisoformat(date)
        own = runs.setdefault(business, [[]])
        if own[-1] and time - own[-1][-1][0] > timedelta(days=7):
            own.append([])
        own[-1].append((time, stars))
    for business, own in runs.items():
        for run in own:
            rated = [s for _, s in run if s is not None]
            if len(run) >= 3:
                want.append((business, run[0][0], run[-1][0], len(run), sum(rated) / len(rated) if rated else None))
    found = review_bursts(postings(spark.createDataFrame(rows + odd, "review_id string, business_id string, date string, stars double")))
    found = found.selectExpr("business_id", "cast(started_at as string)", "cast(ended_at as string)", "n_review", "avg_stars").collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(repr((b, str(s), str(e), n, m)) for b, s, e, n, m in want)
    assert ("c", 3) in {(r.business_id, r.n_review) for r in found} and "d" not in {r.business_id for r in found}


def cost(days, cuts):
    total = 20.0 * len(cuts)
    for a, b in zip([0, *cuts], [*cuts, len(days)], strict=True):
        values = [v for day in days[a:b] for v in day]
        total += sum((v - sum(values) / len(values)) ** 2 for v in values)
    return total


@pytest.mark.parametrize("shift", [0, 100])
def test_periods_equal_an_exhaustive_search(spark, shift):
    rng = random.Random(8)
    series = {f"b{n}": [[float(rng.choice(level)) for _ in range(rng.randrange(1, 12))] for level in [rng.choice([(1, 2), (4, 5), (1, 5)]) for _ in range(3)] for _ in range(3)] for n in range(25)}
    rows = [(name, f"2020-01-{day + 1:02} 10:00:{k:02}", value + shift) for name, days in series.items() for day, values in enumerate(days) for k, value in enumerate(values)]
    rows += [("b1", "2020-02-31 00:00:00", 1.0), ("b1", "2020-01-01 00:00:00", None), (None, "2020-01-01 00:00:00", 1.0)]
    found = {}
    for r in rating_periods(spark.createDataFrame(rows, "business_id string, date string, stars double")).orderBy("period").collect():
        found.setdefault(r.business_id, []).append(r)
    assert len(found) == 25 and sum(map(len, found.values())) > 30
    for name, days in series.items():
        cuts = [r.first_day.day - 1 for r in found[name]][1:]
        assert cost(days, cuts) == pytest.approx(min(cost(days, c) for n in range(9) for c in combinations(range(1, 9), n)))
        for r, a, b in zip(found[name], [0, *cuts], [*cuts, 9], strict=True):
            values = [v + shift for day in days[a:b] for v in day]
            assert (r.last_day.day, r.n_review, r.avg_stars) == (b, len(values), pytest.approx(sum(values) / len(values)))


def test_division_of_long_histories_equals_trying_every_start():
    """Made-up days with levels that change or repeat, over more days than are worked out together."""
    rng = np.random.default_rng(4)
    for n_day in (1, 2, 64, 65, 200):
        values = [rng.choice([1.0, 2.0] if day // 30 % 2 else [4.0, 5.0], rng.integers(1, 5)) for day in range(n_day)]
        counts, sums, squares = (np.array([f(v) for v in values]) for f in (len, np.sum, lambda v: np.sum(v * v)))
        lowest = [-5.0]
        for end in range(1, n_day + 1):
            lowest.append(5 + min(lowest[start] + np.var(all_ := np.concatenate(values[start:end])) * len(all_) for start in range(end)))
        starts = best_division(counts, sums, squares, 5.0)
        parts = [np.concatenate(values[a:b]) for a, b in zip(starts, [*starts[1:], n_day], strict=True)]
        assert starts[0] == 0 and sum(np.var(p) * len(p) + 5 for p in parts) - 5 == pytest.approx(lowest[-1])
        assert len(starts) == -(-n_day // 30)


def test_businesses_reach_the_search_without_data_frames(spark):
    found = rating_periods(spark.createDataFrame([("b", "2020-01-01 00:00:00", 1.0)], "business_id string, date string, stars double"))
    assert "FlatMapGroupsInArrow" in found._jdf.queryExecution().executedPlan().toString()
