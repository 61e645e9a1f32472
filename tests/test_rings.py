"""Rings of reviewers against a plain search, on rows made up for the test."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations

import pytest

from reviewscope.operators.rings import linked_reviewers, reviewer_rings


def plain_rings(rows):
    seen = {}
    for user, business, day in rows:
        seen.setdefault(user, {}).setdefault(business, []).append(day)
    near = lambda a, b, shop: any(abs(x - y) <= 30 for x in seen[a][shop] for y in seen[b][shop])
    linked = {(a, b) for a, b in combinations(sorted(seen), 2) if sum(near(a, b, shop) for shop in seen[a].keys() & seen[b].keys()) >= 2}
    while True:
        degree = Counter(end for pair in linked for end in pair)
        left = {(a, b) for a, b in linked if degree[a] > 1 and degree[b] > 1}
        if left == linked:
            break
        linked = left
    ring = {user: user for user in degree}
    for _ in ring:
        for a, b in linked:
            ring[a] = ring[b] = min(ring[a], ring[b])
    sizes = Counter(ring.values())
    return {user: (name, sizes[name], degree[user]) for user, name in ring.items()}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_rings_equal_a_plain_search(spark, seed):
    rng = random.Random(seed)
    rows = [(f"u{rng.randrange(90)}", "everybody's", rng.randrange(330)) for _ in range(300)]  # one business with most of the rows
    rows += [(f"u{rng.randrange(90)}", f"b{rng.randrange(25)}", rng.randrange(330)) for _ in range(270)]
    for ring in range(3):  # planted rings
        shops = rng.sample(range(25), 3)
        rows += [(f"ring{ring}-{member}", f"b{shop}", 100 * ring + rng.randrange(25)) for member in range(4) for shop in shops]
    rows += [(f"chain{n}", f"c{n + step}", 5) for n in range(6) for step in (0, 1, 2)]  # hangs together by its ends only
    date = lambda day: f"2021-{day // 28 + 1:02}-{day % 28 + 1:02} 00:00:00"
    days = {}
    for month in range(12):
        for day in range(28):
            days[28 * month + day] = sum([31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31][:month]) + day
    reviews = spark.createDataFrame([(u, b, date(d)) for u, b, d in rows] + [(None, "b1", date(1)), ("u1", None, date(1)), ("u1", "b1", "soon")], "user_id string, business_id string, date string")
    found = {r.user_id: (r.ring_id, r.n_member, r.n_link) for r in reviewer_rings(reviews).collect()}
    want = plain_rings([(u, b, days[d]) for u, b, d in rows])
    assert found == want and {f"ring{n}-{m}" for n in range(3) for m in range(4)} <= found.keys()


@pytest.mark.parametrize("crowd, regular", [(3, 100), (3, 4)])
def test_links_at_crowded_businesses(spark, crowd, regular):
    """Links don't depend on which businesses count as crowded and which reviewers as regulars."""
    rng = random.Random(crowd + regular)
    rows = {(f"u{rng.randrange(40)}", f"b{min(rng.randrange(12), rng.randrange(12))}", rng.randrange(300)) for _ in range(200)}
    rows |= {("always", f"b{n % 4}", n) for n in range(0, 300, 3)}
    seen = {}
    for user, business, day in rows:
        seen.setdefault(user, {}).setdefault(business, []).append(day)
    near = lambda a, b, shop: any(abs(x - y) <= 30 for x in seen[a][shop] for y in seen[b][shop])
    want = {(a, b) for a, b in combinations(sorted(seen), 2) if sum(near(a, b, shop) for shop in seen[a].keys() & seen[b].keys()) >= 2}
    reviews = spark.createDataFrame([(u, b, str(datetime(2021, 1, 1) + timedelta(d))) for u, b, d in rows], "user_id string, business_id string, date string")
    found = [tuple(row) for row in linked_reviewers(reviews, 30, crowd, regular).select("u", "v").collect()]
    assert len(found) == len(want) and set(found) == want
