"""Similar players against a plain computation over every pair.  All events are made up."""

from __future__ import annotations

import math
import random

import pytest

import rows
from touchline.plans.scouting import similar_players


def profile(events):
    out = [0.0] * 48
    for start, kind in ((0, "Shot"), (24, "Pass")):
        mine = [loc for k, loc in events if k == kind]
        for x, y in mine:
            out[start + min(int(x // 20), 5) * 4 + min(int(y // 20), 3)] += 1 / len(mine)
    return out


@pytest.mark.parametrize("block", [3, 100])
def test_similar_players_equal_all_pairs(spark, block):
    rng = random.Random(3)
    acts = {p: [(rng.choice(["Shot", "Pass"]), (rng.uniform(0, 120), rng.uniform(0, 80))) for _ in range(12)]
            for p in range(1, 15)}
    acts[15] = [("Shot", (120.0, 80.0))]
    table = [rows.event(1, f"{p}-{i}", 5, 1, p, kind, loc=loc) for p, es in acts.items() for i, (kind, loc) in enumerate(es)]
    table += table[:5] + [rows.event(1, "nowhere", 5, 1, 16, "Pass", loc=None), rows.event(1, "none", 5, 1, None, "Pass")]
    got = {}
    for r in similar_players(rows.events(spark, table), k=4, block=block).collect():
        got.setdefault(r.player_id, {})[r.rank] = (r.similar_player_id, r.similarity)
    vectors = {p: profile(es) for p, es in acts.items()}
    cosine = lambda a, b: sum(x * y for x, y in zip(a, b)) / math.hypot(*a) / math.hypot(*b)
    for p, v in vectors.items():
        want = sorted((cosine(v, w) for o, w in vectors.items() if o != p), reverse=True)[:4]
        want = [w for w in want if w > 0]
        mine = got.get(p, {})
        assert sorted(mine) == list(range(1, len(want) + 1))
        for rank, (other, similarity) in mine.items():
            assert similarity == pytest.approx(want[rank - 1]) == pytest.approx(cosine(v, vectors[other]))
    assert 16 not in got


@pytest.mark.parametrize("block", [7, 100])
def test_equally_similar_players_are_taken_by_id(spark, block):
    # All of them passed from one zone only.
    table = [rows.event(1, f"{p}", 5, 1, p, "Pass", loc=(10.0, 10.0)) for p in range(1, 41)]
    got = similar_players(rows.events(spark, table), k=3, block=block).collect()
    assert sorted((r.player_id, r.rank, r.similar_player_id) for r in got) == [
        (p, i + 1, o) for p in range(1, 41) for i, o in enumerate([o for o in range(1, 5) if o != p][:3])]
