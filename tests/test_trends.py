"""Order levels, first orders, paths to orders and stored user sketches against plain versions."""

from __future__ import annotations

import datetime as dt
import hmac
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from menulytics import jobs, schemas
from menulytics.operators.pseudonyms import pseudonym
from menulytics.plans import active_ranges, trends
from menulytics.plans.paths import order_path_chances
from tests.oracle import assert_same

MONDAY = dt.datetime(2024, 1, 1)


def _events(spark, rows):
    """Events of (uid, event type, time)."""
    return spark.createDataFrame([("{}", MONDAY, None, None, None, None, t, kind, uid) for uid, kind, t in rows], schemas.APP_EVENTS)


def _orders(spark, rows):
    """Orders of (uid, time)."""
    full = [("{}", MONDAY, None, None, None, None, "Thai", t, "order_food", None, uid) for uid, t in rows]
    return spark.createDataFrame(full, schemas.APP_ORDERS)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_signup_curve_equals_sql(spark, request, which):
    root = request.getfixturevalue(which)
    columns = ["days", "at_risk", "ordered", "ordered_share"]
    assert_same(jobs.signup_order_curve(spark, root), root, trends.SIGNUP_ORDER_CURVE_SQL, columns)


def test_cuts_equal_trying_all():
    rng = random.Random(3)
    for _ in range(150):
        size = rng.randrange(1, 11)
        orders = np.array([rng.choice([0, 0, 1, 5, 20]) for _ in range(size)])
        expected = np.array([rng.uniform(0.5, 9) for _ in range(size)])
        penalty = rng.choice([0.5, 3.0])

        def worth(starts: list[int]) -> float:
            total = -penalty * len(starts)
            for a, b in zip(starts, [*starts[1:], size]):
                n = orders[a:b].sum()
                total += n * math.log(n / expected[a:b].sum()) if n else 0
            return total

        cuts = [[0, *(i for i in range(1, size) if bits >> (i - 1) & 1)] for bits in range(1 << (size - 1))]
        best = max(map(worth, cuts))
        fewest = min(len(c) for c in cuts if worth(c) > best - 1e-9)
        found = trends.best_periods(orders, expected, penalty)
        assert abs(worth(found) - best) < 1e-9 and len(found) == fewest


def test_outages_and_jumps_are_found(spark):
    def series(shape) -> list:
        hours = [h for h in range(8 * 168) for _ in range(shape(h))]
        return [("A00001", MONDAY + dt.timedelta(hours=h, minutes=5)) for h in hours]

    def rhythm(h: int) -> int:
        return 6 if 17 <= h % 24 <= 20 else 1

    steady = trends.order_level_shifts(_orders(spark, series(rhythm))).collect()
    assert len(steady) == 1 and steady[0]["orders"] == round(steady[0]["expected_orders"]) == 8 * 7 * 44
    shifted = _orders(spark, series(lambda h: 0 if 500 <= h < 548 else rhythm(h) * (1 if h < 900 else 3)))
    starts = [r["period_start"] for r in trends.order_level_shifts(shifted).orderBy("period_start").collect()]
    assert starts == [MONDAY + dt.timedelta(hours=h) for h in (0, 500, 548, 900)]
    assert trends.order_level_shifts(_orders(spark, [("A00001", None)])).count() == 0


def _plain_paths(rows: list[tuple]) -> dict:
    """sessions, chance and chance without each type, by following every path."""
    users: dict[str, list] = {}
    for uid, kind, t in rows:
        users.setdefault(uid, []).append((t, kind is not None, kind or ""))
    paths = []
    for steps in users.values():
        before = None
        for t, known, kind in sorted(steps):
            if before is None or t - before > dt.timedelta(minutes=30):
                paths.append(["start"])
            if paths[-1][-1] != "order_food":
                paths[-1].append(kind if known else None)
            before = t
    moves = Counter(m for p in paths for m in zip(p, p[1:] if p[-1] == "order_food" else [*p[1:], "left"]))
    states = sorted({a for a, _ in moves}, key=str)

    def chance(without=...) -> float:
        reached = dict.fromkeys(states, 0.0) | {"order_food": 1.0, "left": 0.0}
        leaving = {s: sum(n for (a, _), n in moves.items() if a == s) for s in states}
        for _ in range(2000):
            reached |= {
                s: sum(n * (0 if b == without else reached[b]) for (a, b), n in moves.items() if a == s) / leaving[s] for s in states
            }
        return reached["start"]

    share = sum(p[-1] == "order_food" for p in paths) / len(paths)
    return {s: (sum(s in p for p in paths), share, chance(s)) for s in states if s != "start"}


def test_path_chances_equal_following_every_path(spark):
    rng = random.Random(8)
    kinds = ["login", "menu_search", "menu_search", "post_rating", None]
    rows = []
    for i in range(60):
        t = MONDAY + dt.timedelta(minutes=rng.randrange(5000))
        for _ in range(rng.randrange(1, 12)):
            kind = "order_food" if rng.random() < 0.15 else rng.choice(kinds)
            rows.append((f"A{i % 25:05d}", kind, t))
            t += dt.timedelta(minutes=rng.choice([0, 1, 10, 30, 31, 70, 300]))
    expected = _plain_paths(rows)
    ordered = [(u, t) for u, k, t in rows if k == "order_food"]
    others = [r for r in rows if r[1] != "order_food"] + [("na", "login", MONDAY), ("A00001", "login", None)]
    found = order_path_chances(_events(spark, others), _orders(spark, ordered)).collect()
    assert {r["event_type"]: r["sessions"] for r in found} == {k: v[0] for k, v in expected.items()}
    for r in found:
        assert (r["chance"], r["chance_without"]) == pytest.approx(expected[r["event_type"]][1:], abs=1e-9)
    assert order_path_chances(_events(spark, []), _orders(spark, [])).count() == 0


def test_stored_summaries_tell_any_range(spark, sf001, scratch_dir):
    path = os.path.join(scratch_dir, "daily")
    events, orders = jobs._events(spark, sf001), jobs._orders(spark, sf001)
    late = F.col("kafka_timestamp").between("2024-02-10", "2024-02-14")
    active_ranges.add_rows(spark, path, events.where(~late), orders.where(~late))

    def files() -> set[str]:
        return {os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}

    before = files()
    for _ in range(2):  # the same rows again change nothing
        active_ranges.add_rows(spark, path, events.where(late), orders.where(late))
    assert len(before) > len(files() & before) > 90  # only the late rows' dates were written again

    rows = events.select("uid", "event_timestamp").union(orders.select("uid", "event_timestamp"))
    rows = rows.where("uid <> 'na' and event_timestamp is not null").select("uid", F.to_date("event_timestamp").alias("d")).distinct()
    days: dict[dt.date, set[str]] = {}
    for uid, day in rows.collect():
        days.setdefault(day, set()).add(uid)

    def exact(first: dt.date, last: dt.date) -> int:
        return len(set().union(*(u for d, u in days.items() if first <= d <= last)))

    summaries = active_ranges.read_summaries(spark, path)
    march = dt.date(2024, 3, 1), dt.date(2024, 3, 31)
    assert active_ranges.distinct_users(summaries, *march) == pytest.approx(exact(*march), rel=0.05)
    found = {r["event_date"]: r for r in active_ranges.trailing_users(summaries).collect()}
    assert found.keys() == days.keys()
    for day, r in found.items():
        for n in (7, 28):
            assert r[f"users_{n}d"] == pytest.approx(exact(day - dt.timedelta(days=n - 1), day), rel=0.05)


def test_pseudonyms_are_keyed_digests(spark, odd):
    uids = ["A00001", " a00001 ", "na", " NA", None, "", "A00002"]
    df = spark.createDataFrame([(u,) for u in uids], "uid string")
    for secret in ("made up", "x" * 100):
        one, same, *rest, other = [r[0] for r in df.select(pseudonym(F.col("uid"), secret)).collect()]
        assert one == same == hmac.digest(secret.encode(), b"a00001", "sha256").hex() != other
        assert rest == ["na", "na", None, hmac.digest(secret.encode(), b"", "sha256").hex()]
    shared = jobs.share_pseudonymous_tables(spark, odd, secret="made up")
    assert shared.count() == jobs._events(spark, odd).count() + jobs._orders(spark, odd).count()
    assert shared.where("event_type in ('new_user', 'post_review') and description is not null").count() == 0
    again = jobs.share_pseudonymous_tables(spark, odd, secret="made up")
    assert shared.exceptAll(again).count() == 0
