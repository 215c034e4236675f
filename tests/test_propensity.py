"""The order propensity model: features per searching user and held-out
quality."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from menulytics import jobs
from menulytics.plans import propensity
from tests.oracle import duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_features_cover_every_searching_user(spark, request, which):
    root = request.getfixturevalue(which)
    feats = propensity.user_features(jobs._events(spark, root), jobs._orders(spark, root))
    con = duck(root)
    want = dict(con.execute("""SELECT uid, count(*) FROM app_events WHERE event_type = 'menu_search'
                               AND uid IS NOT NULL AND uid <> 'na' GROUP BY uid""").fetchall())
    buyers = {r[0] for r in con.execute("SELECT DISTINCT uid FROM app_orders WHERE uid IS NOT NULL").fetchall()}
    con.close()
    got = {r.uid: (r.searches, r.ordered) for r in feats.collect()}
    assert got == {u: (float(n), int(u in buyers)) for u, n in want.items()}


def test_model_beats_chance_on_held_out_users(spark, sf001):
    feats = propensity.user_features(jobs._events(spark, sf001), jobs._orders(spark, sf001))
    model = propensity.fit(feats)
    auc = propensity.held_out_auc(model, feats)
    assert auc > 0.6, auc


def test_scores_are_probabilities(spark, odd):
    out = jobs.order_propensity_model(spark, odd)
    stats = out.agg(F.min("propensity"), F.max("propensity"), F.count("*")).first()
    assert 0.0 <= stats[0] <= stats[1] <= 1.0 and stats[2] > 0
