"""Models: segment laws, held-out ranking quality and next-page accuracy."""

from __future__ import annotations

import math

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from clickmart.plans import models
from clickmart.plans.tables import config, events


def test_segments_are_a_fixed_point(spark, sf001):
    ev = events(spark, sf001)
    cfg = config(spark, sf001)
    seg = models.visitor_segments(ev, cfg).collect()
    feats = {
        r["user_pseudo_id"]: r
        for r in models._standardised(models.device_features(ev, cfg), models.SEGMENT_FEATURES).collect()
    }
    devices = ev.where("user_pseudo_id IS NOT NULL").select("user_pseudo_id").distinct().count()
    assert len(seg) == devices
    assert {r["segment"] for r in seg} == set(range(5))
    members = {}
    for r in seg:
        members.setdefault(r["segment"], []).append([feats[r["user_pseudo_id"]][c] for c in models.SEGMENT_FEATURES])
    cents = {s: [sum(col) / len(col) for col in zip(*pts)] for s, pts in members.items()}
    for r in seg:
        x = [feats[r["user_pseudo_id"]][c] for c in models.SEGMENT_FEATURES]
        d = {s: math.dist(x, c) for s, c in cents.items()}
        assert abs(d[r["segment"]] - r["distance"]) < 1e-6
        assert d[r["segment"]] <= min(d.values()) + 1e-9


def test_propensity_ranks_held_out_sessions(spark):
    import os

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    ev = events(spark, root)
    cfg = config(spark, root)
    scores = models.conversion_propensity(ev, cfg)
    labels = models.session_propensity_features(ev, cfg).select("session_key", "label")
    joined = scores.join(labels, "session_key")
    assert joined.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(joined)
    assert auc >= 0.75


def test_next_page_beats_most_common_title(spark, sf001):
    pred = models.next_page_prediction(events(spark, sf001)).where(F.col("next_page_title").isNotNull())
    total = pred.count()
    assert total > 0
    hits = pred.where(F.col("predicted_next_title") == F.col("next_page_title")).count()
    common = (
        pred.groupBy("next_page_title").count().orderBy(F.col("count").desc()).first()["count"]
    )
    assert hits > common


def test_two_pages_predict_better_than_one(spark):
    import os

    ev = events(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    right = F.count_if(F.col("predicted_next_title") == F.col("next_page_title"))
    two, one = (models.next_page_prediction(ev, least=n).agg(right).first()[0] for n in (20, 10**12))
    assert two > one


def test_spread_left_join_keeps_rows_without_a_match(spark):
    from clickmart.operators.joins import join_spread

    rows = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4)], "k string, n int")
    times = spark.createDataFrame([("a", 9)], "k string, t int")
    found = join_spread(rows, times, "k", "left").select("k", "n", "t").collect()
    assert sorted(map(tuple, found), key=lambda r: r[1]) == [("a", 1, 9), ("a", 2, 9), ("b", 3, None), (None, 4, None)]


def test_features_stop_before_the_first_sign_up(spark):
    import os

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    ev, cfg = events(spark, root), config(spark, root)
    found = {r.session_key: r for r in models.session_propensity_features(ev, cfg).collect()}
    rows = models.with_device(ev).select(
        models.session_key().alias("k"),
        "event_timestamp",
        models.rule_condition(cfg.rule("purchase"), F.col("event_name"), models.event_param_string("page_title")).alias("s"),
    )
    times = {}
    for r in rows.where("k IS NOT NULL").collect():
        times.setdefault(r.k, []).append((r.event_timestamp, r.s))
    assert any(r.label for r in found.values()) and not all(r.label for r in found.values())
    for key, seen in times.items():
        end = min((t for t, s in seen if s), default=math.inf)
        assert math.isclose(found[key].events, math.log1p(sum(t < end for t, _ in seen)))
