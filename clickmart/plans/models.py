"""Behaviour models: visitor segments, sign-up propensity, next-page prediction.

Features are aggregates computed by Spark; models are fitted with
``pyspark.ml`` or, for k-means refinement and the transition model, with
plain DataFrame aggregates.  Only model parameters (a few numbers per
feature or centroid) ever reach the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.config import MartConfig
from clickmart.functions.attributes import event_param_int, event_param_string
from clickmart.functions.keys import session_id, session_key
from clickmart.functions.rules import is_page_view, login_flag, rule_condition
from clickmart.functions.text import funnel_step, unicode_trim
from clickmart.functions.time import MICROS
from clickmart.operators.aggregates import with_device
from clickmart.operators.joins import join_spread
from clickmart.operators.sequence import DEFAULT_CHUNK_ROWS, DEFAULT_HOT_KEY_ROWS, sequence_within
from clickmart.plans.tables import config, events

# ---------------------------------------------------------------- visitor segments

SEGMENT_FEATURES = ("rows", "page_views", "sessions", "session_seconds", "kpi_rows")


def device_features(ev: DataFrame, cfg: MartConfig) -> DataFrame:
    """Per device: rows, page views, distinct sessions, summed session spans, KPI rows."""
    name, title = F.col("event_name"), event_param_string("page_title")
    any_kpi = F.lit(False)
    for r in cfg.counted_rules:
        any_kpi = any_kpi | rule_condition(r, name, title)
    ts = F.col("event_timestamp")
    per_session = (
        with_device(ev)
        .groupBy("user_pseudo_id", session_id().alias("sid"))
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.count_if(is_page_view()).alias("_pv"),
            (F.max(ts) - F.min(ts)).alias("_span"),
            F.count_if(any_kpi).alias("_kpi"),
        )
    )
    return per_session.groupBy("user_pseudo_id").agg(
        F.sum("_rows").alias("rows"),
        F.sum("_pv").alias("page_views"),
        F.count("sid").alias("sessions"),
        (F.coalesce(F.sum(F.when(F.col("sid").isNotNull(), F.col("_span"))), F.lit(0)).cast("double") / MICROS).alias(
            "session_seconds"
        ),
        F.sum("_kpi").alias("kpi_rows"),
    )


def _standardised(features: DataFrame, names: tuple[str, ...]) -> DataFrame:
    logged = features.select("user_pseudo_id", *[F.log1p(F.col(c).cast("double")).alias(c) for c in names])
    # Two numbers per feature reach the driver: the mean and population deviation.
    stats = logged.agg(
        *[F.avg(c).alias(f"m_{c}") for c in names],
        *[F.stddev_pop(c).alias(f"s_{c}") for c in names],
    ).first()
    cols = []
    for c in names:
        sd = stats[f"s_{c}"] or 0.0
        scaled = (F.col(c) - F.lit(stats[f"m_{c}"])) / F.lit(sd) if sd > 0 else F.lit(0.0)
        cols.append(scaled.alias(c))
    return logged.select("user_pseudo_id", *cols)


def _nearest(names: tuple[str, ...], centroids: list[list[float]]) -> tuple[Column, Column]:
    dists = [
        F.sqrt(sum((F.col(c) - F.lit(float(v))) ** 2 for c, v in zip(names, centroid)))
        for centroid in centroids
    ]
    best = F.least(*dists) if len(dists) > 1 else dists[0]
    segment = F.coalesce(*[F.when(d == best, F.lit(i)) for i, d in enumerate(dists)])
    return segment, best


def visitor_segments(ev: DataFrame, cfg: MartConfig, k: int = 5, seed: int = 7) -> DataFrame:
    """Five behaviour segments of devices by k-means on standardised log features.

    MLlib's k-means|| seeds the centroids; Lloyd steps (assign to the nearest
    centroid, recompute means) then run until no device changes segment, so
    each device's own centroid is its nearest.  Segments are numbered by
    their centroid's first feature.
    """
    names = SEGMENT_FEATURES
    points = _standardised(device_features(ev, cfg), names).checkpoint()
    vec = VectorAssembler(inputCols=list(names), outputCol="_v").transform(points)
    model = KMeans(k=k, seed=seed, featuresCol="_v", maxIter=100, tol=0.0).fit(vec)
    centroids = [list(map(float, c)) for c in model.clusterCenters()]
    assigned = None
    while True:
        segment, _ = _nearest(names, centroids)
        current = points.withColumn("segment", segment).checkpoint()
        if assigned is not None:
            moved = current.alias("a").join(assigned.alias("b"), "user_pseudo_id").where(
                F.col("a.segment") != F.col("b.segment")
            ).limit(1).count()
            if moved == 0:
                break
        assigned = current
        means = current.groupBy("segment").agg(*[F.avg(c).alias(c) for c in names]).collect()
        by_segment = {r["segment"]: [r[c] for c in names] for r in means}
        centroids = [by_segment.get(i, centroids[i]) for i in range(len(centroids))]
    order = sorted(range(len(centroids)), key=lambda i: centroids[i])
    renumber = F.coalesce(*[F.when(F.col("segment") == old, F.lit(new)) for new, old in enumerate(order)])

    def own_centroid(j: int) -> Column:
        # Feature j of the centroid of the row's own segment.
        return F.coalesce(*[F.when(F.col("segment") == i, F.lit(float(c[j]))) for i, c in enumerate(centroids)])

    distance = F.sqrt(sum((F.col(c) - own_centroid(j)) ** 2 for j, c in enumerate(names)))
    return assigned.select("user_pseudo_id", renumber.cast("int").alias("segment"), distance.alias("distance"))


# ---------------------------------------------------------------- sign-up propensity

PROPENSITY_FEATURES = (
    "events",
    "page_views",
    "detail_views",
    "calculator_events",
    "detail_clicks",
    "counsel_events",
    "application_events",
    "max_step",
    "distinct_titles",
    "seconds",
    "engaged",
    "first_visit",
    "logged_in",
)


def holdout_start(starts: DataFrame, days: int) -> dt.datetime:
    """Midnight UTC opening the last ``days`` days of session starts."""
    last = starts.agg(F.max("start")).first()[0]
    last_day = dt.datetime.fromtimestamp(last / MICROS, tz=dt.timezone.utc).date()
    first_holdout = last_day - dt.timedelta(days=days - 1)
    return dt.datetime.combine(first_holdout, dt.time(), tzinfo=dt.timezone.utc)


def session_propensity_features(ev: DataFrame, cfg: MartConfig) -> DataFrame:
    """Per session: start, label (reached a sign-up page) and features from before it."""
    title = event_param_string("page_title")
    name = F.col("event_name")
    rows = with_device(ev).select(
        session_key().alias("session_key"),
        "event_timestamp",
        "event_name",
        title.alias("page_title"),
        rule_condition(cfg.rule("purchase"), name, title).alias("_signup"),
        rule_condition(cfg.rule("detail_view"), name, title).alias("_detail"),
        rule_condition(cfg.rule("calculator"), name, title).alias("_calc"),
        rule_condition(cfg.rule("detail_click"), name, title).alias("_click"),
        rule_condition(cfg.rule("counsel"), name, title).alias("_counsel"),
        F.coalesce(title.like(cfg.funnel_page), F.lit(False)).alias("_app"),
        funnel_step(title).try_cast("int").alias("_step"),
        (event_param_string("session_engaged") == F.lit("1")).alias("_engaged"),
        (event_param_int("ga_session_number") == 1).alias("_first"),
        (login_flag() == F.lit("Y")).alias("_login"),
    )
    ts = F.col("event_timestamp")
    outcome = rows.groupBy("session_key").agg(
        F.min(ts).alias("start"), F.min(F.when(F.col("_signup"), ts)).alias("_signup_at")
    )
    # Only sessions with a sign-up have rows to leave out, so only their times travel to the rows.
    signups = outcome.where(F.col("_signup_at").isNotNull()).select("session_key", "_signup_at")
    before = join_spread(rows, signups, "session_key", "left").where(
        F.col("_signup_at").isNull() | (ts < F.col("_signup_at"))
    )
    feats = before.groupBy("session_key").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_page_view()).alias("page_views"),
        F.count_if("_detail").alias("detail_views"),
        F.count_if("_calc").alias("calculator_events"),
        F.count_if("_click").alias("detail_clicks"),
        F.count_if("_counsel").alias("counsel_events"),
        F.count_if("_app").alias("application_events"),
        F.coalesce(F.max(F.when(F.col("_app"), F.col("_step"))), F.lit(0)).alias("max_step"),
        F.count_distinct("page_title").alias("distinct_titles"),
        ((F.max(ts) - F.min(ts)).cast("double") / MICROS).alias("seconds"),
        F.max(F.coalesce(F.col("_engaged"), F.lit(False)).cast("int")).alias("engaged"),
        F.max(F.coalesce(F.col("_first"), F.lit(False)).cast("int")).alias("first_visit"),
        F.max(F.col("_login").cast("int")).alias("logged_in"),
    )
    return outcome.join(feats, "session_key", "left").select(
        "session_key",
        "start",
        F.col("_signup_at").isNotNull().cast("double").alias("label"),
        *[F.log1p(F.coalesce(F.col(c), F.lit(0)).cast("double")).alias(c) for c in PROPENSITY_FEATURES],
    )


def conversion_propensity(ev: DataFrame, cfg: MartConfig, holdout_days: int = 7) -> DataFrame:
    """Sign-up probability of each session in the last ``holdout_days`` days.

    A logistic regression is trained on earlier sessions; features use only a
    session's rows strictly before its first sign-up page view.
    """
    data = session_propensity_features(ev, cfg).checkpoint()
    split = holdout_start(data, holdout_days)
    split_micros = int(split.timestamp()) * 1_000_000
    train = data.where(F.col("start") < F.lit(split_micros))
    test = data.where(F.col("start") >= F.lit(split_micros))
    assembler = VectorAssembler(inputCols=list(PROPENSITY_FEATURES), outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True).fit(
        assembler.transform(train)
    )
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001)
    model = lr.fit(scaler.transform(assembler.transform(train)))
    scored = model.transform(scaler.transform(assembler.transform(test)))
    return scored.select("session_key", vector_to_array("probability")[1].alias("score"))


# ---------------------------------------------------------------- next page


def _title_steps(
    ev: DataFrame, hot_key_rows: int | None = DEFAULT_HOT_KEY_ROWS, chunk_rows: int = DEFAULT_CHUNK_ROWS
) -> DataFrame:
    rows = with_device(ev).where(is_page_view()).select(
        session_key().alias("session_key"),
        "event_timestamp",
        unicode_trim(event_param_string("page_title")).alias("page_title"),
    )
    return sequence_within(
        rows,
        "session_key",
        ["event_timestamp", "page_title"],
        carry=["page_title"],
        hot_key_rows=hot_key_rows,
        prev=True,
        chunk_rows=chunk_rows,
    )


def next_page_moves(steps: DataFrame) -> DataFrame:
    """How often title ``to`` followed ``page_title`` with ``prev_page_title`` before it."""
    return (
        steps.where(F.col("seq_has_next") & F.col("page_title").isNotNull() & F.col("next_page_title").isNotNull())
        .groupBy("prev_page_title", "page_title", F.col("next_page_title").alias("to"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def next_page_model(moves: DataFrame, context: list[str], least: int = 1) -> DataFrame:
    """Most frequent next title (``to``) per ``context`` seen ``least`` times, and its ``share`` of the moves."""
    best = F.max(F.struct("n", "to"))
    return (
        moves.groupBy(*context, "to")
        .agg(F.sum("n").alias("n"))
        .groupBy(*context)
        .agg(best.alias("best"), F.sum("n").alias("total"))
        .where(F.col("total") >= least)
        .select(*context, F.col("best.to").alias("to"), (F.col("best.n") / F.col("total")).alias("share"))
    )


def next_page_prediction(ev: DataFrame, holdout_days: int = 7, least: int = 20) -> DataFrame:
    """Predicted next title for every page view of the last ``holdout_days`` days' sessions.

    Earlier sessions tell what followed the last two pages.  Pairs seen fewer
    than ``least`` times there back off to the last page alone, and titles never
    seen to the destination of most moves.  The actual next title is shown
    alongside for evaluation.
    """
    steps = _title_steps(ev).checkpoint()
    starts = steps.groupBy("session_key").agg(F.min("event_timestamp").alias("start"))
    split = holdout_start(starts, holdout_days)
    split_micros = int(split.timestamp()) * 1_000_000
    dated = steps.join(starts, "session_key")
    moves = next_page_moves(dated.where(F.col("start") < F.lit(split_micros))).checkpoint()
    pairs = next_page_model(moves, ["prev_page_title", "page_title"], least).withColumnsRenamed({"to": "_to2", "share": "_share2"})
    pages = next_page_model(moves, ["page_title"]).withColumnsRenamed({"to": "_to1", "share": "_share1"})
    fallback = next_page_model(moves, []).first()
    default = fallback["to"] if fallback else None
    held = dated.where(F.col("start") >= F.lit(split_micros))
    return held.join(pairs, ["prev_page_title", "page_title"], "left").join(pages, "page_title", "left").select(
        "session_key",
        "event_timestamp",
        "page_title",
        F.when(F.col("seq_has_next"), F.col("next_page_title")).alias("next_page_title"),
        F.coalesce(F.col("_to2"), F.col("_to1"), F.lit(default)).alias("predicted_next_title"),
        F.coalesce(F.col("_share2"), F.col("_share1"), F.lit(0.0)).alias("confidence"),
    )


# ---------------------------------------------------------------- jobs over a folder of tables


def visitor_segments_job(spark: SparkSession, root: str) -> DataFrame:
    """Five behaviour segments of devices."""
    return visitor_segments(events(spark, root), config(spark, root))


def conversion_propensity_job(spark: SparkSession, root: str) -> DataFrame:
    """Sign-up propensity of the last week's sessions."""
    return conversion_propensity(events(spark, root), config(spark, root))


def next_page_prediction_job(spark: SparkSession, root: str) -> DataFrame:
    """Next-title predictions for the last week's page views."""
    return next_page_prediction(events(spark, root))
