"""Nine hand-worked events through every mart, and parsing edge cases.

The events are made up for the test: two devices, one of which logs in
part-way through a session, and a second device whose last two events carry
no session id.  Expected values were worked out by hand from the mart rules.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickmart.config import KpiRule, MartConfig
from clickmart.functions import text
from clickmart.plans import marts
from clickmart.schema import EVENT_SCHEMA

T0 = 1_704_067_200  # 2024-01-01 00:00:00 UTC, also session A's id
SESSION_A = (T0, 1)
SESSION_B = (1_704_150_000, 2)
AS_OF = dt.date(2024, 2, 1)

RULES = (
    KpiRule("calculator", event_name_like="calc/%", metric_suffix="calc_cnt"),
    KpiRule("purchase", page_title_like="%가입완료", page_view_only=True, metric_suffix="purchase_cnt"),
    KpiRule("detail_click", "detail/button%", "%상세%", metric_suffix="detail_btn_click_cnt"),
    KpiRule("detail_view", page_title_like="%상세%", page_view_only=True, metric_suffix="detail_view_cnt"),
    KpiRule("counsel", event_name_like="counsel/%", metric_suffix="counsel_cnt"),
)
CFG = MartConfig(kpi_rules=RULES, as_of=AS_OF)


def _event(device, user, session, seconds, name, title, url, engaged):
    params = []
    if session:
        params += [("ga_session_id", (None, session[0])), ("ga_session_number", (None, session[1]))]
    if title is not None:
        params.append(("page_title", (title, None)))
    if url is not None:
        params.append(("page_location", (url, None)))
    if engaged is not None:
        params.append(("session_engaged", (engaged, None)))
    micros = int(round((T0 + seconds) * 1_000_000))
    return (
        "20240101",
        micros,
        name,
        [(k, v) for k, v in params],
        device,
        user,
        "WEB",
        True,
        ("Windows",),
        ("src", "med", "camp"),
        (("s", "m", "c", "ct", "t"),),
        [],
    )


ROWS = [
    _event("c1", None, SESSION_A, 0, "session_start", "홈", "https://ex.test/?a=1", "0"),
    _event("c1", None, SESSION_A, 1, "page_view", "홈", "https://ex.test/?a=1", "0"),
    _event("c1", None, SESSION_A, 11.5, "page_view", "홈 > 암보험 > 상세", "https://ex.test/p/7#top", "1"),
    _event("c1", None, SESSION_A, 20, "detail/button/apply", "홈 > 암보험 > 상세", "https://ex.test/p/7", "1"),
    _event("c1", "m1", SESSION_A, 30, "page_view", "홈>암보험>청약진행>1.3 정보입력", "/p/7/apply", "1"),
    _event("c1", "m1", SESSION_A, 60, "page_view", "홈>암보험>가입완료", "https://ex.test/p/7/apply/done/", "1"),
    _event("c2", None, SESSION_B, 82800, "page_view", "홈 > 연금보험 > 청약진행 > 2.1결제", "https://ex.test", None),
    _event("c2", None, None, 82900, "calc/premium", None, None, None),
    _event("c2", None, None, 83000, "counsel/request", None, None, None),
]


@pytest.fixture(scope="module")
def ev(spark):
    return spark.createDataFrame(ROWS, EVENT_SCHEMA)


def micros(seconds):
    return int(round((T0 + seconds) * 1_000_000))


def test_event_mart(ev):
    rows = {r["event_timestamp"]: r for r in marts.event_mart(ev, CFG).collect()}
    assert len(rows) == 8
    orders = [rows[micros(s)]["event_order"] for s in (1, 11.5, 20, 30, 60, 82800, 82900, 83000)]
    assert orders == [1, 2, 3, 4, 5, 1, 1, 2]
    assert rows[micros(20)]["event_name_1depth"] == "detail"
    assert rows[micros(82900)]["session_key"] == "c2"
    assert rows[micros(82900)]["event_key"] == "calc/premiumc21704150100000000"
    assert all(r["current_date"] == AS_OF for r in rows.values())


def test_funnel_mart(ev):
    rows = {r["event_timestamp"]: r for r in marts.funnel_mart(ev, CFG).collect()}
    assert len(rows) == 2
    five, seven = rows[micros(30)], rows[micros(82800)]
    assert (five["insurance_name"], five["funnel_step"], five["funnel_step_detail"], five["funnel_step_name"]) == (
        "암보험",
        "1",
        "3",
        "정보입력",
    )
    assert (seven["insurance_name"], seven["funnel_step"], seven["funnel_step_detail"], seven["funnel_step_name"]) == (
        "연금보험",
        "0",
        "0",
        None,
    )


def test_page_mart(ev):
    rows = {r["event_timestamp"]: r for r in marts.page_mart(ev, CFG).collect()}
    expected = {
        1: (1, 10.5, "Y", "N", ["홈", None, None, None], [None, None, None, None]),
        11.5: (2, 18.5, "N", "N", ["홈", "홈>암보험", "홈>암보험>상세", None], ["/p", "/p/7", None, None]),
        30: (
            3,
            30.0,
            "N",
            "N",
            ["홈", "홈>암보험", "홈>암보험>청약진행", "홈>암보험>청약진행>1.3 정보입력"],
            ["/p", "/p/7", "/p/7/apply", None],
        ),
        60: (
            4,
            -1.0,
            "N",
            "Y",
            ["홈", "홈>암보험", "홈>암보험>가입완료", None],
            ["/p", "/p/7", "/p/7/apply", "/p/7/apply/done/"],
        ),
        82800: (
            1,
            0.0,
            "Y",
            "N",
            ["홈", "홈>연금보험", "홈>연금보험>청약진행", "홈>연금보험>청약진행>2.1결제"],
            [None, None, None, None],
        ),
    }
    assert len(rows) == len(expected)
    for seconds, (order, stay, landing, last, titles, urls) in expected.items():
        r = rows[micros(seconds)]
        assert r["page_order"] == order
        assert r["page_stay_seconds"] == pytest.approx(stay)
        assert (r["is_landing_page"], r["is_last_page"]) == (landing, last)
        assert [r[f"page_title_{k}depth"] for k in range(1, 5)] == titles
        assert [r[f"page_loc_{k}depth"] for k in range(1, 5)] == urls


def test_session_mart(ev):
    rows = {(r["session_key"], r["user_key"]): r for r in marts.session_mart(ev, CFG).collect()}
    a = f"c1{T0}"
    expected = {
        (a, "c1"): ("00:00:00", 4, 2, 60.0, ("https://ex.test/", "https://ex.test/p/7", "https://ex.test/p/7"), (0, 0, 1, 1, 0), ("Y", "Y", "N")),
        (a, "c1m1"): ("00:00:00", 2, 2, 60.0, ("/p/7/apply", "https://ex.test/p/7/apply/done/", "https://ex.test/p/7/apply/done/"), (0, 1, 0, 0, 0), ("Y", "Y", "Y")),
        ("c21704150000", "c2"): ("23:00:00", 1, 1, 0.0, ("https://ex.test", None, "https://ex.test"), (0, 0, 0, 0, 0), ("N", "N", "N")),
        ("c2", "c2"): (None, 2, 0, 100.0, (None, None, None), (1, 0, 0, 0, 1), ("N", "N", "N")),
    }
    assert set(rows) == set(expected)
    kpis = ["session_calc_cnt", "session_purchase_cnt", "session_detail_btn_click_cnt", "session_detail_view_cnt", "session_counsel_cnt"]
    for key, (start, events, views, seconds, pages, kpi, flags) in expected.items():
        r = rows[key]
        assert r["session_start_time"] == start
        assert (r["session_event_cnt"], r["session_pageview_cnt"]) == (events, views)
        assert r["session_session_time"] == pytest.approx(seconds)
        assert (r["landing_page_path"], r["second_page_path"], r["last_page_path"]) == pages
        assert tuple(r[k] for k in kpis) == kpi
        assert (r["is_first_visit_session"], r["is_engaged_session"], r["is_login_yn"]) == flags
    assert rows[(a, "c1")]["session_start_date"] == dt.date(2024, 1, 1)
    assert rows[("c2", "c2")]["session_start_date"] is None


def test_user_mart(ev):
    rows = {r["user_key"]: r for r in marts.user_mart(ev, CFG).collect()}
    expected = {
        "c1": (0, 4, 2, 1, 20.0, (0, 0, 1, 1, 0), "N"),
        "c1m1": (30, 2, 2, 1, 30.0, (0, 1, 0, 0, 0), "Y"),
        "c2": (82800, 1, 1, 1, 100.0, (0, 0, 0, 0, 0), "N"),
    }
    assert set(rows) == set(expected)
    kpis = ["user_calc_cnt", "user_purchase_cnt", "user_detail_btn_click_cnt", "user_detail_view_cnt", "user_counsel_cnt"]
    for key, (first, events, views, sessions, seconds, kpi, login) in expected.items():
        r = rows[key]
        first_touch = r["user_first_touch_timestamp"]
        assert first_touch.replace(tzinfo=None) == dt.datetime(2024, 1, 1) + dt.timedelta(seconds=first)
        assert (r["user_event_cnt"], r["user_pageview_cnt"], r["user_session_cnt"]) == (events, views, sessions)
        assert r["user_total_session_time"] == pytest.approx(seconds)
        assert tuple(r[k] for k in kpis) == kpi
        assert r["is_login_yn"] == login


STEP_CASES = [
    ("1.3테스트", "1", "3", "테스트"),
    ("3.10결제", "3", "10", "결제"),
    ("4.1", "4", "1", ""),
    ("5.완료", "5", "0", None),
    ("1.2.3x", "1", "2", ".3x"),
    (" 1.1약관동의", "0", "0", None),
    (None, "0", "0", None),
]


@pytest.mark.parametrize("segment,step,detail,name", STEP_CASES)
def test_funnel_step_edge_cases(spark, segment, step, detail, name):
    title = "홈>암보험>청약진행" + ("" if segment is None else ">" + segment)
    row = (
        spark.createDataFrame([(title,)], "t string")
        .select(
            text.funnel_step(F.col("t")).alias("s"),
            text.funnel_step_detail(F.col("t")).alias("d"),
            text.funnel_step_name(F.col("t")).alias("n"),
        )
        .first()
    )
    assert (row["s"], row["d"], row["n"]) == (step, detail, name)


URL_CASES = [
    ("https://h/a//b/c/d/?q", "https://h/a//b/c/d/", "/a//b/c/d/", ["/a", "/a/b", "/a/b/c", "/a//b/c/d/"]),
    ("https://h/a b", "https://h/a b", "/a b", ["/a b", None, None, None]),
    ("/a/b#x", "/a/b", "/a/b", ["/a", "/a/b", None, None]),
    ("https://h", "https://h", "/", [None, None, None, None]),
    ("app://home/x", "app://home/x", "/", [None, None, None, None]),
    ("?q=1", None, "/", [None, None, None, None]),
    ("HTTPS://h/a", "HTTPS://h/a", "/", [None, None, None, None]),
]


@pytest.mark.parametrize("url,path,clean,levels", URL_CASES)
def test_url_edge_cases(spark, url, path, clean, levels):
    u = F.col("u")
    stripped = text.strip_url_query(u)
    cleaned = text.clean_url_path(stripped)
    row = (
        spark.createDataFrame([(url,)], "u string")
        .select(stripped.alias("p"), cleaned.alias("c"), *[c.alias(f"l{i}") for i, c in enumerate(text.url_levels(cleaned))])
        .first()
    )
    assert (row["p"], row["c"]) == (path, clean)
    assert [row[f"l{i}"] for i in range(4)] == levels


def test_title_padding_and_empty_parts(spark):
    # Made-up titles padded with a tab, NO-BREAK SPACE and IDEOGRAPHIC SPACE.
    titles = ["a>>b", "\ta >　b >c\t>d>e"]
    rows = (
        spark.createDataFrame([(t,) for t in titles], "t string")
        .select("t", *[c.alias(f"l{i}") for i, c in enumerate(text.title_levels(F.col("t")))])
        .collect()
    )
    got = {r["t"]: [r[f"l{i}"] for i in range(4)] for r in rows}
    assert got["a>>b"] == ["a", "a>", "a>>b", None]
    assert got[titles[1]] == ["a", "a>b", "a>b>c", "a>b>c>d>e"]
