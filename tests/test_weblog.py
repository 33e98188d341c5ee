"""Beacon log parsing and traffic measures on small hand-made lines."""

import datetime

from pyspark.sql import functions as F

from millrace.operators import combined, weblog

# An invented beacon line in the log's layout (two double spaces matter).
GOOD = ('"192.0.2.1" [21/May/2025:07:08:09 +0800]  "GET /b.gif?browserType=opera&clientType=Linux'
        '&referrer=http://a.example.com/x&t=1 HTTP/1.0"  200 "http://example.com/p"')
PATH = "logs/14/09/23/00/beacon-a.log"


def _lines(spark, lines, path=PATH):
    return spark.createDataFrame([(path, ln) for ln in lines], "file_path string, line string")


def _hit(spark, line, path=PATH):
    return weblog.parse_beacon_log(_lines(spark, [line], path)).first()


def test_good_line(spark):
    h = _hit(spark, GOOD)
    assert h.valid and h.remote_addr == '"192.0.2.1"' and h.page == '"http://example.com/p"'
    assert (h.browser, h.client_type, h.referrer) == ("opera", "Linux", "http://a.example.com/x")
    assert h.ts == datetime.datetime(2025, 5, 21, 7, 8, 9)
    assert (h.day, h.hour, h.status) == ("14-09-23", "00", 200)


def test_validity_rules(spark):
    assert _hit(spark, GOOD + " ").valid
    assert _hit(spark, GOOD.replace(" 200 ", " 399 ")).valid
    assert not _hit(spark, GOOD.replace(" 200 ", " 400 ")).valid
    assert not _hit(spark, GOOD.replace(" 200 ", " abc ")).valid
    assert not _hit(spark, GOOD.replace("  200", " 200")).valid
    assert not _hit(spark, GOOD.replace('"192.0.2.1"', '"192.0.2.1, 192.0.2.2"')).valid
    empty = _hit(spark, "")
    assert not empty.valid and empty.page is None and empty.day == "14-09-23"


def test_parameters_by_position(spark):
    swapped = _hit(spark, GOOD.replace("browserType=opera&clientType=Linux", "clientType=Linux&browserType=opera"))
    assert (swapped.browser, swapped.client_type) == ("Linux", "opera")
    bare = _hit(spark, GOOD.replace("/b.gif?browserType=opera&clientType=Linux&referrer=http://a.example.com/x&t=1",
                                    "/b.gif"))
    assert bare.valid and bare.browser == "/b.gif" and bare.client_type is None and bare.referrer is None


def test_impossible_date_is_null_and_skipped_by_hourly(spark):
    lines = _lines(spark, [GOOD, GOOD.replace("21/May", "31/Feb")])
    assert weblog.page_views(lines).first().n == 2
    assert [tuple(r) for r in weblog.hourly_views(lines).collect()] == [("2025052107", 1)]


def test_blank_browser_dropped_from_browser_counts(spark):
    lines = _lines(spark, [GOOD, GOOD.replace("browserType=opera", "browserType=")])
    assert weblog.page_views(lines).first().n == 2
    assert [tuple(r) for r in weblog.browser_hourly_views(lines).collect()] == [("14-09-23", "00", "opera", 1)]


def test_referrer_domains(spark):
    refs = ["http://a.example.com:80/x", "/some/path", "a/b", None, '"https://q.example.org/z"']
    df = spark.createDataFrame([(r,) for r in refs], "r string")
    from millrace.functions.text import referrer_domain
    got = [r[0] for r in df.select(referrer_domain(F.col("r"))).collect()]
    assert got == ["a.example.com:80", "/some/path", "a/b", None, "q.example.org"]


def test_running_positions_follow_byte_order(spark):
    addrs = ['"b"', '"a"', '"é"', '"Z"', '"10"', '"2"']
    lines = _lines(spark, [GOOD.replace('"192.0.2.1"', a) for a in addrs] + [GOOD.replace('"192.0.2.1"', '"a"')])
    got = sorted((r.n, r.remote_addr) for r in weblog.running_distinct_ips(lines).collect())
    want = sorted(addrs, key=lambda s: s.encode("utf-8"))
    assert [a for _, a in got] == want and [n for n, _ in got] == list(range(1, 7))


def test_allow_list_prefix(spark):
    lines = _lines(spark, [GOOD, GOOD.replace("http://example.com/p", "http://event.example.com/p")])
    got = [tuple(r) for r in weblog.allowed_page_views(lines, ["http://event."]).collect()]
    assert got == [('"http://event.example.com/p"', 1)]


def test_late_hits(spark):
    late_path = "logs/25/05/21/09/beacon-a.log"
    lines = _lines(spark, [GOOD], late_path)
    r = weblog.late_hits(lines).first()
    assert r.delay_hours == 2 and r.n == 1 and r.line_hour == datetime.datetime(2025, 5, 21, 7)


def test_invalid_reasons(spark):
    lines = _lines(spark, [GOOD, "junk", GOOD.replace(" 200 ", " x2 "), GOOD.replace(" 200 ", " 503 ")])
    got = sorted(tuple(r) for r in weblog.invalid_line_reasons(lines).collect())
    assert got == [("14-09-23", "status_error", 1), ("14-09-23", "status_text", 1), ("14-09-23", "tokens", 1)]


def test_heavy_pages_are_exact_counts(spark):
    pages = ["p1"] * 50 + ["p2"] * 30 + [f"q{i}" for i in range(200)]
    lines = _lines(spark, [GOOD.replace("http://example.com/p", p) for p in pages])
    got = {r.page: r.n for r in weblog.heavy_pages(lines, 0.1).collect()}
    assert got == {'"p1"': 50, '"p2"': 30}


def test_combined_log(spark):
    # An invented combined-log line.
    line = ('192.0.2.7 - bob [02/Mar/2026:06:44:21 +0000] "GET /index.html HTTP/1.1" 200 77836 '
            '"http://www.example.net/tu/1" "Mozilla/5.0 (X11; Linux x86_64)"')
    df = spark.createDataFrame([("w/a.log", line), ("w/a.log", "short line"),
                                ("w/a.log", line.replace(" 77836 ", " - "))], "file_path string, line string")
    hits = combined.parse_combined_log(df).collect()
    assert len(hits) == 2
    h = hits[0]
    assert (h.remote_addr, h.remote_user, h.page, h.status) == ("192.0.2.7", "-", "/index.html", 200)
    assert h.agent == '"Mozilla/5.0 (X11;' and h.ts == datetime.datetime(2026, 3, 2, 6, 44, 21)
    assert sorted(r.body_bytes is None for r in hits) == [False, True]


def test_wall_clock_ignores_session_zone(spark):
    # 02:30 on 8 March 2026 does not exist in Los Angeles (clocks jump to 03:00).
    gap = GOOD.replace("21/May/2025:07:08:09", "08/Mar/2026:02:30:00")
    lines = _lines(spark, [gap], "logs/26/03/08/04/beacon-a.log")
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert [tuple(r) for r in weblog.hourly_views(lines).collect()] == [("2026030802", 1)]
        late = weblog.late_hits(lines).first()
        assert (late.line_hour, late.path_hour, late.delay_hours) == (
            datetime.datetime(2026, 3, 8, 2), datetime.datetime(2026, 3, 8, 4), 2)
        assert _hit(spark, gap).ts == datetime.datetime(2026, 3, 8, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_approx_distinct_is_exact_for_small_groups_and_close_for_large(spark):
    lines = _lines(spark, [GOOD.replace('"192.0.2.1"', f'"10.0.{i // 250}.{i % 250}"')
                           .replace("http://example.com/p", "big" if i % 10 else f"small{i % 7}")
                           for i in range(5000)])
    exact = {r.page: r.n for r in weblog.distinct_ips(lines, "page").collect()}
    approx = {r.page: r.n for r in weblog.approx_distinct_ips(lines, "page").collect()}
    assert exact.keys() == approx.keys()
    for page, n in exact.items():
        assert abs(approx[page] - n) <= (0 if n < 100 else 0.05 * n)
