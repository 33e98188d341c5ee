"""Archives: every record comes back, revisits name the right response, ranges are read together."""

import base64
import gzip
import hashlib
import glob

from millrace.llm import warc


def sha(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


# made-up pages: repeated, empty, missing and long payloads, odd addresses
PAGES = [(1, "http://a.example/é?q=1 2", "<p>one</p>"), (2, None, "<p>one</p>"), (5, "x\r\ny", "<p>one</p>"),
         (3, "http://b.example/", None), (4, "http://c.example/", ""), (6, "http://d.example/", "é\r\n\r\n🙂" * 50000),
         (7, "http://e.example/", "last")]


def test_round_trip(spark, tmp_out):
    pages = spark.createDataFrame([(*p, "clash") for p in PAGES], "page_id long, url string, html string, payload string")
    index = warc.write_archives(pages.repartition(3), tmp_out)
    rows = {r.page_id: r for r in warc.read_records(index, tmp_out).collect()}
    html = {p[0]: p[2] or "" for p in PAGES}
    assert rows.keys() == html.keys()
    for page_id, row in rows.items():
        assert (row.payload_bytes, row.payload_digest) == (len(html[page_id].encode()), sha(html[page_id]))
        assert row.payload is None or bytes(row.payload).decode() == html[page_id]
    assert {i: (r.record_type, r.refers_to) for i, r in rows.items()} == {
        1: ("revisit", 5), 2: ("revisit", 5), 5: ("response", None), 3: ("revisit", 4), 4: ("response", None),
        6: ("response", None), 7: ("response", None)}


def test_selected_records_and_standard_files(spark, tmp_out):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    index = warc.write_archives(pages, tmp_out)
    chosen = warc.read_records(index.where("url like '%e.example%'"), tmp_out).collect()
    assert [bytes(r.payload) for r in chosen] == [b"last"]
    whole = b"".join(gzip.open(path).read() for path in glob.glob(f"{tmp_out}/records/*.warc.gz"))
    assert whole.count(b"WARC/1.1\r\n") == len(PAGES)


def test_small_payloads_can_stay_whole(spark, tmp_out):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    index = warc.write_archives(pages, tmp_out, least_bytes=1)
    assert {r.page_id for r in index.where("record_type = 'revisit'").collect()} == {1, 2}


def test_empty_table(spark, tmp_out):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_records(warc.write_archives(pages, tmp_out), tmp_out).count() == 0
