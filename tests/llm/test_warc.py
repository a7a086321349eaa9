import hashlib
import uuid

import pytest

from riskline.llm import warc

# Invented pages; some hold what looks like records of an archive.
FAKE = "WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:666>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
PAGES = [(1, "http://a/", "x" * 150), (2, "http://b/\r\nX: y", "x" * 150), (3, None, "x" * 99), (4, "http://d/", "x" * 99),
         (5, "http://e/", None), (6, "http://f/", ""), (7, "http://g/", "é 漢字 🙂\r\n\r\n" * 20), (8, "http://h/", FAKE),
         (9, "http://i/", f"before {FAKE}{FAKE} after WARC/1.0\r\n"), (10, "http://j/", "WARC/1.0\r\n" * 300),
         (0, "http://k/", "x" * 150), (0, "http://k/", "x" * 150), (None, "http://l/", "x" * 150), (12, "http://n/\u2028Content-Length: 0", "n"), (13, "http://o/\u0085WARC-Refers-To: <urn:page:5>", "o"),
         (14, "http://p/\x0b\x0c\u2029WARC-Type: revisit\x00é", "p"), (11, "http://m/", "long " * 100_000)]


@pytest.mark.parametrize("split", ["128m", "700"])
def test_round_trip(spark, tmp_path, split):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").coalesce(1)
    path = str(tmp_path / uuid.uuid4().hex)
    warc.write_archives(pages, path)
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        found = warc.read_archives(spark, f"{path}/records").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(repr(r.page_id) for r in found) == sorted(repr(p[0]) for p in PAGES)
    texts = {page_id: (html or "").encode() for page_id, _, html in PAGES}
    for row in found:
        text = texts[row.page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(text), hashlib.sha256(text).hexdigest())
        if row.page_id in (1, 2, None):
            assert (row.record_type, row.refers_to, bytes(row.payload)) == ("revisit", 0, b"")
        else:
            assert (row.record_type, row.refers_to, bytes(row.payload)) == ("response", None, text)
    urls = {r.page_id: r.url for r in found}
    assert urls[2] == "http://b/%0D%0AX: y" and urls[12] == "http://n/%E2%80%A8Content-Length: 0"


def test_no_pages(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{tmp_path}/none")
    assert warc.read_archives(spark, f"{tmp_path}/none/records").count() == 0
