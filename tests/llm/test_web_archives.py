"""Web archives: an exact round trip, revisits and damaged files. All pages are made up for the tests."""

import gzip
import hashlib
import io
import os
import tempfile

from pyspark.sql import functions as F

from cartwheel.llm import web_archives
from cartwheel.sinks import write_table

LONG = "<p>same text on many pages</p>" * 10
PAGES = [
    (1, "http://a.net/ü?q=1", "<p>über \r\n\r\n WARC/1.1\r\n\0</p>", "x"),
    (2, "http://a.net/\r\nWARC-Type: x", LONG, "x"),
    (3, None, LONG, None),
    (4, "", None, "x"),
    (5, "http://a.net/5", "", "x"),
    (6, "http://b.net/", "short", "x"),
    (7, "http://b.net/", "short", "x"),
    (9, "http://c.net/", "<b>" + "long é" * 400_000, "x"),
    (9, "http://c.net/", "<b>" + "long é" * 400_000, "x"),
    (-8, "http://c.net/", "<b>" + "long é" * 400_000, "x"),
]


def _folder():
    return tempfile.mkdtemp(prefix="archives-") + "/new"


def _bytes(html):
    return (html or "").encode()


def test_round_trip_with_revisits(spark, monkeypatch):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string, digest string")
    for size in (1, web_archives.ARCHIVE_BYTES):
        monkeypatch.setattr(web_archives, "ARCHIVE_BYTES", size)
        folder = _folder()
        web_archives.write_archives(pages, folder)
        got = web_archives.read_archives(spark, folder).collect()
        assert all(r.intact for r in got) and len(got) == len(PAGES)
        first = {2: None, 3: 2, 9: -8}
        want = []
        for page_id, _, html, _ in PAGES:
            refers = first.get(page_id)
            content = _bytes(html)
            want.append((page_id, "revisit" if refers else "response", refers or 0, len(content), hashlib.sha256(content).hexdigest(), b"" if refers else content))
        assert sorted((r.page_id, r.record_type, r.refers_to or 0, r.payload_bytes, r.payload_digest, bytes(r.payload)) for r in got) == sorted(want)
        assert {r.page_id: r.url for r in got}[3] is None
        assert {r.page_id: r.url for r in got}[2] == "http://a.net/%0D%0AWARC-Type:%20x"


def test_revisits_of_frequent_and_of_rare_content_agree(spark, monkeypatch):
    pages = spark.createDataFrame([(i, "u", LONG if i % 3 else LONG + str(i // 9)) for i in range(90)], "page_id long, url string, html string")
    found = []
    for frequent in (0, 3, 1_000):
        monkeypatch.setattr(web_archives, "FREQUENT", frequent)
        found.append(sorted((r.page_id, r.refers_to) for r in web_archives.archived_pages(pages).select("page_id", F.coalesce("refers_to", F.lit(-1)).alias("refers_to")).collect()))
    assert found[0] == found[1] == found[2]
    assert dict(found[0])[5] == 1 and dict(found[0])[3] == 0 and dict(found[0])[1] == -1


def test_files_open_with_other_tools_and_empty_tables_work(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string, digest string")
    folder = _folder()
    web_archives.write_archives(pages.coalesce(1), folder)
    [file] = [name for name in os.listdir(folder) if name.startswith("part-")]
    assert gzip.open(os.path.join(folder, file)).read().count(b"WARC-Record-ID:") == len(PAGES)
    assert web_archives.archived_pages(pages.limit(0)).collect() == []


def _member(block, **fields):
    head = "".join(f"{name.replace('_', '-')}: {value}\r\n" for name, value in {"Content-Length": len(block), **fields}.items())
    return gzip.compress(b"WARC/1.0\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n")


def test_damage_is_reported(spark):
    right = hashlib.sha256(b"text").hexdigest()
    members = [_member(b"text"), _member(b"text", WARC_Block_Digest=f"sha256:{right}"), _member(b"text", WARC_Block_Digest="sha1:ABC"), _member(b""), _member(b"tex", WARC_Payload_Digest=f"sha256:{right}"), _member(b"text", Content_Length=3), _member(b"text", Content_Length=9)]
    records = list(web_archives.read_records(io.BytesIO(b"\0\0".join(members) + b"\0")))
    assert [r.intact for r in records] == [True, True, True, True, False, False, False]
    assert [r.payload for r in records[:2]] == [b"text"] * 2

    content = members[0] + members[1][:-12]
    folder = _folder()
    files = write_table(spark.createDataFrame([(content,)], "value binary"), folder + "-source").select(F.col("value").cast("string"))
    files.write.option("lineSep", "\0").text(folder)
    assert [(r.intact, r.payload_bytes) for r in web_archives.read_archives(spark, folder).collect()] == [(True, 4), (False, None)]
