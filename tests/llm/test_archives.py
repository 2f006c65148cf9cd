"""Archives: exact round trip of payloads, revisits, and lookups through the index."""

import base64
import hashlib

from coachline.llm import archives

#: Made-up pages, with repeats, nulls and payloads that look like record ends.
PAGES = [
    (5, "https://www.Example.org:8080/a?b#c", "<p>one</p>"),
    (2, "http://example.org/", "<p>one</p>"),
    (3, None, None),
    (4, "no address", ""),
    (9, "http://example.org/", "é\r\n\r\nWARC/1.1\r\n\n🚌"),
    (7, "http://example.com/x\r\ny", "x" * 300_000),
]
SCHEMA = "page_id long, url string, html string"


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def test_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archives, "LINES_PER_BLOCK", 2)
    spark.createDataFrame(PAGES, SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    got = {r[0]: tuple(r)[1:] for r in archives.archived_pages(spark, str(tmp_path)).collect()}
    first = {}
    for i, _, html in sorted(PAGES):
        first.setdefault(html or "", i)
    assert got == {
        i: (
            len((h or "").encode()),
            digest(h),
            "response" if first[h or ""] == i else "revisit",
            None if first[h or ""] == i else first[h or ""],
        )
        for i, _, h in PAGES
    }


def test_small_payloads_are_always_stored(spark):
    folder = archives.write_archives(spark.createDataFrame(PAGES, SCHEMA), least_bytes=11)
    assert archives.captures(spark, folder).filter("record_type <> 'response'").count() == 0


def test_lookup_reads_the_page(spark, monkeypatch):
    monkeypatch.setattr(archives, "LINES_PER_BLOCK", 1)
    index = archives.CaptureIndex(archives.captures(spark, archives.write_archives(spark.createDataFrame(PAGES, SCHEMA))))
    found = index.lookup("http://example.org/")
    assert [c["page_id"] for c in found] == [2, 9]
    assert [index.payload(c) for c in found] == ["<p>one</p>", PAGES[4][2]]
    assert index.lookup("https://www.example.org:8080/a?b#c")[0]["key"] == "org,example,www:8080)/a?b#c"
    assert index.lookup("http://example.net/") == []


def test_archives_grow_in_number_not_in_size(spark, monkeypatch):
    monkeypatch.setattr(archives, "ARCHIVE_BYTES", 100_000)
    pages = spark.range(400).selectExpr(
        "id AS page_id", "'http://example.org/' AS url", "repeat(cast(id AS string), if(id % 40 = 0, 10000, 1000)) AS html"
    )
    folder = archives.write_archives(pages)
    sizes = [r.length for r in spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("length").collect()]
    assert sum(sizes) > 1_000_000 and max(sizes) < 200_000
    assert archives.captures(spark, folder).filter("record_type = 'response'").count() == 400


def test_pages_without_an_id_are_stored_in_full(spark):
    pages = spark.createDataFrame([(None, "http://example.org/", "a"), (None, "http://example.org/", "a"), (1, "http://example.org/", "a")], SCHEMA)
    index = archives.CaptureIndex(archives.captures(spark, archives.write_archives(pages)))
    assert [(c["page_id"], c["record_type"]) for c in index.lookup("http://example.org/")] == [(1, "response"), (None, "response"), (None, "response")]


def test_no_pages(spark):
    folder = archives.write_archives(spark.createDataFrame([], SCHEMA))
    assert archives.CaptureIndex(archives.captures(spark, folder)).captures().collect() == []
