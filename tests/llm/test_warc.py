import hashlib

from recibo.llm import warc


def test_round_trip(spark, scratch):
    big, small = "<p>équal</p>" * 20, "<p>tiny</p>"
    rows = [(5, "http://a.org/ü?x=1", big), (3, "http://b.org/\r\nX: y", big), (9, None, big), (1, "http://c.org", small), (2, "http://d.org", small), (4, "u", None), (6, "u", ""), (7, "u", "\r\n\r\nWARC/1.1\r\n\r\n" * 9), (None, "u", "z" * 200)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    got = {r["id"]: r for r in warc.archive_pages(pages, scratch).collect()}
    assert len(got) == len(rows)
    for page, _, html in rows:
        data, r = (html or "").encode(), got[page]
        revisit = page in (5, 9)
        assert (r["payload_bytes"], r["payload_digest"]) == (len(data), hashlib.sha256(data).hexdigest())
        assert (r["record_type"], r["refers_to"]) == (("revisit", 3) if revisit else ("response", None))
        assert r["payload"] is None if revisit else bytes(r["payload"]) == data


def test_members_of_any_cut_are_joined():
    record = b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nab\r\nc\r\n\r\n"
    stream = record * 7
    for size in (1, 3, 50, 1000):
        assert list(warc.split_records(stream[i : i + size] for i in range(0, len(stream), size))) == [record] * 7


def test_empty_and_odd_tables(spark, scratch, odd):
    pages = spark.read.parquet(f"{odd}/pages.parquet")
    assert warc.archive_pages(pages.limit(0), f"{scratch}/none").isEmpty()
    assert warc.archive_pages(pages, f"{scratch}/odd").count() == pages.count()
