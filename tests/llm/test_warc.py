"""Archives written and read back."""

from hashlib import sha1

from parlor.llm import warc

SCHEMA = "page_id long, url string, html string, digest string, offset string, n string"


def test_round_trip(spark, tmp_path):
    copy, huge = "<p>é</p>" * 200, "<p>🙂\r\n\r\nWARC/1.1</p>" * 90000
    pages = [(1, "http://a.example/ü?q=1", copy), (4, "http://b.example", copy), (2, None, copy), (3, "x\r\ny", "short"),
             (5, "u", "short"), (6, "", None), (7, "v", ""), (8, "w", huge), (None, "z", copy), (9, "h", huge[:-1]),
             (4, "again", copy), (None, "n", "y" * 1000), (None, "n", "y" * 1000), (11, "k", "k" * 999), (12, "k", "k" * 999)]
    docs = spark.createDataFrame([(*p, None, "", "x") for p in pages], SCHEMA)
    index = warc.write_archives(docs, str(tmp_path / "archives"))
    found = warc.read_records(index).collect()
    expected = []
    for i, url, html in pages:
        revisit = html == copy and i != 4
        body = (html or "").encode()
        expected.append((i, url, "revisit" if revisit else "response", 4 if revisit else None, sha1(body).hexdigest(),
                         len(body), None if revisit else body))
    read = [(*tuple(r)[:6], None if r.payload is None else bytes(r.payload)) for r in found]
    assert sorted(read, key=repr) == sorted(expected, key=repr)
    some = warc.read_records(index.where("page_id in (3, 8)")).collect()
    assert {r.page_id: bytes(r.payload).decode() for r in some} == {3: "short", 8: huge}


def test_neighbouring_ranges_are_joined():
    rows = [{"archive": a, "offset": o, "length": 10} for a, o in
            [("a", 0), ("a", 10), ("a", 500), ("a", 600 + warc.GAP), ("b", 0), ("b", warc.LONGEST_READ)]]
    assert [(a, s, e, len(g)) for a, s, e, g in warc.ranges(rows)] == [
        ("a", 0, 510, 3), ("a", 600 + warc.GAP, 610 + warc.GAP, 1), ("b", 0, 10, 1),
        ("b", warc.LONGEST_READ, warc.LONGEST_READ + 10, 1)]


def test_no_rows(spark):
    assert warc.read_records(warc.write_archives(spark.createDataFrame([], SCHEMA))).count() == 0
