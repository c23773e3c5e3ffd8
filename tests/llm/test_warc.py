"""Archives: round trip, revisits and monolithic streams."""

import gzip
import hashlib
import io

from pyspark.sql import functions as F

from tablesync.config import new_dir
from tablesync.llm import warc

LONG = "é<p>\r\n\r\nWARC/1.1\r\n" * 80


def archived(spark, pages):
    frame = spark.createDataFrame(pages, "key long, url string, html string, digest int")
    store = new_dir(spark, "archives")
    records = warc.with_revisits(frame.drop("digest"), "key", F.col("html"))
    archives = warc.normalise(warc.write_monolithic(records, store), store)
    return warc.read_records(warc.read_index(spark, archives, store), store).collect()


def test_round_trip(spark):
    pages = [(1, "http://a/ü\r\nX: y", LONG), (2, None, LONG), (9, "http://b/", LONG), (3, "", None), (4, "u", ""),
             (5, "u", "short"), (6, "u", "short"), (None, "u", LONG), (7, "u", "z" * 3_000_000), (8, "u", "z" * 1000)]
    rows = archived(spark, [(*p, 1) for p in pages])
    assert len(rows) == len(pages)
    texts = {key: (html or "").encode() for key, _, html in pages}
    for row in rows:
        key = int(row.key) if row.key else None
        payload = texts[key]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        if key in (1, 2, None):
            assert (row.record_type, row.refers_to, row.payload) == ("revisit", "9", None)
        else:
            assert (row.record_type, row.refers_to, bytes(row.payload)) == ("response", None, payload)


def test_rewritten_members_stand_alone():
    records = [warc.record(i, "http://x/", b"body%d" % i * i, "d", None, "2024-01-01T00:00:00Z") for i in range(50)]
    whole = gzip.compress(b"".join(records[:30])) + gzip.compress(b"".join(records[30:]))
    out = io.BytesIO()
    found = list(warc.rewrite(io.BytesIO(whole), out))
    assert [gzip.decompress(out.getvalue()[at:at + size]) for at, size, _ in found] == records
    assert gzip.decompress(out.getvalue()) == b"".join(records)


def test_no_pages(spark):
    assert archived(spark, []) == []
