"""Shards: balance, order and slots."""

import random
import zlib

from tablesync.llm.sharding import balanced_shards


def test_shards_are_balanced_and_gapless(spark):
    random.seed(6)
    texts = [random.choice((None, "", "ü" * 50, "a" * random.randrange(900))) for _ in range(3000)]
    frame = spark.createDataFrame([(i if i % 50 else None, t, 1) for i, t in enumerate(texts)],
                                  "doc_id long, text string, shard int")
    rows = balanced_shards(frame, 7).collect()
    assert sorted((r.size, r.text_crc32) for r in rows) == sorted(
        (len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for t in texts)
    total = sum(r.size for r in rows)
    for shard in range(7):
        own = [r for r in rows if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        assert abs(sum(r.size for r in own) - total / 7) <= 916
    again = balanced_shards(frame.repartition(3), 7).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))


def test_few_or_no_documents(spark):
    one = spark.createDataFrame([(1, "x")], "doc_id long, text string")
    assert [(r.slot, 0 <= r.shard < 5) for r in balanced_shards(one, 5).collect()] == [(0, True)]
    assert balanced_shards(one.limit(0), 5).count() == 0
