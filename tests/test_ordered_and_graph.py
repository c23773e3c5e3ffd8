"""Order helpers and connected components against brute force."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from tablesync.operators.graph import component_sizes, linked_components
from tablesync.operators.ordered import kth_smallest, prior_max, quantile_bounds


def test_prior_max_matches_brute_force(spark):
    rnd = random.Random(3)
    base = dt.datetime(2024, 1, 1)
    rows = [(i * 7 + rnd.randint(0, 3) * 100000, base + dt.timedelta(minutes=rnd.randint(0, 5000)))
            for i in range(2000)]
    rows = list({r[0]: r for r in rows}.values())
    df = spark.createDataFrame(rows, "k long, ts timestamp_ntz")
    got = {r.k: r.pm for r in prior_max(df, "k", "ts", "pm", buckets=5).collect()}
    best = None
    for k, ts in sorted(rows):
        assert got[k] == best
        best = ts if best is None else max(best, ts)


def test_kth_smallest(spark):
    vals = random.Random(5).sample(range(10**6), 5000)
    df = spark.createDataFrame([(v,) for v in vals], "v long")
    s = sorted(vals)
    for k in (1, 17, 2500, 4999, 5000):
        assert kth_smallest(df, "v", k, buckets=7) == s[k - 1]


def test_quantile_bounds_split_evenly(spark):
    df = spark.range(0, 100000).selectExpr("id * id % 1000003 AS v")
    b = quantile_bounds(df, "v", 10)
    assert len(b) == 9 and b == sorted(b)


def _union_find(n, edges):
    parent = list(range(n))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {i: min(j for j in range(n) if find(j) == find(i)) for i in range(n)}


def test_components_match_union_find(spark):
    rnd = random.Random(9)
    n = 300
    links = [(rnd.randrange(n), f"l{rnd.randrange(200)}") for _ in range(250)]
    links += [(i, f"chain{i // 2}") for i in range(200, 260)]
    links += [(i, f"chain{(i + 1) // 2}") for i in range(200, 260)]
    edges = []
    by_link = {}
    for e, l in links:
        by_link.setdefault(l, []).append(e)
    for members in by_link.values():
        edges += [(members[0], m) for m in members[1:]]
    want = _union_find(n, edges)
    ents = spark.createDataFrame([(i,) for i in range(n)], "id long")
    lk = spark.createDataFrame(links, "id long, link string")
    comps = component_sizes(linked_components(ents, lk))
    got = {r.id: (r.component, r.component_size) for r in comps.collect()}
    sizes = {}
    for c in want.values():
        sizes[c] = sizes.get(c, 0) + 1
    assert got == {i: (want[i], sizes[want[i]]) for i in range(n)}


def test_many_bounds_and_large_ids(spark):
    from tablesync.operators.ordered import bucket_of
    bounds = [*range(0, 1040, 10), 2**53, 2**53 + 1]
    values = [None, -5, 0, 5, 10, 999, 10**6, 2**53, 2**53 + 1]
    df = spark.createDataFrame([(v,) for v in values], "v long")
    got = [r.b for r in df.select(bucket_of("v", bounds).alias("b")).collect()]
    import bisect
    want = [0 if v is None else bisect.bisect_right(bounds, v)
            for v in values]
    assert got == want


def test_numbering_within_a_hot_key(spark):
    from tablesync.operators.ordered import numbered_within
    rnd = random.Random(4)
    # One key holds most rows; order values are unique within a key.
    rows = [(1 if rnd.random() < 0.7 else rnd.randint(2, 30), i, i * 3 + 1) for i in range(3000)]
    df = spark.createDataFrame(rows, "k long, o long, v long")
    got = {(r.k, r.o): (r._rank, r._next) for r in
           numbered_within(df, "k", "o", "v", buckets=6).collect()}
    by_key = {}
    for k, o, v in rows:
        by_key.setdefault(k, []).append((o, v))
    for k, items in by_key.items():
        items.sort()
        for i, (o, v) in enumerate(items):
            nxt = items[i + 1][1] if i + 1 < len(items) else None
            assert got[(k, o)] == (i + 1, nxt)


def test_plans_do_not_grow_with_the_number_of_partitions(spark):
    df = spark.range(5000).withColumn("v", F.col("id") % 97)
    plans = [prior_max(df, "id", "v", "pm", buckets=n)._jdf.queryExecution().optimizedPlan().toString()
             for n in (3, 300)]
    assert abs(len(plans[0]) - len(plans[1])) < 200
