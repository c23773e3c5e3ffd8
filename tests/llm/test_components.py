"""Components against a plain union-find."""

import random

from tablesync.llm.components import components


def test_components_match_union_find(spark):
    random.seed(5)
    edges = [(random.randrange(400), random.randrange(400)) for _ in range(250)]
    edges += [(1000 + i, 1001 + i) for i in range(70)]                 # a long chain
    edges += [(2000, 2001 + i) for i in range(300)] + [(7, 7), (None, 3), (3, None)]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is not None and b is not None and a != b:
            a, b = sorted((find(a), find(b)))
            parent[b] = a
    rows = components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted(map(tuple, rows)) == sorted((x, find(x)) for x in parent)


def test_no_edges(spark):
    assert components(spark.createDataFrame([], "a string, b string")).count() == 0
