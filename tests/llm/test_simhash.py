"""Fingerprints and classes against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest
import xxhash

from tablesync.llm.simhash import fingerprint, linked, near_duplicates, near_links


def plain_fingerprint(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def classes(values: dict) -> dict:
    """Smallest key reachable through values that differ in at most three bits."""
    names = {k: k for k in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (values[a] ^ values[b]).bit_count() <= 3 and names[b] > names[a]:
                    names[b], changed = names[a], True
    return names


@pytest.mark.parametrize("text", ["", " \t", "One", "ÀB a\x0bb\xa0c D", "a b c a b c a b c", "x " * 9000])
def test_fingerprint_follows_its_definition(text):
    assert fingerprint(text) == plain_fingerprint(text)


def test_classes_match_all_pairs(spark):
    random.seed(2)
    words = [f"w{i}" for i in range(300)]
    texts = {}
    for base in range(25):
        long = random.choices(words, k=400)
        for copy in range(4):
            changed = list(long)
            for _ in range(copy * 3):
                changed[random.randrange(400)] = random.choice(words)
            texts[len(texts)] = " ".join(changed)
    texts |= {200: None, 201: "", 202: "A b", 203: "a B"}
    rows = [(k, t, 1) for k, t in texts.items()] + [(0, texts[0], 2), (None, texts[4], 3)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, fingerprint int"))
    want = classes({k: plain_fingerprint(t or "") for k, t in texts.items()})
    got = [(r.doc_id, r.component_id) for r in found.collect()]
    assert sorted(x for x in got if x[0] is not None) == sorted([*want.items(), (0, want[0])])
    assert [c for d, c in got if d is None] == [want[4]]


def test_links_within_large_groups_are_complete(spark):
    """Values that agree in most bits meet in one group; small tiles force its split."""
    random.seed(4)
    values = sorted({(7 << 50) ^ sum(1 << random.randrange(24) for _ in range(6)) for _ in range(900)})
    frame = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    import tablesync.llm.tiles as tiles
    usual, tiles.tiled.__defaults__ = tiles.tiled.__defaults__, (100,)
    try:
        links = near_links(frame).collect()
    finally:
        tiles.tiled.__defaults__ = usual
    roots = {v: v for v in values}

    def find(x):
        while roots[x] != x:
            x = roots[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        roots[b] = a
    want = classes({v: v for v in values})
    assert {v: find(v) for v in values} == want


def test_bit_planes_against_counted_bits():
    rng = np.random.default_rng(1)
    values = rng.integers(0, 2 ** 12, 300, dtype=np.uint64)
    roots = linked(values, np.array([0, 130]), np.zeros(300, bool), np.zeros(2, bool), 2, at_once=50)
    for a, b in ((0, 130), (130, 300)):
        for i in range(a, b):
            for j in range(i + 1, b):
                if int(values[i] ^ values[j]).bit_count() <= 2:
                    assert roots[i] == roots[j]
    assert (roots[130:] >= 130).all()


def test_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
