"""Repeated passages against a plain search of all windows."""

import hashlib
import random
from collections import Counter

import pytest

import tablesync.llm.repeats as repeats
from tablesync.llm.repeats import without_repeats

LENGTH = 100


def plain(texts: list[bytes], places: list[tuple], keep_first: bool) -> list[tuple]:
    windows = [[t[i:i + LENGTH] for i in range(len(t) - LENGTH + 1)] for t in texts]
    counts = Counter(w for own in windows for w in own)
    first = {}
    for k in sorted(range(len(texts)), key=places.__getitem__):
        for i, w in enumerate(windows[k]):
            first.setdefault(w, (k, i))
    out = []
    for k, text in enumerate(texts):
        gone = bytearray(len(text))
        for i, w in enumerate(windows[k]):
            if counts[w] > 1 and not (keep_first and first[w] == (k, i)):
                gone[i:i + LENGTH] = b"\1" * LENGTH
        kept = bytes(c for c, g in zip(text, gone) if not g)
        out.append((len(text), sum(gone), (b"\0" + bytes(gone)).count(b"\0\1"), hashlib.sha256(kept).hexdigest()))
    return out


def made_up_texts() -> list[str]:
    random.seed(11)
    fresh = lambda n: "".join(random.choices("abcdefgh éß", k=n))
    passages = [fresh(n) for n in (90, 101, 140, 300, 900)]
    texts = ["", "x", "a" * 700, "b" + "a" * 350, "ab" * 200, "é" * 150]
    for _ in range(120):
        parts = [fresh(random.randrange(150)), random.choice(passages), fresh(random.randrange(150))]
        if random.random() < 0.3:
            inner = random.choice(passages)
            parts.append(inner[random.randrange(20):])
        texts.append("".join(parts))
    texts += [fresh(60) + passages[2] + fresh(60) for _ in range(60)]
    texts += [fresh(30) + "one line, again and again. " * n + fresh(30) for n in (3, 9, 30, 31)]
    return texts + texts[10:14]


def check(spark, keep_first):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    got = {r.doc.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256)
           for r in without_repeats(docs, keep_first, LENGTH).collect()}
    want = plain([t.encode() for t in texts], [(i,) for i in range(len(texts))], keep_first)
    assert [got[i] for i in range(len(texts))] == want


def test_all_copies_go(spark):
    check(spark, keep_first=False)


def test_first_copy_stays(spark):
    check(spark, keep_first=True)


@pytest.mark.parametrize("bucket", [1, 3])
@pytest.mark.parametrize("keep_first", [True, False])
def test_split_buckets_find_the_same(spark, monkeypatch, bucket, keep_first):
    monkeypatch.setattr(repeats, "BUCKET", bucket)
    monkeypatch.setattr(repeats, "CHUNK", 130)
    check(spark, keep_first)


def test_regions_stay_short():
    for text in (b"a" * 5000, b"one line, again and again. " * 300, random.Random(2).randbytes(5000)):
        parts = list(repeats.regions_of(text, LENGTH))
        assert all(p[1].max() <= LENGTH - repeats.ANCHOR + 1 for p in parts)
        assert sum((p[1] * p[4]).sum() for p in parts) == len(text) - LENGTH + 1


def test_nulls_repeated_rows_and_empty_tables(spark):
    text = "".join(random.Random(1).choices("abcdefgh", k=500))
    rows = [(1, text), (1, text), (None, text), (2, None), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc.doc_id or 0, r.n_bytes, r.n_removed) for r in without_repeats(docs, False).collect())
    assert got == [(0, 0, 0), (0, 500, 500), (1, 500, 500), (1, 500, 500), (2, 0, 0)]
    assert without_repeats(docs.limit(0)).count() == 0


def test_a_repeated_row_is_no_copy_of_itself(spark):
    fresh = lambda seed, n: "".join(random.Random(seed).choices("abcdefgh", k=n))
    shared = fresh(1, 450)
    rows = [(1, fresh(2, 200) + shared + fresh(3, 200))] * 3 + [(2, fresh(4, 200) + shared + fresh(5, 200))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc.doc_id, r.n_removed) for r in without_repeats(docs, True).collect())
    assert got == [(1, 0)] * 3 + [(2, 450)]
