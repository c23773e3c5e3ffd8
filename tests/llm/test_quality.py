"""Document measures against plain definitions, and the likeness verdict."""

import random
import re

from tablesync.llm.quality import judge, repeated_words, sampled_ids


def plain_measures(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = text.split("\n")
    repeats = sum(1 for i, line in enumerate(lines) if re.search(r"[^\x20\x09-\x0D]", line) and line in lines[:i])
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeats, len(inside))


def test_measures_and_verdicts(spark):
    random.seed(8)
    vocabulary = ["".join(random.choices("etaoinshr", k=random.randint(1, 8))) for _ in range(400)]
    good = [" ".join(random.choices(vocabulary, k=random.randint(12, 300))) for _ in range(300)]
    debris = [" | ".join(w.upper() + "%$#" for w in random.choices(vocabulary, k=60)) for _ in range(20)]
    odd = [None, "", "ab", "one two", "a b\n" * 30, "x\n\n \nx\nx\x0b", "é\xa0ü " * 40]
    texts = good + debris + odd
    docs = spark.createDataFrame([(i, t, True) for i, t in enumerate(texts)], "doc_id long, text string, trusted boolean")
    trusted = spark.createDataFrame([(i,) for i in range(0, 300, 2)] + [(None,), (0,)], "doc_id long")
    rows = {r.doc.doc_id: r for r in judge(docs, trusted).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        r = rows[i]
        want = plain_measures(text or "")
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
    assert all(rows[i].kept for i in range(300))
    assert not any(rows[i].kept for i in range(300, 325))


def test_repeated_windows_overlap():
    assert repeated_words([b"a"] * 6) == 6
    assert repeated_words(list(map(str.encode, "abcdeXabcdeY"))) == 10
    assert repeated_words([b"a"] * 5) == 0


def test_without_documents_or_trusted_text(spark):
    docs = spark.createDataFrame([(1, "some words " * 2 + "that are all different from one another here")], "doc_id long, text string")
    assert [r.kept for r in judge(docs, docs.limit(0)).collect()] == [True]
    assert judge(docs.limit(0), docs).count() == 0


def test_sample_of_trusted_documents(spark):
    ids = spark.range(4000).selectExpr("nullif(id, 7) AS doc_id")
    ids = ids.union(ids)
    assert sampled_ids(ids, 4000).count() == 3999
    some = {r.doc_id for r in sampled_ids(ids, 1000).collect()}
    assert 850 < len(some) < 1150
    assert some == {r.doc_id for r in sampled_ids(ids.repartition(3), 1000).collect()}
