"""Runs of repeated words against a search of every lag."""

import random
import time

import numpy as np

from tablesync.llm.periods import find_runs, periodic_runs


def plain(words: list, least: int = 12) -> list[tuple]:
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at - start + period
            if length >= max(least, 2 * period):
                found.setdefault((start, length), period)
            at += 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


def made_up_texts(count: int) -> list[list[str]]:
    random.seed(count)
    texts = [[], ["x"], ["x"] * 11, ["x"] * 12, ["x"] * 300, ["x", "y"] * 50 + ["x", "x", "y"] * 9]
    for _ in range(count):
        kinds = random.choice((1, 2, 2, 3, 5, 40))
        words = [f"w{random.randrange(kinds)}" for _ in range(random.randrange(150))]
        for _ in range(random.randrange(3)):
            if words:
                start, period = random.randrange(len(words)), random.randrange(1, len(words) // 2 + 2)
                for i in range(start + period, min(len(words), start + period * random.randrange(1, 5))):
                    words[i] = words[i - period]
        texts.append(words)
    return texts


def test_runs_of_single_texts():
    for least in (12, 5, 2):
        for words in made_up_texts(400):
            numbers = np.array([hash(w) & 0xFFFF for w in words], np.int64)
            assert [tuple(run) for run in find_runs(numbers, least=least).tolist()] == plain(words, least)


def test_work_stays_small_for_repetitive_texts():
    size = 1 << 17
    for words in (np.zeros(size, np.int64), np.arange(size) % 2, (np.arange(size) % 1000 == 0).astype(np.int64)):
        begun = time.monotonic()
        assert len(find_runs(words))
        assert time.monotonic() - begun < 30             # comparing all lags takes many minutes


def test_many_texts_at_once(spark):
    texts = made_up_texts(300)
    blanks = (" ", "\n", "\t \r\n", "  ")
    rows = [(i if i % 9 else None, random.choice(blanks).join(words) + random.choice(("", "\n")), i)
            for i, words in enumerate(texts)] + [(1, None, -1), (1, "a b " * 12, -2)]
    texts += [[], ["a b"] * 12]
    frame = spark.createDataFrame(rows, "doc_id long, text string, runs long")
    got = sorted((r.doc_id or 0, r.n_words, [tuple(run) for run in r.runs], r.collapsed)
                 for r in periodic_runs(frame).collect())
    want = []
    for (doc, _, _), words in zip(rows, texts):
        runs = plain(words)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        want.append((doc or 0, len(words), runs, " ".join(w for i, w in enumerate(words) if i not in gone)))
    assert got == sorted(want)
    assert periodic_runs(frame.limit(0)).count() == 0
