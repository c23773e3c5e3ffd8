"""Language-model scores: exact word frequencies, and a model that predicts held-out text."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablesync.llm import mixer
from tablesync.llm.mixer import ByteCode, Mixer, decisions
from tablesync.llm.scoring import fit, score, spelled


def made_up_texts() -> list:
    random.seed(13)
    parts = ["an", "the", "or", "is", "ing", "ed", "über"]
    words = ["".join(random.choices(parts, k=random.randint(1, 6))) for _ in range(30_000)]
    return [" ".join(random.choices(words, k=random.randint(5, 300))).capitalize() for _ in range(300)]


def test_scores(spark, monkeypatch):
    monkeypatch.setattr("tablesync.llm.scoring.BLOCK_BYTES", 60_000)
    texts = made_up_texts() + [None, "", " \n", "unseen Words only", "x" * 40_000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "the end", 1)],
                                 "doc_id long, text string, block int")
    rows = {r.doc_id: r for r in score(docs, F.coalesce(F.col("doc_id") % 5 == 1, F.lit(False))).collect()}
    assert len(rows) == len(texts) + 1
    split = lambda t: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None]
    counts = Counter(w for i, t in [*enumerate(texts), (0, "the end")] if i % 5 != 1 for w in split(t))
    total = sum(counts.values())
    for i, text in enumerate(texts):
        row, words = rows[i], split(text)
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (
            i % 5 == 1, len(words), sum(counts[w] > 0 for w in words), total)
        assert row.base_score == pytest.approx(base)
        assert row.score < 0
    # The model, worked out token by token from plain counts and the same spelling model.
    taught = [[None, *split(t)] for i, t in [*enumerate(texts), (0, "the end")] if i % 5 != 1]
    pairs = Counter(pair for words in taught for pair in zip(words, words[1:]))
    spell = fit(spark.createDataFrame([(w.encode(),) for w in counts if w], "word binary").selectExpr(
        "word", "pmod(xxhash64(word), 4) = 0 AS teaches"))
    new = (sum(n == 1 for n in counts.values()) + 1) / (total + 1)
    for i in (*range(12), *range(300, len(texts))):
        expected, before = 0.0, None
        for word in split(texts[i]):
            bits = spell.bits_of(b" " + (word.encode() + b" " if word else b"\n"))[1:].sum()
            alone = new * 2.0 ** -bits + (1 - new) * counts[word] / total
            doubt = 3 * (counts[before] + 1) ** 0.7
            expected += math.log10((pairs[before, word] + doubt * alone) / (counts[before] + doubt))
            before = word
        assert rows[i].score == pytest.approx(expected, rel=1e-3)
    held = [i for i in range(300) if i % 5 == 1]
    text = "".join(" ".join(w or "" for w in split(texts[i])) for i in held).encode()
    shares = np.bincount(np.frombuffer(text, np.uint8)) / len(text)
    plain = -sum(p * math.log10(p) for p in shares if p) * len(text)       # bytes by frequency alone
    assert -sum(rows[i].score for i in held) < 0.7 * plain


def test_code_is_a_prefix_code():
    code = ByteCode(np.arange(1 << 16).reshape(256, 256) ** 2)
    for before in (0, 97, 255):
        own = slice(before << 8, before + 1 << 8)
        paths = {tuple(code.bits[a:a + n]) for a, n in zip(code.starts[own], code.lengths[own])}
        assert len(paths) == 256 and sum(2.0 ** -len(p) for p in paths) == 1


def test_probabilities_of_all_continuations_add_up_to_one():
    """The bits needed for every possible next byte describe one distribution."""
    rng = np.random.default_rng(1)
    model = Mixer(ByteCode(np.ones((256, 256))), rng.integers(0, 9, (mixer.CONTEXTS, 2, mixer.SLOTS)).astype(np.uint32))
    chances = [2 ** -model.bits_of(b"some text" + bytes([byte]))[-1] for byte in range(256)]
    assert sum(chances) == pytest.approx(1, abs=1e-3)


def test_parts_of_long_texts_see_the_same_contexts(monkeypatch):
    code, text = ByteCode(np.ones((256, 256))), b"a few words, " * 90
    whole = [np.concatenate(x) for x in zip(*[(*s, g, b) for s, g, b in decisions(text, code)])]
    monkeypatch.setattr(mixer, "BYTES_AT_ONCE", 100)
    parts = [np.concatenate(x) for x in zip(*[(*s, g, b) for s, g, b in decisions(text, code)])]
    assert all((a == b).all() for a, b in zip(whole, parts))


def test_a_word_costs_the_same_anywhere():
    rng = np.random.default_rng(2)
    model = Mixer(ByteCode(np.ones((256, 256))), rng.integers(0, 9, (mixer.CONTEXTS, 2, mixer.SLOTS)).astype(np.uint32))
    for word in (b"a", b"words", b"x" * 40_000):
        alone = model.bits_of(spelled([word]))[1:]
        among = model.bits_of(spelled([b"some", b"y" * 20_000, word, b"more"]))[20_007:20_008 + len(word)]
        assert np.allclose(alone, among)


def test_each_word_is_learned_before_the_next_is_predicted(spark):
    """One pass moves the weights while its own counts grow, so a lone stretch of words teaches both."""
    random.seed(6)
    words = [("".join(random.choices(("ba", "du", "ki", "lo"), k=5)).encode(),) for _ in range(2000)]
    untaught = Mixer(ByteCode(np.ones((256, 256))))
    model = fit(spark.createDataFrame(words, "word binary"))
    assert not np.allclose(model.weights, untaught.weights)
    again = fit(spark.createDataFrame(words[::-1], "word binary").repartition(7))
    assert (again.weights == model.weights).all() and (again.odds == model.odds).all()
    counts = np.zeros((mixer.CONTEXTS, 2, mixer.SLOTS), np.uint32)
    untaught.learn(spelled([word for word, in words]), counts)
    bits = sum(len(bits) for _, _, bits in decisions(spelled([word for word, in words]), untaught.code))
    assert (counts.sum(axis=(1, 2)) == bits).all()


def test_words_that_teach_the_weights_are_known_too(spark):
    random.seed(5)
    fresh = lambda: ["".join(random.choices("etaoinshrdlu", k=9)).encode() for _ in range(300)]
    seen, unseen = fresh(), fresh()
    rows = [(word, False) for _ in range(30) for word in fresh()] + [(word, True) for word in seen]
    model = fit(spark.createDataFrame(rows, "word binary, teaches boolean"))
    needed = [model.bits_of(spelled(words)).sum() for words in (seen, unseen)]
    assert needed[0] < 0.9 * needed[1]


def test_held_out_text_is_predicted_better_than_by_word_frequencies(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    sums = score(docs, F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 1).where("held_out").agg(
        F.sum("score"), F.sum("base_score")).first()
    assert sums[0] > 0.97 * sums[1]


def test_no_documents(spark):
    assert score(spark.createDataFrame([], "doc_id long, text string"), F.lit(False)).count() == 0
