"""Score documents by how well a language model, learned from the corpus, predicts them.

The model knows three things, each from all training documents: how often a
word follows the one before it, how often it occurs at all, and how words are
spelled.  A pair of words is trusted the more, the oftener its first word was
seen; otherwise the word's own frequency decides, and a share for new words goes
to the spelling model (see ``mixer``), so that every possible text has a probability.

Counts of words and pairs have no bound.  Documents are dealt into blocks.  Each
block sends hashes of the words and pairs that it holds, with their counts, to
the parts of the corpus table, and gets the corpus counts back in the same
order.  Hashes have 64 bits, so that among ten billion words a few may share counts.

The spelling model serves new words, so it learns from every distinct training
word once, however common.  It learns online: each bit is predicted from what was
seen before it, and then at once moves the weights and enters the predictors'
hashed counts.  Tasks go through stretches of the words side by side; at the end
their counts are added up and their weights averaged.  That model's size is fixed,
so it can be sent to all tasks.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.config import new_dir
from tablesync.llm.mixer import CONTEXTS, SLOTS, ByteCode, Mixer, pairs_of
from tablesync.llm.text import saved

BLOCK_BYTES = 12 << 20         # text that is scored with one list of word counts
LEARN_BYTES = 6 << 20          # words that one task learns from before it hands over what it knows
CELLS = 1 << 15                # counts that travel in one row
END = b""                      # the token that ends every text


def spelled(words: Iterable[bytes]) -> bytes:
    """Words as the spelling model reads them: a space before and after each."""
    return b" ".join([b"", *words, b""])


def byte_pairs(words: DataFrame) -> np.ndarray:
    """How often each byte follows each other: [before, byte]."""
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 16, np.int64)
        for batch in batches:
            data = np.frombuffer(spelled(batch.column(0).to_pylist()), np.uint8)
            total += np.bincount(pairs_of(data, 1, len(data)), minlength=1 << 16)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"pair": used.astype(np.int32), "n": total[used]})

    counts = np.zeros(1 << 16, np.int64)
    for pair, n in words.select("word").mapInArrow(work, "pair int, n long").groupBy("pair").sum("n").collect():
        counts[pair] = n
    return counts.reshape(256, 256)


def packed(counts: np.ndarray) -> pa.Array:
    return pa.array([zlib.compress(counts.tobytes(), 1)], pa.binary())


def learn(code: ByteCode) -> Callable[[pa.Table], pa.Table]:
    """From a stretch of words: the counts of every hashed context, in parts, and the learned weights."""
    def work(rows: pa.Table) -> pa.Table:
        # Hashes give an order that no partitioning changes and that is not alphabetical.
        text = spelled(sorted(rows.column("word").to_pylist(), key=xxhash.xxh64_intdigest))
        own, counts = Mixer(code), np.zeros((CONTEXTS, 2, SLOTS), np.uint32)
        own.learn(text, counts)
        found = [pa.table({"part": pa.array([at], pa.int32()), "counts": packed(cells), "size": pa.nulls(1, pa.int64()),
                           "state": pa.nulls(1, pa.list_(pa.float64()))})
                 for at, cells in enumerate(counts.reshape(-1, CELLS)) if cells.any()]
        return pa.concat_tables([*found, pa.table({
            "part": pa.nulls(1, pa.int32()), "counts": pa.nulls(1, pa.binary()), "size": pa.array([len(text)], pa.int64()),
            "state": pa.array([(own.state() * len(text)).tolist()], pa.list_(pa.float64()))})])
    return work


def add_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sums of all tasks' counts, part by part."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
            own = np.frombuffer(zlib.decompress(counts.as_py()), np.uint32).astype(np.uint64)
            sums[part] = sums[part] + own if part in sums else own
    for part, counts in sums.items():
        yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "counts": packed(counts)})


def fit(words: DataFrame) -> Mixer:
    """Learn to spell from the column ``word``; a row may hold several words with spaces between them."""
    code = ByteCode(seen := byte_pairs(words))
    stretches = math.ceil(int(seen.sum()) / LEARN_BYTES) or 1
    dealt = words.select("word", F.pmod(F.xxhash64("word"), F.lit(stretches)).alias("stretch"))
    learned = saved(dealt.groupBy("stretch").applyInArrow(
        learn(code), "part int, counts binary, size long, state array<double>"))
    counts = np.zeros((CONTEXTS * 2 * SLOTS // CELLS, CELLS), np.uint64)
    summed = learned.where("part IS NOT NULL").select("part", "counts").repartition("part").mapInArrow(
        add_counts, "part int, counts binary")
    for part, own in summed.collect():                          # a fixed number of rows
        counts[part] = np.frombuffer(zlib.decompress(own), np.uint64)
    model = Mixer(code, counts.reshape(CONTEXTS, 2, SLOTS))
    total = learned.agg(F.sum("size")).first()[0]
    if total:
        sums = learned.select(F.posexplode("state")).groupBy("pos").agg(F.sum("col")).orderBy("pos").collect()
        model.restore(np.array([value for _, value in sums]) / total)
    return model


class Block:
    """One or more texts as numbers, and the hashes of their words and pairs in ascending order."""

    def __init__(self, texts: pa.ChunkedArray) -> None:
        trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts.combine_chunks(), "")))
        # An empty word, the end, follows the last space of each text.
        ended = pc.if_else(pc.equal(trimmed, ""), "", pc.binary_join_element_wise(trimmed, "", " "))
        split = pc.ascii_split_whitespace(ended)
        self.sizes = pc.list_value_length(split).to_numpy().astype(np.int64)
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.cast(pa.binary()).to_pylist()
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
        order = np.argsort(hashes)
        self.words = np.array(words, object)[order]
        self.word_keys = hashes[order]
        places = np.empty(len(order), np.int32)
        places[order] = np.arange(len(order))
        self.tokens = places[coded.indices.to_numpy()]
        self.end = places[words.index(END)]
        self.before = np.concatenate([[self.end], self.tokens])[:-1]        # every text follows an end
        followed = self.word_keys[self.before] * np.uint64(0x9E3779B97F4A7C15) + self.word_keys[self.tokens]
        self.pair_keys, self.pairs = np.unique(followed, return_inverse=True)

    def parts(self, keys: np.ndarray, parts: int) -> list[np.ndarray]:
        """Where the keys of each part of the corpus table stand, in ascending order."""
        own = (keys % np.uint64(parts)).astype(np.int64)
        return np.split(np.argsort(own, kind="stable"), np.cumsum(np.bincount(own, minlength=parts))[:-1])


def small(counts: np.ndarray) -> bytes:
    """Counts as they travel: large ones are rounded to seven digits."""
    return zlib.compress(counts.astype(np.float32).tobytes(), 1)


def large(counts: list[bytes]) -> list[np.ndarray]:
    return [np.frombuffer(zlib.decompress(own), np.float32) for own in counts]


def ask(parts: int) -> Callable[[pa.Table], pa.Table]:
    """From a block's rows of block, text and held_out: its words and pairs, by part, with their training counts."""
    def work(texts: pa.Table) -> pa.Table:
        number = texts.column("block")[0].as_py()
        block = Block(texts.column("text"))
        taught = np.repeat(~np.array(texts.column("held_out").to_pylist(), bool), block.sizes)
        seen = np.bincount(block.tokens[taught], minlength=len(block.words))
        together = np.bincount(block.pairs[taught], minlength=len(block.pair_keys))
        return pa.Table.from_pylist([{
            "block": number, "part": part,
            "word_keys": block.word_keys[words].tobytes(), "words": zlib.compress(b" ".join(block.words[words]), 1),
            "seen": small(seen[words]), "pair_keys": block.pair_keys[pairs].tobytes(), "together": small(together[pairs]),
        } for part, (words, pairs) in enumerate(zip(block.parts(block.word_keys, parts),
                                                    block.parts(block.pair_keys, parts)))], ASKED)
    return work


def add_up(asked: pa.Table) -> pa.Table:
    """A part of the corpus table: a row of corpus counts for each block, and the part's distinct training words."""
    def totals(keys: str, counts: str) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        lists = [np.frombuffer(own, np.uint64) for own in asked.column(keys).to_pylist()]
        _, first, places = np.unique(np.concatenate(lists), return_index=True, return_inverse=True)
        sums = np.bincount(places, np.concatenate(large(asked.column(counts).to_pylist())), len(first))
        return first, sums, np.split(sums[places], np.cumsum([len(own) for own in lists])[:-1])

    first, sums, seen = totals("word_keys", "seen")
    _, _, together = totals("pair_keys", "together")
    rows = [{"block": block, "part": part, "seen": small(words), "together": small(pairs)} for block, part, words, pairs
            in zip(asked.column("block").to_pylist(), asked.column("part").to_pylist(), seen, together)]
    words = [word for own, keys in zip(asked.column("words").to_pylist(), seen) if len(keys)
             for word in zlib.decompress(own).split(b" ")]
    known = first[sums > 0]
    rows.append({"word": b" ".join(words[at] for at in known if words[at] != END),
                 "tokens": int(sums.sum()), "distinct": len(known), "once": int((sums == 1).sum())})
    return pa.Table.from_pylist(rows, ANSWERED)


ASKED = pa.schema([("block", pa.int32()), ("part", pa.int32()), ("word_keys", pa.binary()), ("words", pa.binary()),
                   ("seen", pa.binary()), ("pair_keys", pa.binary()), ("together", pa.binary())])
ANSWERED = pa.schema([("block", pa.int32()), ("part", pa.int32()), ("seen", pa.binary()), ("together", pa.binary()),
                      ("word", pa.binary()), ("tokens", pa.int64()), ("distinct", pa.int64()), ("once", pa.int64())])


def score(docs: DataFrame, held_out: Column) -> DataFrame:
    """doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte.

    ``held_out`` marks the documents that the model must not learn from.
    ``score`` is the model's log10 probability of the text, ``base_score`` that
    of smoothed word frequencies.  A NULL or empty text is its end token alone.
    """
    spark = docs.sparkSession
    marked = docs.select("doc_id", "text", held_out.alias("held_out"))
    size = marked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil(size / BLOCK_BYTES) or 1
    dealt = marked.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int"))
    asked = dealt.select("block", "text", "held_out").groupBy("block").applyInArrow(
        ask(blocks), "block int, part int, word_keys binary, words binary, seen binary, pair_keys binary, together binary")
    answers = asked.groupBy("part").applyInArrow(
        add_up, "block int, part int, seen binary, together binary, "
                "word binary, tokens long, distinct long, once long")
    path = new_dir(spark, "word-counts")
    answers.write.parquet(path)
    answers = spark.read.schema(answers.schema).parquet(path)
    tokens, distinct, once = (n or 0 for n in answers.agg(F.sum("tokens"), F.sum("distinct"), F.sum("once")).first())
    unit = math.log10(tokens + 0.5 * (distinct + 1))
    fresh = (once + 1) / (tokens + 1)                                 # chance that a word is new
    speller = spark.sparkContext.broadcast(fit(answers.where("length(word) > 0").select("word")))

    def work(texts: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(texts.column("text"))
        seen, together = np.zeros(len(block.words)), np.zeros(len(block.pair_keys))
        for counts, keys, told in ((seen, block.word_keys, "seen"), (together, block.pair_keys, "together")):
            places = block.parts(keys, blocks)
            for part, own in zip(answers.column("part").to_pylist(), large(answers.column(told).to_pylist())):
                counts[places[part]] = own

        # Each word is spelled once, however often the block holds it; a line feed spells the end.
        others = np.flatnonzero(np.arange(len(block.words)) != block.end)
        lengths = np.fromiter(map(len, block.words), np.int64, len(block.words)) + 1
        bits = speller.value.bits_of(spelled(block.words[others]) + b"\n")
        chance = np.full(len(lengths), 2.0 ** -bits[-1])
        if len(others):
            chance[others] = np.exp2(-np.add.reduceat(bits[1:-1], np.cumsum(lengths[others]) - lengths[others]))
        chance = fresh * chance + (1 - fresh) * seen / max(1, tokens)
        doubt = 3 * (seen + 1) ** 0.7                                 # what a word's frequency counts after another
        model = np.log10((together[block.pairs] + (doubt[block.before] * chance[block.tokens]))
                         / (seen + doubt)[block.before])
        starts = np.cumsum(block.sizes) - block.sizes
        of_texts = lambda values: np.add.reduceat(values[block.tokens], starts)
        scores = np.add.reduceat(model, starts)
        return pa.table({
            "doc_id": texts.column("doc_id"), "held_out": texts.column("held_out"), "n_tokens": block.sizes,
            "n_known": of_texts((seen > 0).astype(np.int64)), "train_tokens": np.full(len(starts), tokens),
            "base_score": of_texts(np.log10(seen + 0.5)) - unit * block.sizes, "score": scores,
            "bits_per_byte": -scores / math.log10(2) / of_texts(lengths)}).cast(schema)

    kind = docs.schema["doc_id"].dataType.simpleString()
    arrow = {"bigint": pa.int64(), "int": pa.int32()}.get(kind, pa.string())
    schema = pa.schema([("doc_id", arrow), ("held_out", pa.bool_()), ("n_tokens", pa.int64()),
                        ("n_known", pa.int64()), ("train_tokens", pa.int64()), ("base_score", pa.float64()),
                        ("score", pa.float64()), ("bits_per_byte", pa.float64())])
    return dealt.groupBy("block").cogroup(
        answers.where("block IS NOT NULL").select("block", "part", "seen", "together").groupBy("block")).applyInArrow(
        work, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, "
              "base_score double, score double, bits_per_byte double")
