"""Find stretches of a text in which the same words come round again and again.

A run of period q is a longest stretch whose words equal those q places later.
On the diagonal of lag q it shows as a match of at least max(q, LEAST - q)
words, so it holds a whole gram of half that length that begins at a multiple of
the gram's length.  Lags are therefore searched in classes that double: the codes of
all grams are indexed by their place, each gram at such a multiple is compared
with those at the lags of the class, and every equal pair is a seed.  Seeds that
follow each other on a diagonal are one match, and only its two ends are
extended.  A table of how far the runs of small periods reach suppresses seeds
that lie inside one of them, as these would find the same run at a multiple of
its period.  The work grows with n log n, also for a text of one repeated word.

Many short texts are searched as one sequence of words.  A word of its own
between two texts keeps runs apart.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The shortest run, in words; a run also has at least two periods.
LEAST = 12
#: Words that are searched at a time (a longer text is searched alone).
WORDS_AT_ONCE = 1 << 19
PRIME = np.uint64((1 << 31) - 1)
BASES = (1_103_515_245, 1_812_433_253)


class _Sums:
    """Sums over a sequence that tell in one step whether two stretches of it are equal."""

    def __init__(self, words: np.ndarray, base: int):
        powers = np.ones(1, np.uint64)
        step = np.uint64(base) % PRIME
        while len(powers) <= len(words):
            powers = np.concatenate([powers, powers * step % PRIME])
            step = step * step % PRIME
        self.powers = powers[:len(words) + 1]
        mixed = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(base % 1_000_003) % PRIME
        self.sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(mixed * self.powers[:-1] % PRIME, out=self.sums[1:])
        self.sums %= PRIME

    def equal(self, start: np.ndarray, lag: np.ndarray, length: np.ndarray) -> np.ndarray:
        here = self.sums[start + length] + PRIME - self.sums[start]
        there = self.sums[start + lag + length] + PRIME - self.sums[start + lag]
        return here % PRIME * self.powers[lag] % PRIME == there % PRIME


def _extension(sums: list[_Sums], n: int, start: np.ndarray, lag: np.ndarray, most: int, back: bool) -> np.ndarray:
    """How many words (fewer than ``most``) a match goes on from ``start``, forwards or back."""
    found = np.zeros(len(start), np.int64)
    step = 1 << max(most - 1, 1).bit_length() - 1
    while step:
        longer = found + step
        fits = start >= longer if back else start + lag + longer <= n
        at = np.flatnonzero(fits)
        first = start[at] - longer[at] if back else start[at]
        same = np.ones(len(at), bool)
        for one in sums:
            same &= one.equal(first, lag[at], longer[at])
        found[at[same]] = longer[at[same]]
        step >>= 1
    return found


def find_runs(words: np.ndarray, longest: int | None = None, least: int = LEAST) -> np.ndarray:
    """Rows of (start, length, period), by start, then period, of all runs in a sequence of word numbers.

    The period is the smallest one of the stretch.  ``longest`` bounds the length
    of a run, if it is known.
    """
    n = len(words)
    longest = n if longest is None else longest
    low, high = 1, max(least, 4)
    gram = high // 4
    single = words.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    codes = np.zeros(max(n - gram + 1, 0), np.uint64)          # of the gram that begins at each place
    for i in range(gram):
        codes = (codes ^ single[i:n - gram + 1 + i]) * np.uint64(0xD6E8FEB86659FD93)
        codes ^= codes >> np.uint64(32)
    size = gram
    runs, sums = np.zeros((0, 3), np.int64), None
    while 2 * low <= longest and len(codes) > low:
        reach = np.zeros(n + 1, np.int64)
        known = runs[runs[:, 2] <= size]
        np.maximum.at(reach, known[:, 0], known[:, 0] + known[:, 1])
        reach = np.maximum.accumulate(reach)
        places, lags = [], []
        spare = np.concatenate([codes, np.zeros(high, np.uint64)])
        firsts = np.arange(0, len(codes) - low, size)
        per_piece = max(1, (1 << 22) // (high - low))
        for at in range(0, len(firsts), per_piece):
            own = firsts[at:at + per_piece]
            window = np.lib.stride_tricks.as_strided(
                spare[own[0] + low:], (len(own), high - low), (size * spare.itemsize, spare.itemsize))
            row, lag = np.nonzero(window == codes[own][:, None])
            place, lag = own[row], lag + low
            seed = (place + lag < len(codes)) & (place + lag + size > reach[place])
            places.append(place[seed])
            lags.append(lag[seed])
        place, lag = np.concatenate(places or [firsts]), np.concatenate(lags or [firsts])
        if len(place):
            sums = sums or [_Sums(words, base) for base in BASES]
            order = np.lexsort((place, lag))
            place, lag = place[order], lag[order]
            new = np.ones(len(place), bool)
            new[1:] = (lag[1:] != lag[:-1]) | (place[1:] != place[:-1] + size)
            last = np.append(np.flatnonzero(new)[1:], len(place)) - 1
            start, end, lag = place[new], place[last] + size, lag[new]
            start = start - _extension(sums, n, start, lag, size, back=True)
            end = end + _extension(sums, n, end, lag, size, back=False)
            whole = end - start >= np.maximum(lag, least - lag)
            found = np.stack([start, end - start + lag, lag], axis=1)[whole]
            runs = np.concatenate([runs, found])
        doubled = codes[:len(codes) - size] * np.uint64(0xD6E8FEB86659FD93) ^ codes[size:]
        codes = (doubled ^ doubled >> np.uint64(29)) * np.uint64(0x94D049BB133111EB)
        codes ^= codes >> np.uint64(32)
        low, high, size = high, 2 * high, 2 * size
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    first = np.ones(len(runs), bool)                # of equal stretches, the smallest period
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _searched(texts: list[list[bytes]], least: int) -> Iterator[tuple[np.ndarray, bytes]]:
    """(runs, text without repeated periods) of each of some texts, given as words."""
    numbers: defaultdict = defaultdict(count(len(texts)).__next__)
    lengths = np.array([len(words) for words in texts], np.int64)
    starts = np.cumsum(lengths + 1) - lengths - 1
    joined = np.empty(int(lengths.sum()) + len(texts), np.int64)
    for i, words in enumerate(texts):
        joined[starts[i]:starts[i] + lengths[i]] = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
        joined[starts[i] + lengths[i]] = i                       # a word that is nowhere else
    runs = find_runs(joined, int(lengths.max(initial=0)), least)
    change = np.zeros(len(joined) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    stays = np.cumsum(change) == 0
    bounds = np.searchsorted(runs[:, 0], np.append(starts, len(joined)))
    for i, words in enumerate(texts):
        own = runs[bounds[i]:bounds[i + 1]] - [starts[i], 0, 0]
        if len(own):
            words = [words[k] for k in np.flatnonzero(stays[starts[i]:starts[i] + lengths[i]])]
        yield own, b" ".join(words)


def periodic_runs(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """doc_id, n_words, runs (start, length, period; by start, then period) and collapsed, for every row.

    ``collapsed`` is the text's words, joined by one space, without those that a
    run repeats after its first period.  A NULL or empty text has no words and no
    runs.  Rows are independent of each other, so repeated rows and a NULL doc_id
    need no care, and other columns are not used.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    run = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def packed(ids: pa.Array, texts: list[list[bytes]]) -> pa.RecordBatch:
        runs, kept = zip(*_searched(texts, least))
        offsets = np.concatenate([[0], np.cumsum([len(r) for r in runs])])
        flat = np.concatenate(runs)
        values = pa.StructArray.from_arrays([pa.array(flat[:, i]) for i in range(3)], fields=list(run.value_type))
        return pa.RecordBatch.from_arrays(
            [ids, pa.array([len(words) for words in texts], pa.int64()),
             pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values), pa.array(kept, pa.binary())],
            ["doc_id", "n_words", "runs", "collapsed"])

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, texts, size = 0, [], 0
            for row, text in enumerate(batch.column(1)):
                texts.append((text.as_py() or b"").split())
                size += len(texts[-1])
                if size >= WORDS_AT_ONCE or row == batch.num_rows - 1:
                    yield packed(batch.column(0).slice(first, len(texts)), texts)
                    first, texts, size = row + 1, [], 0

    found = docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        work, f"doc_id {kind}, n_words long, "
              "runs array<struct<start: long, length: long, period: long>>, collapsed binary")
    return found.withColumn("collapsed", F.col("collapsed").cast("string"))
