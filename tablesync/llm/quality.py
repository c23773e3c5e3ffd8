"""Keep documents that read more like trusted text than like the raw corpus.

Every text is cut into its overlapping 4-byte strings, hashed into a fixed
number of buckets.  Bucket counts over all trusted documents and over the whole
corpus give two multinomials.  The trusted one is fitted on all trusted
documents, or on about MOST_TRUSTED of them if there are more; their ids are
then few enough to be sent to the texts, which stay where they are.

A document's score is the mean logarithm of their ratio over all its strings,
so long and short texts compare alike, and every document is judged by the same
fixed threshold.  Short strings follow the language rather than single words:
ordinary text scores near 0 however rare its words are, markup debris and
shouting far below.

Plain rules come first: too few words, or too many words in repeated windows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.llm.text import words_of

GRAM = 4
BUCKET_BITS = 16
PRIOR = 10                     # occurrences that pull a rare bucket's ratio towards 1
LEAST_SCORE = -0.35            # mean log ratio (natural) of a 4-byte string
MOST_TRUSTED = 1 << 17         # labelled documents that the trusted counts are fitted on
LEAST_WORDS = 10
REPEATED_PERCENT = 20
WINDOW = 5
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"
PART = 1 << 20


def grams(text: str | None) -> Iterator[np.ndarray]:
    """Buckets of all overlapping 4-byte strings, a part of the text at a time."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    for at in range(0, len(data) - GRAM + 1, PART):
        part = data[at:at + PART + GRAM - 1].astype(np.uint32)
        joined = part[:-3] | part[1:-2] << 8 | part[2:-1] << 16 | part[3:] << 24
        yield (joined * np.uint32(0x9E3779B1) >> np.uint32(32 - BUCKET_BITS)).astype(np.int64)


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words that lie in a window of words found twice or more, first finds included."""
    windows = list(zip(*(words[i:] for i in range(window))))
    if len(set(windows)) == len(windows):
        return 0
    counts, total, upto = Counter(windows), 0, 0
    for at, found in enumerate(windows):
        if counts[found] > 1:
            total += at + window - max(at, upto)
            upto = at + window
    return total


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return len(lines) - len(set(lines))


def gram_counts(docs: DataFrame) -> DataFrame:
    """bucket, trusted and raw: occurrences in the documents marked ``trusted`` and in all."""
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << BUCKET_BITS), np.int64)
        for batch in batches:
            for text, trusted in zip(batch.column(0), batch.column(1)):
                for part in grams(text.as_py()):
                    found = np.bincount(part, minlength=1 << BUCKET_BITS) if len(part) > 4096 else None
                    for row in range(2 if trusted.as_py() else 1):
                        if found is None:
                            np.add.at(counts[row], part, 1)
                        else:
                            counts[row] += found
        used = np.flatnonzero(counts[0])
        yield pa.RecordBatch.from_pydict({"bucket": used.astype(np.int32), "raw": counts[0][used],
                                          "trusted": counts[1][used]})

    return (docs.select("text", "trusted").mapInArrow(work, "bucket int, raw long, trusted long")
            .groupBy("bucket").agg(F.sum("trusted").alias("trusted"), F.sum("raw").alias("raw")))


def sampled_ids(trusted: DataFrame, most: int) -> DataFrame:
    """The distinct doc_id values, or a repeatable sample of about ``most`` if there are more."""
    ids = trusted.select("doc_id").where("doc_id IS NOT NULL").distinct()
    share = most / max(most, ids.count())
    return ids.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 32)) < int(share * (1 << 32)))


def log_ratios(docs: DataFrame, trusted: DataFrame, most_trusted: int = MOST_TRUSTED) -> np.ndarray:
    """Log of trusted over raw probability for each bucket, smoothed; the table's size is fixed.

    ``trusted`` lists doc_id values.  Without trusted documents all ratios are 0.
    """
    marks = F.broadcast(sampled_ids(trusted, most_trusted).withColumn("trusted", F.lit(True)))
    marked = docs.select("doc_id", "text").join(marks, "doc_id", "left").select(
        "text", F.coalesce("trusted", F.lit(False)).alias("trusted"))
    known, raw = np.zeros((2, 1 << BUCKET_BITS))
    for bucket, own, every in gram_counts(marked).collect():       # at most 2 ** BUCKET_BITS rows
        known[bucket], raw[bucket] = own, every
    if not known.sum():
        return known
    expected = raw * (known.sum() / raw.sum())
    return np.log((known + PRIOR) / (expected + PRIOR))


MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "base_failed boolean, likeness double, kept boolean")


def judge(docs: DataFrame, trusted: DataFrame, carry: Iterable[str] = ("doc_id",),
          least_score: float = LEAST_SCORE, most_trusted: int = MOST_TRUSTED) -> DataFrame:
    """The carried columns as struct ``doc``, and for each row its measures and verdict.

    A NULL or empty text has no words and fails.  Repeated rows are judged
    alike; a text too short for any 4-byte string scores 0.
    """
    ratios = log_ratios(docs, trusted, most_trusted).astype(np.float32)
    names = [part.split()[0] for part in MEASURES.split(", ")]

    def measure(text: str) -> tuple:
        words = words_of(text)
        repeated = repeated_words(words)
        failed = len(words) < LEAST_WORDS or 100 * repeated > REPEATED_PERCENT * len(words)
        sums = [(float(ratios[part].sum(dtype=np.float64)), len(part)) for part in grams(text)]
        score = sum(s for s, _ in sums) / max(1, sum(n for _, n in sums))
        return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
                repeated_lines(text), repeated, failed, score, not failed and score >= least_score)

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [measure(text.as_py() or "") for text in batch.column(1)]
            columns = zip(*found) if found else [[] for _ in names]
            kinds = [pa.int64()] * 5 + [pa.bool_(), pa.float64(), pa.bool_()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(column, kind) for column, kind in zip(columns, kinds))],
                ["doc", *names])

    rows = docs.select(F.struct(*carry).alias("doc"), "text")
    return rows.mapInArrow(work, f"doc {rows.schema['doc'].dataType.simpleString()}, {MEASURES}")
