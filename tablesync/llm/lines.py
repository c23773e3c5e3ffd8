"""Drop lines that many documents share, keeping each in one of them.

Lines travel as 128-bit hashes, never as text.  The hashes are
range-partitioned and sorted by document, largest doc_id first, so a pass over
the sorted rows sees the document that keeps a line before all others that
hold it.  The sort order goes on through the document and the line number, so a
line found in very many documents fills as many partitions as it needs.  For
the hashes that reach over a partition's end, one row a partition tells how the
neighbours continue.  What comes back is a compressed bitmap for each document
that loses lines, from which its text can be cut.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.llm.text import saved

#: Shorter lines (in characters) always stay.
LEAST_CHARS = 20
#: A line has to be in so many documents before it is dropped.
LEAST_DOCS = 3
BLANKS = b" \t\n\v\f\r"
ROWS_AT_ONCE = 1 << 16


def line_key(line: bytes, least_chars: int = LEAST_CHARS) -> bytes | None:
    """The line without blanks at its ends and with A-Z lower-cased; None if it is too short to drop."""
    key = line.strip(BLANKS).lower()
    if len(key) < least_chars or (len(key) < 4 * least_chars
                                  and len(key.decode("utf-8", "replace")) < least_chars):
        return None
    return key


def hashed_lines(docs: DataFrame, least_chars: int) -> DataFrame:
    """A row for each line that is long enough: its hash (high, low), document, number and the lines there."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"high long, low long, doc_id {kind}, text_hash long, n_lines int, line int"

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, rows, counts, places = [], [], [], []

            def packed() -> pa.RecordBatch:
                hashes = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)
                taken = pa.array(rows, pa.int64())
                return pa.RecordBatch.from_arrays(
                    [pa.array(hashes[:, 0]), pa.array(hashes[:, 1]), batch.column(0).take(taken),
                     batch.column(1).take(taken), pa.array(counts, pa.int32()), pa.array(places, pa.int32())],
                    ["high", "low", "doc_id", "text_hash", "n_lines", "line"])

            for row, text in enumerate(batch.column(2)):
                lines = (text.as_py() or b"").split(b"\n")
                for place, line in enumerate(lines):
                    key = line_key(line, least_chars)
                    if key is not None:
                        digests.append(xxhash.xxh3_128_digest(key))
                        rows.append(row)
                        counts.append(len(lines))
                        places.append(place)
                        if len(rows) >= ROWS_AT_ONCE:
                            yield packed()
                            digests, rows, counts, places = [], [], [], []
            if rows:
                yield packed()

    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                       F.col("text").cast("binary").alias("text")).mapInArrow(work, schema)


class _Columns:
    """The sorted rows of a batch as arrays, with the places where a new hash and a new document begin."""

    def __init__(self, table: pa.Table):
        self.table = table
        self.high, self.low = table.column("high").to_numpy(), table.column("low").to_numpy()
        ids = table.column("doc_id")
        self.none = ids.is_null().to_numpy()
        self.ids = ids.fill_null(0).to_numpy()
        self.new_hash = np.ones(len(self.high), bool)
        self.new_hash[1:] = (self.high[1:] != self.high[:-1]) | (self.low[1:] != self.low[:-1])
        self.new_doc = self.new_hash.copy()
        self.new_doc[1:] |= (self.ids[1:] != self.ids[:-1]) | (self.none[1:] != self.none[:-1])

    def hash_at(self, row: int) -> tuple[int, int]:
        return int(self.high[row]), int(self.low[row])

    def doc_at(self, row: int) -> int | None:
        return None if self.none[row] else int(self.ids[row])


def _partition_ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For the first and the last hash of a partition: its first and last document, and how many there are."""
    found: list[list] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = _Columns(pa.Table.from_batches([batch]))
        starts = np.flatnonzero(rows.new_hash)
        docs = np.add.reduceat(rows.new_doc.astype(np.int64), starts)
        part = batch.column("part")[0].as_py()
        for run in sorted({0, len(starts) - 1}):
            first, last = int(starts[run]), int(starts[run + 1]) - 1 if run + 1 < len(starts) else batch.num_rows - 1
            key, new = rows.hash_at(first), [rows.doc_at(first), rows.doc_at(last), int(docs[run])]
            if found and found[-1][1] == key:
                found[-1][4] += new[2] - (found[-1][3] == new[0])
                found[-1][3] = new[1]
            else:
                found[1:] = []
                found.append([part, key, *new])
    for part, key, first, last, docs in found:
        yield pa.RecordBatch.from_pydict({
            "part": pa.array([part], pa.int32()), "high": [key[0]], "low": [key[1]],
            "first": pa.array([first], pa.int64()), "last": pa.array([last], pa.int64()), "docs": [docs]})


def _shared_over_ends(ends: list) -> dict[tuple[int, int], tuple[int | None, int]]:
    """Hashes that lie in several partitions: the document that keeps the line, and how many hold it."""
    joined: dict[tuple[int, int], list] = {}
    for end in sorted(ends, key=lambda e: e.part):
        held = joined.get((end.high, end.low))
        if held is None:
            joined[end.high, end.low] = [end.first, end.last, end.docs, 1]
        else:
            held[2] += end.docs - (held[1] == end.first)
            held[1], held[3] = end.last, held[3] + 1
    return {key: (first, docs) for key, (first, _, docs, parts) in joined.items() if parts > 1}


def _dropped(shared: dict, least_docs: int):
    """Pick the rows to drop from sorted rows; only the rows of an undecided hash wait for the next batch."""
    least_docs = max(least_docs, 2)             # a line in one document has no other place to stay

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, decided = None, None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            if waiting is not None:
                table = pa.concat_tables([waiting, table])
            waiting = None
            if not table.num_rows:
                continue
            rows = _Columns(table)
            starts = np.flatnonzero(rows.new_hash)
            docs = np.add.reduceat(rows.new_doc.astype(np.int64), starts)
            run = np.cumsum(rows.new_hash) - 1
            nth_doc = np.cumsum(rows.new_doc)
            gone = (docs >= least_docs)[run] & (nth_doc > nth_doc[starts][run])
            first, last = rows.hash_at(0), rows.hash_at(int(starts[-1]))
            if first == decided:                          # goes on from the batch before
                gone[run == 0] = True
            for at, key in {0: first, len(starts) - 1: last}.items():
                if key in shared:
                    keeper, holders = shared[key]
                    own = rows.none if keeper is None else (rows.ids == keeper) & ~rows.none
                    gone[run == at] = (holders >= least_docs) & ~own[run == at]
            if last not in shared and last != decided:
                if docs[-1] >= least_docs:
                    decided = last
                else:
                    waiting = table.slice(int(starts[-1])).combine_chunks()
                    gone[int(starts[-1]):] = False
            picked = table.filter(pa.array(gone)).select(["doc_id", "text_hash", "n_lines", "line"])
            yield from picked.to_batches()

    return work


def keep_bitmap(n_lines: int, dropped: Iterable[int]) -> bytes:
    """A bit for each line, 1 if it stays, compressed."""
    bits = np.ones(n_lines, np.uint8)
    bits[np.asarray(list(dropped), np.int64)] = 0
    return zlib.compress(np.packbits(bits).tobytes())


def kept_lines(n_lines: int, bitmap: bytes) -> np.ndarray:
    """Numbers of the lines that stay."""
    return np.flatnonzero(np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8), count=n_lines))


def line_bitmaps(docs: DataFrame, least_chars: int = LEAST_CHARS, least_docs: int = LEAST_DOCS) -> DataFrame:
    """doc_id, text_hash (xxhash64 of the text), n_lines and keep, for each document that loses lines.

    A line that at least ``least_docs`` documents hold stays only in the one with
    the largest doc_id, every time that it stands there.  Rows that share a
    doc_id are one document, and rows without one are together the smallest.
    Equal rows have one bitmap.
    """
    lines = hashed_lines(docs, least_chars)
    order = ["high", "low", F.desc_nulls_last("doc_id"), "text_hash", "line"]
    lines = saved(lines.repartitionByRange(*order).sortWithinPartitions(*order))
    ends = (lines.withColumn("part", F.spark_partition_id())
            .mapInArrow(_partition_ends, "part int, high long, low long, first long, last long, docs long"))
    shared = _shared_over_ends(ends.collect())               # at most two rows a partition
    kind = docs.schema["doc_id"].dataType.simpleString()
    gone = lines.mapInArrow(_dropped(shared, least_docs), f"doc_id {kind}, text_hash long, n_lines int, line int")
    places = gone.groupBy("doc_id", "text_hash").agg(F.first("n_lines").alias("n_lines"),
                                                     F.collect_set("line").alias("dropped"))

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            maps = [keep_bitmap(n.as_py(), d.as_py()) for n, d in zip(batch.column(2), batch.column(3))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(maps, pa.binary())],
                                             ["doc_id", "text_hash", "n_lines", "keep"])

    return places.mapInArrow(pack, f"doc_id {kind}, text_hash long, n_lines int, keep binary")


def without_shared_lines(docs: DataFrame, least_chars: int = LEAST_CHARS,
                         least_docs: int = LEAST_DOCS) -> DataFrame:
    """doc_id, n_lines, n_dropped and the remaining text of every row of ``docs``.

    A NULL or empty text is one empty line.  Other columns are not used.
    """
    maps = line_bitmaps(docs, least_chars, least_docs).select(F.col("doc_id").alias("_id"), "text_hash", "keep")
    texts = docs.select("doc_id", F.xxhash64("text").alias("_hash"), F.col("text").cast("binary").alias("text"))
    met = texts.join(maps, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_hash") == F.col("text_hash")), "left")
    kind = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, dropped, kept = [], [], []
            for text, keep in zip(batch.column(1), batch.column(2)):
                text, keep = text.as_py() or b"", keep.as_py()
                counts.append(text.count(b"\n") + 1)
                if keep is None:
                    dropped.append(0)
                    kept.append(text)
                else:
                    lines, stay = text.split(b"\n"), kept_lines(counts[-1], keep)
                    dropped.append(len(lines) - len(stay))
                    kept.append(b"\n".join([lines[i] for i in stay]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()),
                                              pa.array(dropped, pa.int64()), pa.array(kept, pa.binary())],
                                             ["doc_id", "n_lines", "n_dropped", "text"])

    cut_texts = met.select("doc_id", "text", "keep").mapInArrow(
        cut, f"doc_id {kind}, n_lines long, n_dropped long, text binary")
    return cut_texts.withColumn("text", F.col("text").cast("string"))
