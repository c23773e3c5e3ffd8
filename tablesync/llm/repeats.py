"""Find and remove long passages that repeat anywhere in a corpus, byte for byte.

A suffix array of the whole corpus would need one global sort of every byte
position.  Instead, suffixes are dealt into buckets that are sorted apart:

1. Each window of the least length belongs to the rarest-looking 64-byte string
   in it (its anchor, a content-defined minimum).  Equal windows have equal
   anchors at equal distances, wherever they occur.  Neighbouring windows with
   their anchor at one place form a region, so no window is in a region twice.
2. Anchors that occur once cannot lie in a repeat, which drops most text.
   Regions with equal digests repeat as a whole and are compared once.
3. The different regions of an anchor meet in one bucket, where their suffixes
   are sorted, equal ones by position.  A suffix's longest previous factor is
   the longer match with the nearest smaller positions before and after it in
   that order.  It reaches the least length exactly when the suffix before it
   agrees that far, as equal suffixes stand in order of position.
4. An anchor with many regions is split by the distance to it.  Where that would
   leave single windows, they are sorted by their hash in place of their bytes.

So every repeat is found, and each window knows whether an earlier copy exists.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.llm.text import saved

LENGTH = 400
ANCHOR = 64
CHUNK = 1 << 17                # window starts that are hashed at a time
PLACE_BITS = np.uint64(20)
PLACES = np.uint64((1 << 20) - 1)
BUCKET = 256                   # regions of an anchor in a bucket, before it is split
SINGLE = -1                    # the part of windows that are sorted by hash
ODD1, ODD2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
SHIFT = np.uint64(29)


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left * ODD2) ^ ((right >> SHIFT) + right * ODD1)


def window_hashes(data: np.ndarray, anchor: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all strings of ``anchor`` (a power of two) and of ``length`` bytes, by doubling."""
    hashes, size, anchors = data.astype(np.uint64) * ODD1 + np.uint64(1), 1, None
    while True:
        if size == anchor:
            anchors = hashes
        if 2 * size > length:
            break
        hashes = _joined(hashes[:-size], hashes[size:])
        size *= 2
    rest = length - size
    return anchors, _joined(hashes[:-rest], hashes[rest:]) if rest else hashes


def anchors_of(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` hashes the least one, with its first place in the low bits."""
    keys = ((hashes ^ hashes >> np.uint64(32)) * ODD1 & ~PLACES) | np.arange(len(hashes), dtype=np.uint64)
    padded = np.concatenate([keys, np.full(-len(keys) % width, ~np.uint64(0))]).reshape(-1, width)
    before = np.minimum.accumulate(padded, axis=1).ravel()
    after = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(keys) - width + 1
    return np.minimum(after[:count], before[width - 1:width - 1 + count])


def regions_of(text: bytes, length: int = LENGTH) -> Iterator[tuple[np.ndarray, ...]]:
    """(start, windows, anchor, digest, copies) arrays of a text's regions; none if it is too short.

    Text that repeats with a short period gives equal regions in a row, which count as copies of the first.
    """
    data = np.frombuffer(text, np.uint8)
    for at in range(0, len(data) - length + 1, CHUNK):
        anchors, windows = window_hashes(data[at:at + CHUNK + length - 1], ANCHOR, length)
        places = anchors_of(anchors, length - ANCHOR + 1)
        starts = np.flatnonzero(np.concatenate([[True], places[1:] != places[:-1]]))
        ends = np.append(starts[1:], len(places))
        sums = np.concatenate([[np.uint64(0)], np.cumsum((windows ^ windows >> SHIFT) * ODD1)])
        found = np.stack([ends - starts, (places[starts] >> PLACE_BITS).view(np.int64),
                          (sums[ends] - sums[starts]).view(np.int64)])
        new = np.flatnonzero(np.concatenate([[True], (found[:, 1:] != found[:, :-1]).any(axis=0)]))
        yield at + starts[new], *found[:, new], np.diff(np.append(new, len(starts)))


def text_regions(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """doc_id, _text (a hash of the text), start, windows, anchor, digest and copies of all regions."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for row, text in enumerate(batch.column(2)):
                for part in regions_of((text.as_py() or "").encode(), length):
                    found.append(part)
                    rows.append(np.full(len(part[0]), row))
            if rows:
                of = pa.array(np.concatenate(rows))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(of), batch.column(1).take(of),
                     *(pa.array(np.concatenate(part)) for part in zip(*found))],
                    ["doc_id", "_text", "start", "windows", "anchor", "digest", "copies"])

    return docs.select("doc_id", F.xxhash64("text").alias("_text"), "text").mapInArrow(
        work, f"doc_id {kind}, _text long, start long, windows long, anchor long, digest long, "
        "copies long")


def earlier_copies(texts: list[bytes], length: int) -> list[np.ndarray]:
    """For each text's windows: 2 if an equal one stands earlier, 1 if only later, else 0.

    ``texts`` come in order of position.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    counts = np.array([len(text) - length + 1 for text in texts])
    ends = np.cumsum(counts)
    starts = np.arange(ends[-1]) + np.repeat(np.arange(len(texts)) * (length - 1), counts)
    suffixes = np.lib.stride_tricks.sliding_window_view(data, length)[starts].view(f"V{length}").ravel()
    order = np.argsort(suffixes, kind="stable")
    reaches = np.zeros(len(order) + 1, bool)
    for at in range(1, len(order), 4096):                      # in parts, as each side is a copy
        own = order[at:at + 4096]
        reaches[at:at + len(own)] = suffixes[own] == suffixes[order[at - 1:at - 1 + len(own)]]
    found = np.empty(len(order), np.int8)
    found[order] = np.where(reaches[:-1], 2, reaches[1:])
    return np.split(found, ends[:-1])


def runs(states: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(start, length, state) of the runs of equal states other than 0."""
    cuts = np.flatnonzero(np.diff(states)) + 1
    for a, b in zip([0, *cuts], [*cuts, len(states)]):
        if states[a]:
            yield int(a), int(b - a), int(states[a])


def repeated_windows(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """doc_id, _text and start, windows, earlier: all runs of windows that occur more than once."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    regions = text_regions(docs, length)
    common = regions.groupBy("anchor").agg(F.sum("copies").alias("_n")).where("_n > 1").select("anchor")
    regions = saved(regions.join(common, "anchor"))
    place = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "_text", "start")
    kinds = saved(regions.groupBy("anchor", "digest", "windows")
                  .agg(F.sum("copies").alias("_n"), F.min(place).alias("_first")))
    ahead = F.when(place == F.col("_first"), F.col("windows")).otherwise(0)     # of the first copy of all
    whole = (regions.join(kinds.where("_n > 1"), ["anchor", "digest", "windows"])
             .select("doc_id", "_text", F.explode(F.array(
                 F.struct("start", ahead.alias("windows"), F.lit(False).alias("earlier")),
                 F.struct((F.col("start") + ahead).alias("start"),
                          (F.col("windows") * F.col("copies") - ahead).alias("windows"),
                          F.lit(True).alias("earlier")))).alias("run"))
             .select("doc_id", "_text", "run.*").where("windows > 0"))

    several = saved(kinds.groupBy("anchor").agg(F.count("*").alias("_kinds")).where("_kinds > 1")
                    .select("anchor", F.ceil(F.col("_kinds") / BUCKET).alias("_parts")))
    wanted = (kinds.join(several, "anchor")
              .groupBy(F.col("_first.doc_id").alias("doc_id"), F.col("_first._text").alias("_text"))
              .agg(F.collect_list(F.struct("anchor", "_first.start", "windows", "_parts")).alias("_wanted")))

    def cut_out(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 64):            # pieces of a few texts at a time
                yield pieces_of(batch.slice(at, 64))

    def pieces_of(batch: pa.RecordBatch) -> pa.RecordBatch:
        width = length - ANCHOR + 1
        out = {name: [] for name in ("row", "anchor", "part", "start", "bytes")}
        ids, hashed, before = batch.column(0).to_pylist(), batch.column(1).to_pylist(), None
        for row, (text, wanted) in enumerate(zip(batch.column(2), batch.column(3))):
            if before == (before := (ids[row], hashed[row])):  # a repeated row; the join puts them side by side
                continue
            text = text.as_py().encode()
            for item in wanted.as_py():
                start, end = item["start"], item["start"] + item["windows"]
                own, cuts = text[start:end + length - 1], [(0, 0, item["windows"])]
                if item["_parts"] > 1:
                    hashes, windows = window_hashes(np.frombuffer(own, np.uint8), ANCHOR, length)
                    if item["_parts"] > width:
                        for at, value in enumerate(windows.view(np.int64).tolist()):
                            for name, value in zip(out, (row, value, SINGLE, start + at, b"")):
                                out[name].append(value)
                        continue
                    distance = int(anchors_of(hashes, width)[0] & PLACES) - np.arange(end - start)
                    cuts = [(part - 1, at, at + size) for at, size, part in
                            runs(distance * item["_parts"] // width + 1)]
                for part, a, b in cuts:
                    for name, value in zip(out, (row, item["anchor"], part, start + a,
                                                 own[a:b + length - 1])):
                        out[name].append(value)
        of = pa.array(out.pop("row"), pa.int64())
        return pa.RecordBatch.from_arrays(
            [batch.column(0).take(of), batch.column(1).take(of), pa.array(out["anchor"], pa.int64()),
             pa.array(out["part"], pa.int64()), pa.array(out["start"], pa.int64()),
             pa.array(out["bytes"], pa.binary())], ["doc_id", "_text", "anchor", "part", "start", "bytes"])

    keyed = docs.select("doc_id", F.xxhash64("text").alias("_text"), "text")
    pieces = (keyed.alias("d").join(wanted.alias("w"), (F.col("d._text") == F.col("w._text"))
                                    & F.col("d.doc_id").eqNullSafe(F.col("w.doc_id")))
              .select("d.doc_id", "d._text", "text", "_wanted")
              .mapInArrow(cut_out, f"doc_id {kind}, _text long, anchor long, part long, start long, bytes binary"))

    def sort_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_buckets(batches):
            if rows[0]["part"] == SINGLE:
                keys = np.array([row["anchor"] for row in rows])
                same = np.concatenate([[False], keys[1:] == keys[:-1], [False]])
                found = np.where(same[:-1], 2, same[1:])[:, None]
            else:
                found = earlier_copies([row["bytes"] for row in rows], length)
            out = [{"doc_id": row["doc_id"], "_text": row["_text"], "start": row["start"] + at,
                    "windows": size, "earlier": state == 2}
                   for row, states in zip(rows, found) for at, size, state in runs(states)]
            yield pa.RecordBatch.from_pylist(out, schema=schema)

    schema = pa.schema([("doc_id", {"bigint": pa.int64(), "int": pa.int32()}.get(kind, pa.string())),
                        ("_text", pa.int64()), ("start", pa.int64()), ("windows", pa.int64()),
                        ("earlier", pa.bool_())])
    order = [F.col("part") != SINGLE, F.col("anchor"), F.col("part"), F.col("doc_id").asc_nulls_last(), F.col("_text"), F.col("start")]
    partly = (pieces.repartition("anchor", "part").sortWithinPartitions(*order)
              .mapInArrow(sort_buckets, f"doc_id {kind}, _text long, start long, windows long, earlier boolean"))
    return whole.unionByName(partly)


def whole_buckets(batches: Iterable[pa.RecordBatch], at_once: int = 1 << 17) -> Iterator[list[dict]]:
    """Rows of whole buckets, until they hold about ``at_once`` bytes, each place once.

    Windows that are sorted by hash come apart from others and may be cut anywhere: the last
    one is given again with those that follow it, so every one meets its neighbours.
    """
    held, size, key, place = [], 0, None, None
    for batch in batches:
        for row in batch.to_pylist():
            if place == (place := tuple(row[name] for name in ("anchor", "part", "doc_id", "_text", "start"))):
                continue
            now, single = (row["anchor"], row["part"]), row["part"] == SINGLE
            if held and single != (key[1] == SINGLE) or size >= at_once and (single or now != key):
                yield held
                held, size = held[-1:] if single else [], 0
            held.append(row)
            size += len(row["bytes"]) or 64
            key = now
    if held:
        yield held


def whole_words(text: bytes, start: int, end: int) -> int:
    """Number of words that lie between two places of a text; a word cut in half there does not count."""
    halved = sum(0 < at < len(text) and not (text[at - 1:at].isspace() or text[at:at + 1].isspace())
                 for at in (start, end))
    return len(text[start:end].split()) - halved


def passages(starts: list[int], windows: list[int], length: int) -> list[tuple[int, int]]:
    """(start, end) of the bytes under window runs; runs that follow each other are one passage."""
    joined: list[tuple[int, int]] = []
    for start, count in sorted(zip(starts, windows)):
        if joined and start <= joined[-1][1]:
            joined[-1] = joined[-1][0], max(joined[-1][1], start + count)
        else:
            joined.append((start, start + count))
    return [(start, end + length - 1) for start, end in joined]


def has_short_words(text: bytes, words: int, length: int) -> bool:
    """Whether any ``words`` words in a row take fewer than ``length`` bytes."""
    data = np.frombuffer(b" " + text + b" ", np.uint8)
    space = (data == 32) | (data >= 9) & (data <= 13)
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    return bool((ends[words - 1:] - starts[:max(0, len(starts) - words + 1)] < length).any())


def kept_parts(text: bytes, cuts: list[tuple[int, int]]) -> tuple[list[bytes], int]:
    """What is left of a text without the bytes from each start to its end, and the number of gaps."""
    kept, at, gaps, last = [], 0, 0, -1
    for start, end in sorted(cuts):
        if start > last:
            kept.append(text[at:start])
            gaps += 1
        at = last = max(last, end)
    kept.append(text[at:])
    return kept, gaps


def without_repeats(docs: DataFrame, keep_first: bool = True, length: int = LENGTH,
                    words: int = 0) -> DataFrame:
    """Every row with its text freed of repeats, and n_bytes, n_removed, n_spans, kept_sha256.

    Texts are judged as UTF-8 bytes; NULL is empty, and matches never cross
    documents.  With ``keep_first`` the first copy (by doc_id, NULL last, then
    place) stays, otherwise all copies go.  A character cut in half at the edge
    of a repeat is dropped from ``kept``; the digest covers the exact bytes.
    Rows with equal doc_id and text are alike in the result.

    With ``words`` a repeat goes if it has that many words, in however few
    bytes.  Repeats below ``length`` are then searched for only among texts
    whose words are short enough somewhere, as shorter windows cost more.
    """
    found = repeated_windows(docs, length).withColumn("length", F.lit(length))
    least = 2 * words - 1                                      # bytes of one-letter words and the spaces between
    if 0 < least < length:
        @F.arrow_udf("boolean")
        def short_words(texts: pa.Array) -> pa.Array:
            return pa.array([has_short_words((text.as_py() or "").encode(), words, length) for text in texts],
                            pa.bool_())

        some = repeated_windows(docs.where(short_words("text")), least)
        found = found.unionByName(some.withColumn("length", F.lit(least)))
    found = (found.where("earlier") if keep_first else found).groupBy("doc_id", "_text").agg(
        F.collect_list(F.struct("start", "windows", "length")).alias("_cuts"))

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {name: [] for name in ("kept", "n_bytes", "n_removed", "n_spans", "kept_sha256")}
            for text, cuts in zip(batch.column(1), batch.column(2)):
                text, cuts = (text.as_py() or "").encode(), cuts.as_py() or []
                gone = []
                for size in {c["length"] for c in cuts}:
                    own = [c for c in cuts if c["length"] == size]
                    gone += passages([c["start"] for c in own], [c["windows"] for c in own], size)
                if words:
                    gone = [(start, end) for start, end in gone if whole_words(text, start, end) >= words]
                parts, gaps = kept_parts(text, gone)
                kept = b"".join(parts)
                readable = b"".join(parts).decode("utf-8", "ignore") if gaps else text.decode()
                for name, value in zip(out, (readable, len(text), len(text) - len(kept), gaps,
                                             hashlib.sha256(kept).hexdigest())):
                    out[name].append(value)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(out["kept"], pa.string()), pa.array(out["n_bytes"], pa.int64()),
                 pa.array(out["n_removed"], pa.int64()), pa.array(out["n_spans"], pa.int64()),
                 pa.array(out["kept_sha256"], pa.string())], ["doc", *out])

    keyed = docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("doc"), "doc_id", "text",
                        F.xxhash64("text").alias("_text"))
    matched = keyed.alias("d").join(found.alias("f"), (F.col("d._text") == F.col("f._text"))
                                    & F.col("d.doc_id").eqNullSafe(F.col("f.doc_id")), "left")
    kind = keyed.schema["doc"].dataType.simpleString()
    return matched.select("d.doc", "d.text", "f._cuts").mapInArrow(
        work, f"doc {kind}, kept string, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
