"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in few bits.

Equal fingerprints are one node.  Two fingerprints within the radius agree on
at least two of ``radius + 2`` bit ranges, so they meet in a group that shares
two ranges; no pair is missed.  Within a group, fingerprints are stored as bit
planes (one word holds a bit of 64 fingerprints).  Comparing one with 64 others
takes an exclusive-or a plane, carry-save counters add up the differences of
all 64 at once, and a block is abandoned as soon as all its distances exceed
the radius.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.llm.components import components
from tablesync.llm.text import lower_words_of, saved
from tablesync.llm.tiles import compare_tiles, join_sets, tiled

SEED = 42
SHINGLE = 3
RADIUS = 3
BITS = 64
FULL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """Majority of the bits of all shingles' XXH64, repeats included; 0 for a text without words."""
    words = lower_words_of(text)
    if not words:
        return 0
    joined, ends, at = b" ".join(words), [], -1
    for word in words:
        at += len(word) + 1
        ends.append(at)
    starts = [0, *(end + 1 for end in ends)]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts, ends[shingle - 1:] or ends[-1:])),
                         np.uint64)
    ones = np.zeros(BITS, np.int64)
    for part in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[part:part + 4096].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """doc_id and its fingerprint as a signed long."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(text.as_py(), shingle) for text in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(work, f"doc_id {kind}, fingerprint long")


def shared_ranges(radius: int) -> list[int]:
    """Masks (signed) of two bit ranges each, of which fingerprints within the radius share one."""
    cuts = [BITS * i // (radius + 2) for i in range(radius + 3)]
    ranges = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    masks = [a | b for a, b in combinations(ranges, 2)]
    return [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]


def planes_of(values: np.ndarray) -> np.ndarray:
    """Bit planes: bit i of word w of plane b is bit b of value 64 * w + i."""
    padded = np.zeros(-(-len(values) // BITS) * BITS, np.uint64)
    padded[:len(values)] = values
    return np.stack([np.packbits(((padded >> np.uint64(b)) & np.uint64(1)).astype(np.uint8),
                                 bitorder="little").view("<u8") for b in range(BITS)])


def within(planes: np.ndarray, values: np.ndarray, words: np.ndarray, lanes: np.ndarray,
           radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Of blocks (a value against the lanes of a word), those with a lane within the radius.

    Returns the blocks' places and the lanes that are near.
    """
    width = radius.bit_length()
    spare = (1 << width) - 1 - radius               # counters start so that radius + 1 overflows
    blocks = np.arange(len(values))
    counters = [np.full(len(values), FULL if spare >> i & 1 else 0, np.uint64) for i in range(width)]
    far = np.zeros(len(values), np.uint64)
    for bit in range(BITS):
        carry = planes[bit][words] ^ (np.uint64(0) - (values >> np.uint64(bit) & np.uint64(1)))
        for counter in counters:
            overflow = counter & carry
            counter ^= carry
            carry = overflow
        far |= carry
        if bit % 8 == 7:
            alive = (lanes & ~far) != 0
            if not alive.all():
                blocks, values, words, lanes, far = (x[alive] for x in (blocks, values, words, lanes, far))
                counters = [counter[alive] for counter in counters]
    return blocks, lanes & ~far


def linked(values: np.ndarray, starts: np.ndarray, second: np.ndarray, split: np.ndarray,
           radius: int, at_once: int = 1 << 15) -> np.ndarray:
    """Roots of the linked sets within tiles of fingerprints.

    ``starts`` are the tiles' first places; in a tile that compares two parts
    (``split``) only the first part's values meet those marked ``second``.
    """
    count = len(values)
    ends = np.append(starts[1:], count)
    tile = np.repeat(np.arange(len(starts)), ends - starts)
    firsts = np.add.reduceat((~second).astype(np.int64), starts) + starts          # first place of the second part
    low = np.where(split[tile], firsts[tile], np.arange(count) + 1)
    high = np.where(split[tile] & second, 0, ends[tile])
    asking = np.flatnonzero(low < high)
    low, high = low[asking], high[asking]
    planes, roots = planes_of(values), np.arange(count)
    sizes = (high - 1) // BITS - low // BITS + 1
    upto = np.cumsum(sizes)
    at = 0
    while at < len(asking):
        stop = max(at + 1, int(np.searchsorted(upto, (upto[at - 1] if at else 0) + at_once, "right")))
        size = sizes[at:stop]
        asks = np.repeat(np.arange(at, stop), size)
        words = low[asks] // BITS + np.arange(len(asks)) - np.repeat(np.cumsum(size) - size, size)
        below = np.clip(low[asks] - words * BITS, 0, BITS - 1).astype(np.uint64)
        above = np.clip((words + 1) * BITS - high[asks], 0, BITS - 1).astype(np.uint64)
        lanes = (FULL << below) & (FULL >> above)
        blocks, near = within(planes, values[asking[asks]], words, lanes, radius)
        hits = np.unpackbits(near.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        block, lane = np.nonzero(hits)
        join_sets(roots, asking[asks[blocks[block]]], words[blocks[block]] * BITS + lane)
        at = stop
    return roots


def near_links(nodes: DataFrame, radius: int = RADIUS) -> DataFrame:
    """(a, b) links that join all distinct ``fingerprint`` values within the radius."""
    masks = shared_ranges(radius)
    keys = F.array(*[F.struct(F.lit(i).alias("_range"), F.col("fingerprint").bitwiseAND(F.lit(mask))
                              .alias("_bits")) for i, mask in enumerate(masks)])
    grouped = nodes.select("fingerprint", F.explode(keys).alias("_k")).select("fingerprint", "_k.*")
    group = ["_range", "_bits"]

    def compare(table: pa.Table, starts: np.ndarray) -> pa.RecordBatch:
        values = table.column("fingerprint").to_numpy()
        split = (table.column("_a").to_numpy() != table.column("_b").to_numpy())[starts]
        roots = linked(values.view(np.uint64), starts, table.column("_second").to_numpy(), split, radius)
        moved = np.flatnonzero(roots != np.arange(len(roots)))
        return pa.RecordBatch.from_pydict({"a": values[moved], "b": values[roots[moved]]})

    return compare_tiles(tiled(grouped, group, F.col("fingerprint")), group, compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """doc_id, fingerprint (signed) and component_id, the smallest doc_id reachable by links.

    NULL and empty texts share fingerprint 0 and link like any others.  Rows
    with a NULL doc_id join their component but never name it.  Rows are kept
    as they are, repeats included.
    """
    marked = saved(fingerprints(docs, shingle))
    nodes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("_least"))
    linked_nodes = components(near_links(nodes.select("fingerprint"), radius))
    rooted = (nodes.join(linked_nodes, nodes.fingerprint == linked_nodes.node, "left")
              .select("fingerprint", "_least", F.coalesce("root", "fingerprint").alias("_root")))
    named = rooted.groupBy("_root").agg(F.min("_least").alias("component_id"))
    names = rooted.join(named, "_root").select("fingerprint", "component_id")
    return marked.join(names, "fingerprint").select("doc_id", "fingerprint", "component_id")
