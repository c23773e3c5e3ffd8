"""Near-duplicate vectors by counting collisions of one-dimensional projections.

Two vectors of cosine c or more lie close on every line through the origin.
Each vector is projected on many random lines; on a line, a query's window
around its own value holds the vectors that collide with it.  A pair whose
number of collisions reaches a count that real neighbours almost always reach
is verified by its cosine in double precision.

To keep the sorted lines short at any corpus size, vectors first meet in
groups that share a label and the signs of some further projections, in as
many tables as the wanted recall needs.  A pair that several tables bring
together counts in the first of them only.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.llm.components import components
from tablesync.llm.text import saved
from tablesync.llm.tiles import compare_tiles, join_sets, tiled

LINES = 16
MISSED = 0.002                 # share of pairs at the least similarity that a step may miss
GROUP = 64                     # vectors that share a table's signs, on average
TILE = 1024
SEED = 42


def collision_rule(cosine: float, lines: int = LINES, missed: float = MISSED) -> tuple[float, int]:
    """(half window, least collisions) that pairs of at least ``cosine`` miss with at most ``missed``.

    On a Gaussian line, two unit vectors at distance d differ by a normal value
    of deviation d.  The window spans two deviations on each side.
    """
    half = 2 * math.sqrt(2 - 2 * cosine)
    hit = math.erf(2 / math.sqrt(2))
    below, least = 0.0, 0
    while below + (p := math.comb(lines, least) * hit ** least * (1 - hit) ** (lines - least)) <= missed:
        below += p
        least += 1
    return half, least


def sign_tables(rows: int, cosine: float, missed: float = MISSED) -> tuple[int, int]:
    """(signs, tables) for groups of about GROUP vectors and the wanted recall."""
    signs = max(1, min(62, math.ceil(math.log2(max(2, rows / GROUP)))))
    same = (1 - math.acos(cosine) / math.pi) ** signs
    return signs, max(1, math.ceil(math.log(missed) / math.log(1 - same)))


def collisions(values: np.ndarray, half: float) -> np.ndarray:
    """For each pair of rows, on how many lines (columns) one lies in the other's window."""
    count = len(values)
    counts = np.zeros(count * count, np.int16)
    for line in values.T:
        order = np.argsort(line, kind="stable")
        ordered = line[order]
        first = np.searchsorted(ordered, ordered - half, "left")
        sizes = np.searchsorted(ordered, ordered + half, "right") - first
        ask = np.repeat(np.arange(count), sizes)
        met = np.arange(len(ask)) - np.repeat(np.cumsum(sizes) - sizes - first, sizes)
        counts[order[ask] * count + order[met]] += 1          # a pair occurs once on a line
    return counts.reshape(count, count)


def usable(embedding: str = "embedding") -> str:
    """SQL condition: a non-NULL vector of finite components that is not all zero."""
    return (f"label IS NOT NULL AND size({embedding}) > 0 AND forall({embedding}, x -> x IS NOT NULL AND "
            f"NOT isnan(x) AND abs(x) < double('Infinity')) AND exists({embedding}, x -> x <> 0)")


def near_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """vec_id, n_links and component_id for every row of vec_id, embedding and label.

    Rows link when their labels are equal and their cosine is at least
    ``cosine``.  NULL labels, and vectors that are NULL, empty, zero or hold a
    NULL or non-finite component, link with nothing.  Vectors of different
    lengths never link.  Equal vectors are compared once and counted as often
    as they occur; a row with a NULL vec_id counts but names no component.
    """
    rows = saved(vectors.select("vec_id", "label", "embedding"))
    nodes = saved(rows.where(usable()).groupBy("label", "embedding")
                  .agg(F.count("*").alias("copies"), F.min("vec_id").alias("_least"))
                  .withColumn("node", F.monotonically_increasing_id()))
    half, least = collision_rule(cosine)
    signs, tables = sign_tables(nodes.count(), cosine)

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.array([len(v) for v in batch.column("embedding")])
            for length in np.unique(lengths):
                some = batch.filter(pa.array(lengths == length))
                x = some.column("embedding").flatten().to_numpy().astype(float).reshape(-1, length)
                x /= np.abs(x).max(axis=1, keepdims=True)
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                random = np.random.default_rng([SEED, int(length)])
                bits = x @ random.standard_normal((length, signs * tables)) > 0
                keys = bits.reshape(-1, tables, signs) @ (1 << np.arange(signs, dtype=np.int64))
                yield pa.RecordBatch.from_pydict({
                    "node": some.column("node"), "copies": some.column("copies"),
                    "label": some.column("label"), "size": pa.array(np.full(len(x), length, np.int32)),
                    "unit": pa.array(list(x)), "keys": pa.array(list(keys))})

    label = vectors.schema["label"].dataType.simpleString()
    projected = nodes.select("node", "copies", "label", "embedding").mapInArrow(
        project, f"node long, copies long, label {label}, size int, unit array<double>, keys array<long>")
    grouped = projected.select("*", F.posexplode("keys").alias("_table", "_signs"))
    group = ["label", "size", "_table", "_signs"]

    def compare(table: pa.Table, starts: np.ndarray) -> pa.RecordBatch:
        get = {name: table.column(name).to_numpy() for name in ("node", "copies", "_second", "_a", "_b", "_table")}
        links, roots = np.zeros(len(table), np.int64), np.arange(len(table))
        for at, end in zip(starts, [*starts[1:], len(table)]):
            part, size = table.slice(at, end - at), table.column("size")[at].as_py()
            x = part.column("unit").combine_chunks().flatten().to_numpy().reshape(-1, size)
            lines = np.random.default_rng([SEED + 1, size]).standard_normal((size, LINES))
            near = np.triu(collisions(x @ lines, half) >= least, 1)
            if get["_a"][at] != get["_b"][at]:
                second = get["_second"][at:end]
                near &= second[:, None] != second
            i, j = np.nonzero(near)
            true = np.einsum("ij,ij->i", x[i], x[j]) >= cosine
            i, j = i[true], j[true]
            keys = part.column("keys").combine_chunks().flatten().to_numpy().reshape(len(x), -1)
            join_sets(roots, at + i, at + j)
            first = ~(keys[i, :get["_table"][at]] == keys[j, :get["_table"][at]]).any(axis=1)
            i, j = at + i[first], at + j[first]
            np.add.at(links, i, get["copies"][j])
            np.add.at(links, j, get["copies"][i])
        moved = np.flatnonzero((links > 0) | (roots != np.arange(len(roots))))
        return pa.RecordBatch.from_pydict({"a": get["node"][moved], "b": get["node"][roots[moved]],
                                           "links": links[moved]})

    found = saved(compare_tiles(tiled(grouped, group, F.col("node"), TILE), group, compare,
                                "a long, b long, links long"))
    linked = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("_links"))
    sets = components(found).withColumnRenamed("root", "_root")
    known = nodes.join(linked, "node", "left").join(sets, "node", "left").select(
        "label", "embedding", "copies", "_least", F.coalesce("_links", F.lit(0)).alias("_links"),
        F.coalesce("_root", "node").alias("_root"))
    names = known.groupBy("_root").agg(F.min("_least").alias("_name"))
    named = known.join(names, "_root").select("label", "embedding", "_name",
                                              (F.col("copies") - 1 + F.col("_links")).alias("_links"))
    return rows.join(named, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("_links", F.lit(0)).alias("n_links"),
        F.coalesce("_name", "vec_id").alias("component_id"))
