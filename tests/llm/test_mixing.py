"""Targets, totals and the training order of a source mix."""

import random

import pytest
from pyspark.sql import functions as F

from tablesync.llm import queries
from tablesync.llm.mixing import curriculum, training_order
from tablesync.llm.text import word_count


def plain_targets(sizes: dict) -> dict:
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    left, open_ones, targets = 1.5 * sum(sizes.values()), set(names), {}
    while open_ones:
        total = sum(weights[s] for s in open_ones)
        full = {s for s in open_ones if left * weights[s] / total > 2 * sizes[s]}
        if not full:
            return targets | {s: left * weights[s] / total for s in open_ones}
        for s in full:
            targets[s] = 2 * sizes[s]
        left -= sum(2 * sizes[s] for s in full)
        open_ones -= full
    return targets


def made_up_docs(spark):
    random.seed(9)
    rows = [(i, "w " * random.choice((0, 3, 20, 90)), random.choice("aaaaabcdZé") if i % 17 else None, 7)
            for i in range(900)]
    return spark.createDataFrame(rows + [(5, None, "b", 7)] * 3, "doc_id long, text string, source string, target int")


def test_targets_and_uses(spark):
    docs = made_up_docs(spark)
    mixed = curriculum(docs, word_count(F.col("text"))).select("doc.doc_id", "doc.source", "size", "source_size",
                                                              "target", "taken", "positions").collect()
    assert len(mixed) == docs.count()
    sizes = {}
    for row in mixed:
        sizes[row.source] = sizes.get(row.source, 0) + row["size"]
    want = plain_targets(sizes)
    for source, target in want.items():
        own = [row for row in mixed if row.source == source]
        assert all(row.source_size == sizes[source] and row.target == pytest.approx(target) for row in own)
        assert abs(sum(row.taken for row in own) - target) <= 90
    for row in mixed:
        assert row.taken == len(row.positions) * row["size"] <= 2 * row["size"]
        assert all(0 <= at <= 1 for at in row.positions)


def test_order_follows_the_schedules_and_reruns_agree(spark):
    docs = made_up_docs(spark)
    first = training_order(curriculum(docs, word_count(F.col("text"))))
    assert first.columns == docs.columns
    rows = first.collect()
    half = len(rows) // 2
    early = [sum(len((r.text or "").split()) for r in part if r.source == "Z") for part in (rows[:half], rows[half:])]
    assert early[0] > early[1]                    # the first source's weight falls during training
    again = training_order(curriculum(docs.repartition(5), word_count(F.col("text")))).collect()
    assert [r.doc_id for r in rows if r.text] == [r.doc_id for r in again if r.text]


def test_the_mix_of_a_table_is_one_gapless_order(spark, tmp_path):
    made_up_docs(spark).write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.source_mix(spark, str(tmp_path)).collect()
    uses = sorted((place, at) for row in rows for place, at in zip(row.places, row.positions, strict=True))
    assert [place for place, _ in uses] == list(range(len(uses)))
    assert [at for _, at in uses] == sorted(at for _, at in uses)
    assert len(rows) == 903 and all(row.taken == len(row.places) * row["size"] for row in rows)


def test_empty_tables_and_sources_without_words(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    assert curriculum(empty, word_count(F.col("text"))).count() == 0
    silent = spark.createDataFrame([(1, None, "a"), (2, "", None)], empty.schema)
    assert [r.taken for r in curriculum(silent, word_count(F.col("text"))).collect()] == [0, 0]
