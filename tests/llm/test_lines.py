"""Shared lines against a plain count."""

import random
from collections import defaultdict

from tablesync.llm import lines

BLANKS = " \t\n\v\f\r"


def plain(rows: list[tuple], least_chars: int = 20, least_docs: int = 3) -> list[tuple]:
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    key = lambda line: line.strip(BLANKS).translate(lower)
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)
    out = []
    for doc, text in rows:
        old, new = (text or "").split("\n"), []
        for line in old:
            held = holders[key(line)]
            largest = max(held, key=lambda d: (d is not None, d or 0))
            if len(key(line)) < least_chars or len(held) < least_docs or doc == largest:
                new.append(line)
        out.append((doc, len(old), len(old) - len(new), "\n".join(new)))
    return sorted(out, key=str)


def made_up_rows() -> list[tuple]:
    random.seed(3)
    pool = [f"a made-up line with the number {i} in it" for i in range(40)]
    pool += ["é" * 19, "é" * 20, "ß" * 21, "x" * 19, "x" * 20, "", "   ", "\r", "Ä" + "y" * 30, "ä" + "y" * 30]
    rows = []
    for doc in range(300):
        own = [random.choice((str, str.upper))(random.choice(pool)) for _ in range(random.randrange(12))]
        own = [random.choice(("", " ", "\t")) + line + random.choice(("", "\r", " \v")) for line in own]
        own += [f"only document {doc} has this line"] * random.randrange(3)
        own += ["a very common line, found in most documents"] * random.choice((1, 1, 2, 40))
        rows.append((doc if doc % 60 else None, "\n".join(own)))
    return rows + [(7, rows[7][1]), (8, "x" * 20), (900, None), (901, ""), (902, "\n\n"), (None, pool[0])]


def found(spark, rows, parts=1):
    frame = spark.createDataFrame([(*row, "k") for row in rows], "doc_id long, text string, keep string")
    return sorted([tuple(r) for r in lines.without_shared_lines(frame.repartition(parts)).collect()], key=str)


def test_shared_lines_stay_in_one_document(spark):
    rows = made_up_rows()
    assert found(spark, rows) == plain(rows)


def test_common_line_reaches_over_many_partitions(spark):
    """Small batches and more partitions: groups go on over the ends of both."""
    old = {name: spark.conf.get(name) for name in (
        "spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled", "spark.sql.execution.arrow.maxRecordsPerBatch")}
    try:
        for name, value in zip(old, ("37", "false", "7")):
            spark.conf.set(name, value)
        rows = made_up_rows()
        assert found(spark, rows, 5) == plain(rows)
    finally:
        for name, value in old.items():
            spark.conf.set(name, value)


def test_no_documents(spark):
    assert found(spark, []) == []


def test_bitmap_round_trip():
    for n, gone in ((1, []), (1, [0]), (8, [7]), (100_000, range(3, 100_000, 7))):
        stay = lines.kept_lines(n, lines.keep_bitmap(n, gone))
        assert sorted(set(range(n)) - set(gone)) == stay.tolist()
    assert len(lines.keep_bitmap(100_000, [])) < 100
