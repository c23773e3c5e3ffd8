"""The stages run in order on small made-up documents and keep what is clean."""

import random

import corpus_pipeline


def test_stages_keep_clean_documents_once(spark, tmp_path):
    random.seed(12)
    words = ["".join(random.choices("etaoinshrdlu", k=random.randint(2, 8))) for _ in range(3000)]
    fresh = lambda n: " ".join(random.choices(words, k=n))
    shared = fresh(90)                                             # over 400 bytes
    texts = [fresh(random.randint(20, 200)) for _ in range(150)]
    texts += [texts[0], texts[1] + " end", "%%% | " * 40, "", None]
    texts += [f"{fresh(50)} {shared} {fresh(50)}" for _ in range(5)]
    rows = [(i, t, "en", f"s{i % 4}", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in range(0, 150, 2)], "doc_id long, quality int") \
        .write.parquet(f"{tmp_path}/labels.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, str(tmp_path))
        assert found.columns == docs.columns
        docs = spark.createDataFrame(found.collect(), docs.schema)
        kept.append({row.doc_id: row for row in docs.collect()})
    clean, single, cut, mixed = kept
    assert set(clean) == {*range(152), *range(155, 160)}
    assert set(single) == {*range(150), *range(155, 160)}
    assert [shared in cut[i].text for i in range(155, 160)] == [True] + [False] * 4
    assert all(row.n_chars == len(row.text) for row in cut.values()) and set(mixed) <= set(cut)
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {row.doc_id for row in packed.collect()} == set(mixed)


def test_repeated_passages_are_cut_from_51_words_on(spark, tmp_path):
    """However short the words are; 50 words stay, even where letters beside them agree as well."""
    random.seed(21)
    fresh = lambda n, size: " ".join("".join(random.choices("etaoinshrdlu", k=size)) for _ in range(n))
    for size in (1, 2, 5, 12):
        long, short = fresh(51, size), fresh(50, size)
        texts = [f"{fresh(30, 9)}{a} {passage} {b}{fresh(30, 9)}" for passage in (long, short)
                 for a, b in (("xy", "yx"), ("zy", "yz"))]
        docs = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)],
                                     "doc_id long, text string, n_chars long")
        kept = {row.doc_id: row.text for row in corpus_pipeline.repeated_passages(spark, docs, str(tmp_path)).collect()}
        assert [long in kept[0], long in kept[1], short in kept[2], short in kept[3]] == [True, False, True, True]


def test_sequences_follow_the_training_order(spark, tmp_path):
    order = random.Random(4).sample(range(3000), 3000)
    spark.createDataFrame([(i, "some words " * (i % 50)) for i in order], "doc_id long, text string") \
        .coalesce(3).write.parquet(f"{tmp_path}/ordered")
    docs = spark.read.parquet(f"{tmp_path}/ordered")
    packed = {row.doc_id: row.sequence_id for row in corpus_pipeline.packed_sequences(spark, docs, "").collect()}
    thirds = [[packed[i] for i in order[at:at + 1000]] for at in (0, 1000, 2000)]
    assert max(thirds[0]) < min(thirds[1]) and max(thirds[1]) < min(thirds[2])


def test_one_row_of_each_near_duplicate_class_stays(spark, tmp_path):
    """Also if rows are repeated, differ in their source only, or have no doc_id."""
    random.seed(8)
    texts = [" ".join("".join(random.choices("etaoinshrdlu", k=5)) for _ in range(80)) for _ in range(6)]
    rows = [(1, texts[0], "a")] * 3 + [(2, texts[1], "a"), (2, texts[1], "b"), (3, texts[1], "a")]
    rows += [(None, texts[2], "a")] * 2 + [(None, texts[2], None), (None, texts[3], "a"), (None, texts[4], "a")]
    rows += [(4, texts[4], "a"), (5, texts[5], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = corpus_pipeline.near_duplicates(spark, docs, str(tmp_path))
    assert found.columns == docs.columns
    kept = sorted((texts.index(row.text), row.doc_id) for row in found.collect())
    assert kept == [(0, 1), (1, 2), (2, None), (3, None), (4, 4), (5, 5)]
