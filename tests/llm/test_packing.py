"""Token pieces round-trip and sequences fill without gaps."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tablesync.llm.packing import OpenSequences, cut, pack_documents, token_pieces

WORDS = "alpha Bär it's 12 x7 <|endoftext|> über-  the, end.\n\n\tof".split(" ")


def made_up_texts(count: int) -> list[str]:
    random.seed(3)
    return [" ".join(random.choices(WORDS, k=random.choice((1, 40, 700, 3000)))) for _ in range(count)]


def test_pieces_hold_the_tokenizer_s_ids_and_pack_gaplessly(spark):
    texts = [None, "", "   ", " " * 1_000_000 + "x", "a" + "\n" * 1_000_000, *made_up_texts(60)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, piece string")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {i: np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [0], "<u4") for i, t in enumerate(texts)}
    places, lengths = defaultdict(list), defaultdict(int)
    for row in pack_documents(docs).collect():
        own = ids[row.doc_id][row.start:row.start + row.length]
        assert len(own) == row.length and zlib.crc32(own.tobytes()) == row.ids_crc32
        assert row.length == 2048 or row.piece == 0
        places[row.sequence_id].append((row.offset, row.length))
        lengths[row.doc_id] += row.length
    assert lengths == {i: len(x) for i, x in ids.items()}
    for parts in places.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048


def test_ids_come_with_the_pieces_when_asked(spark):
    docs = spark.createDataFrame([(1, "one two three")], "doc_id int, text string")
    row = token_pieces(docs, capacity=2, with_ids=True).orderBy("piece").collect()
    assert [r.length for r in row] == [len(r.ids) for r in row] and row[-1].ids[-1] == 0


def test_cut_leaves_only_the_first_piece_short():
    assert cut(5, 2) == [(0, 1), (1, 2), (3, 2)]
    assert cut(4, 2) == [(0, 2), (2, 2)]
    assert cut(1, 2) == [(0, 1)]


def test_best_fit_takes_the_tightest_space_and_closes_the_fullest():
    open_ones = OpenSequences(10, 2)
    assert [open_ones.place(n) for n in (6, 7, 3, 4)] == [(0, 0), (1, 0), (1, 7), (0, 6)]
    assert [open_ones.place(n) for n in (9, 6, 5, 1)] == [(2, 0), (3, 0), (4, 0), (3, 6)]


def test_random_lengths_waste_little():
    random.seed(1)
    sizes = [random.randint(1, 2048) for _ in range(20000)]
    packer = OpenSequences(2048, 1024)
    used = {packer.place(size)[0] for size in sizes}
    assert len(used) * 2048 < 1.02 * sum(sizes)


def test_no_documents_give_no_rows(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
