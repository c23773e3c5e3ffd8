"""Best-fit packing of tokenised documents into fixed-length training sequences.

Documents are tokenised and end with a separator id; only those longer than a
sequence are cut.  The pieces' lengths (a few bytes a document, never the
tokens) are then dealt in random but repeatable order to packing tasks.  Each
task keeps a fixed number of sequences open, in a bitset keyed by free space:
one shift and one lowest-set-bit step find the sequence that a piece fills
best.  When no further sequence may be opened, the fullest one closes.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.llm.text import saved

SEQUENCE_TOKENS = 2048
OPEN_SEQUENCES = 1024
PIECES_PER_TASK = 100_000
STRETCH_PIECES = 1000          # pieces of a given order that may share sequences
SEPARATOR = b"\0\0\0\0"

#: The public split pattern of the byte-level vocabulary.
SPLIT = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
         r"""|\s+(?!\S)|\s+""")
VOCABULARY = "byte_bpe_50k.tiktoken"

TOKENIZER = "byte_bpe_50k.json"

_encoders: dict = {}


def encoder(folder: str) -> Callable[[str], np.ndarray]:
    """A function that gives a text's ids by the folder's tokenizer, built once a worker process.

    The rank file holds the same vocabulary as the tokenizer's own and gives the
    same ids several times faster.  Its split pattern fails on hundreds of
    thousands of blanks in a row; such a text goes to the tokenizer itself.
    """
    if folder not in _encoders:
        import tiktoken
        from tokenizers import Tokenizer

        with open(os.path.join(folder, VOCABULARY), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        tokenizer = Tokenizer.from_file(os.path.join(folder, TOKENIZER))
        special = {token.content: id for id, token in tokenizer.get_added_tokens_decoder().items()}
        fast = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, special_tokens=special,
                                 mergeable_ranks={t: r for t, r in ranks.items() if r not in special.values()})

        def encode(text: str) -> np.ndarray:
            try:
                return fast.encode_to_numpy(text, allowed_special="all")
            except ValueError:
                return np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

        _encoders[folder] = encode
    return _encoders[folder]


def cut(tokens: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of each piece; only the first may be shorter than the capacity."""
    first = (tokens - 1) % capacity + 1
    return [(0, first)] + [(at, capacity) for at in range(first, tokens, capacity)]


def token_pieces(docs: DataFrame, tokenizer_dir: str | None = None,
                 capacity: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Tokenise whole texts: doc_id, piece, start, length, ids_crc32 and, if asked, the ids.

    A NULL or empty text is the separator alone.  Repeated rows are kept, each
    with pieces of its own; a NULL doc_id stays NULL.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(folder)
        for batch in batches:
            rows, starts, lengths, numbers, sums, ids = [], [], [], [], [], []
            for row, text in enumerate(batch.column(1)):
                tokens = encode(text.as_py() or "").astype("<u4").tobytes()
                tokens += SEPARATOR
                for number, (start, length) in enumerate(cut(len(tokens) // 4, capacity)):
                    own = tokens[4 * start:4 * (start + length)]
                    rows.append(row)
                    numbers.append(number)
                    starts.append(start)
                    lengths.append(length)
                    sums.append(zlib.crc32(own))
                    if with_ids:
                        ids.append(np.frombuffer(own, "<u4").astype("i4"))
            out = {"doc_id": batch.column(0).take(pa.array(rows, pa.int64())),
                   "piece": pa.array(numbers, pa.int32()), "start": pa.array(starts, pa.int64()),
                   "length": pa.array(lengths, pa.int64()), "ids_crc32": pa.array(sums, pa.int64())}
            if with_ids:
                out["ids"] = pa.array(ids, pa.list_(pa.int32()))
            yield pa.RecordBatch.from_pydict(out)

    schema = f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long"
    return docs.select("doc_id", "text").mapInArrow(
        pieces, schema + (", ids array<int>" if with_ids else ""))


class OpenSequences:
    """Best fit over at most ``limit`` open sequences, kept by free space."""

    def __init__(self, capacity: int, limit: int) -> None:
        self.capacity, self.limit = capacity, limit
        self.spaces = 0                                # bit s: a sequence with s tokens free is open
        self.by_space: dict[int, list[int]] = {}
        self.count = self.started = 0

    def _take(self, space: int) -> int:
        same = self.by_space[space]
        if len(same) == 1:
            self.spaces ^= 1 << space
        self.count -= 1
        return same.pop()

    def place(self, length: int) -> tuple[int, int]:
        """(sequence, offset) for the next piece."""
        fitting = self.spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            if self.count == self.limit:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
            space, sequence = self.capacity, self.started
            self.started += 1
        left = space - length
        if left:
            self.by_space.setdefault(left, []).append(sequence)
            self.spaces |= 1 << left
            self.count += 1
        return sequence, self.capacity - space

    def close(self) -> None:
        """Let no later piece into the sequences that are open now."""
        self.by_space.clear()
        self.spaces = self.count = 0


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, open_limit: int = OPEN_SEQUENCES,
         pieces_per_task: int = PIECES_PER_TASK, order: Sequence[str] = (),
         stretch: int = STRETCH_PIECES) -> DataFrame:
    """Add sequence_id and offset to pieces; offsets in a sequence are gapless from 0.

    ``pieces`` must give the same rows when read again (see ``saved``).  They
    are dealt round-robin, so no repeated key can fill one task, and sorted by
    a hash: a retried task packs them alike.

    Columns named in ``order`` give the pieces a place each instead.  Every
    ``stretch`` pieces in a row are then packed by themselves, and the
    sequences of a later stretch have higher ids.
    """
    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        sequences, placed = OpenSequences(capacity, open_limit), 0
        for batch in batches:
            places = []
            for length in batch.column("length").to_pylist():
                if order and placed % stretch == 0:
                    sequences.close()
                places.append(sequences.place(length))
                placed += 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([first + s for s, _ in places], pa.int64()),
                 pa.array([at for _, at in places], pa.int64())], [*batch.schema.names, "sequence_id", "offset"])

    tasks = -(-pieces.count() // pieces_per_task) or 1
    if order:
        dealt = pieces.repartitionByRange(tasks, *order).sortWithinPartitions(*order)
    else:
        mixed = F.xxhash64("doc_id", "piece", "ids_crc32")
        dealt = pieces.repartition(tasks).sortWithinPartitions(mixed, "doc_id", "piece", "length")
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.mapInArrow(packed, f"{kinds}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenise and pack all documents; one row for each piece.  No documents, no rows."""
    return pack(saved(token_pieces(docs, tokenizer_dir)))


def pack_in_order(docs: DataFrame, place: Column, tokenizer_dir: str | None = None) -> DataFrame:
    """Like ``pack_documents``, but sequences follow the order of ``place``, which differs for all rows."""
    placed = docs.select(F.struct(place.alias("place"), "doc_id").alias("doc_id"), "text")
    pieces = saved(token_pieces(placed, tokenizer_dir)).select("doc_id.*", "piece", "start", "length", "ids_crc32")
    return pack(pieces, order=["place", "piece"]).drop("place")
