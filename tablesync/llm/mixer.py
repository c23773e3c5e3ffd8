"""A logistic mixing model over the bits of words, computed on whole arrays at once.

Each byte is coded by a prefix code that depends on the byte before it, so a
word is a short sequence of bits, the last of which code the space behind it.
Several predictors guess the next one, each from hashed counts of the bits that
followed its own context: the last few bytes of the word, or the word so far.
No context reaches across a space, so a word costs the same bits wherever it stands.  The guesses
are added up as log odds.  Their weights are chosen by a gate, namely how far
into its word a byte stands and which of the longer contexts are known, and a
last table refines the sum by how often bits came true at that gate and strength.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np

ORDERS = (3, 5)                           # bytes before, besides the word so far
CONTEXTS = len(ORDERS) + 1
TABLE_BITS = 21
SLOTS = 1 << TABLE_BITS
PLACES = 12                               # places in a word that have gates of their own
GATES = 4 * PLACES                        # by place, and by which of the last two contexts are known
STEPS = 64                                # strengths at which the last table refines, from -8 to 8
BYTES_AT_ONCE = 1 << 14
LANES = 256                               # places of a text that are learned side by side
FACTOR = 0x9E3779B1                       # odd, so it has an inverse modulo 2 ** 32
INVERSE = pow(FACTOR, -1, 1 << 32)
RATE, REFINING_RATE = 0.001, 0.01         # how far one outcome moves the weights and the last table
SPACE = 32                                # stands between words


def _powers(base: int) -> np.ndarray:
    steps = np.full(BYTES_AT_ONCE + 1, base, np.uint32)
    steps[0] = 1
    return np.multiply.accumulate(steps, dtype=np.uint32)


POWERS, INVERSES = _powers(FACTOR), _powers(INVERSE)


def huffman(counts: np.ndarray) -> list[list[tuple[int, int]]]:
    """The (node, bit) steps to each byte in a Huffman tree."""
    heap = [(int(count) + 1, byte, byte) for byte, count in enumerate(counts)]
    heapq.heapify(heap)
    parent = {}
    for node in range(256, 511):
        (a, _, left), (b, _, right) = heapq.heappop(heap), heapq.heappop(heap)
        parent[left], parent[right] = (node, 0), (node, 1)
        heapq.heappush(heap, (a + b, node, node))
    paths = []
    for at in range(256):
        path = []
        while at in parent:
            path.append(parent[at])
            at = parent[at][0]
        paths.append(path[::-1])
    return paths


def pairs_of(data: np.ndarray, at: int, stop: int) -> np.ndarray:
    """Each byte from ``at`` to ``stop`` together with the one before it (0 before the text)."""
    pairs = data[at:stop].astype(np.int32)
    pairs[1:] += data[at:stop - 1].astype(np.int32) << 8
    if at:
        pairs[:1] += int(data[at - 1]) << 8
    return pairs


class ByteCode:
    """A Huffman code after each byte: the tree node and the bit of each step, pair after pair."""

    def __init__(self, counts: np.ndarray) -> None:
        """``counts[before, byte]`` holds how often the bytes follow each other."""
        paths = [path for row in counts for path in huffman(row)]
        self.lengths = np.array([len(path) for path in paths])
        self.starts = np.cumsum(self.lengths) - self.lengths
        steps = np.array([step for path in paths for step in path], np.uint32)
        self.nodes, self.bits = steps[:, 0] * np.uint32(0x85EBCA6B), steps[:, 1].astype(bool)


def contexts_of(own: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """A hash of each context of every byte, and its place in the word; zeros stand before a word."""
    count = len(own)
    places = np.arange(count)
    first = np.maximum.accumulate(np.concatenate([[0], np.where(own[:-1] == SPACE, places[1:], 0)]))
    inside = places - first
    own = own.astype(np.uint32) + np.uint32(1)
    hashes, rolled = [], np.zeros(count, np.uint32)
    for back in range(1, max(ORDERS) + 1):
        rolled[back:] += own[:-back] * (inside[back:] >= back)
        rolled *= np.uint32(FACTOR)
        rolled ^= rolled >> np.uint32(15)
        if back in ORDERS:
            hashes.append(rolled + np.uint32(back))
    # The word so far: a difference of running sums, shifted to the word's start.
    sums = np.concatenate([np.zeros(1, np.uint32), np.cumsum(own * POWERS[:count], dtype=np.uint32)])[:-1]
    word = (sums - sums[first]) * INVERSES[first]
    hashes.append((word ^ word >> np.uint32(15)) * np.uint32(FACTOR))
    return hashes, np.minimum(inside, PLACES - 1)


def decisions(text: bytes, code: ByteCode) -> Iterator[tuple[list[np.ndarray], np.ndarray, np.ndarray]]:
    """(table slots by context, places in words, bits) of a text, a part at a time, cut between words if possible."""
    data = np.frombuffer(text, np.uint8)
    at = 0
    while at < len(data):
        stop = min(len(data), at + BYTES_AT_ONCE)
        if stop < len(data):
            stop = text.rfind(b" ", at, stop) + 1 or stop
        own = pairs_of(data, at, stop)
        lengths = code.lengths[own]
        hashes, places = contexts_of(data[at:stop])
        step = np.repeat(code.starts[own] - np.cumsum(lengths) + lengths, lengths)
        step += np.arange(len(step))
        nodes, slots = code.nodes[step], []
        for hashed in hashes:
            mixed = np.repeat(hashed, lengths)
            mixed ^= nodes
            mixed *= np.uint32(FACTOR)
            mixed >>= np.uint32(32 - TABLE_BITS)
            slots.append(mixed.astype(np.intp))
        yield slots, np.repeat(places, lengths), code.bits[step]
        at = stop


def log_odds(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """What counts of zeros and ones say about the next bit; nothing (0) where none was seen."""
    return np.log((ones + np.float32(0.1)) / (zeros + np.float32(0.1))).astype(np.float32)


class Mixer:
    """Log odds of every slot, weights by gate, and the refining table."""

    def __init__(self, code: ByteCode, counts: np.ndarray | None = None) -> None:
        """``counts[context, bit]`` holds how often the bit was seen at each slot; scoring needs them."""
        self.code = code
        self.weights = np.full((CONTEXTS, GATES), 0.4, np.float32)
        self.refined = np.tile(np.linspace(-8, 8, STEPS, dtype=np.float32), GATES)
        if counts is not None:
            self.know(counts)

    def know(self, counts: np.ndarray) -> None:
        """Take the log odds from these counts; what was learned about trusting them stays."""
        self.odds = log_odds(counts[:, 0], counts[:, 1])

    def __getstate__(self) -> dict:
        """Travels with the log odds in half precision, which halves the table."""
        return self.__dict__ | {"odds": self.odds.astype(np.float16)}

    def __setstate__(self, state: dict) -> None:
        self.__dict__ |= state | {"odds": state["odds"].astype(np.float32)}

    def mix(self, odds: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(gates, mixed log odds, cells of the refining table) from the log odds by context."""
        gates = 4 * places + 2 * (odds[-1] != 0) + (odds[-2] != 0)
        mixed = sum(weights[gates] * guess for weights, guess in zip(self.weights, odds))
        strength = (np.clip(mixed, -8, 8) + np.float32(8)) * np.float32((STEPS - 1) / 16) + np.float32(0.5)
        return gates, mixed, gates * STEPS + strength.astype(np.int32)

    def state(self) -> np.ndarray:
        """The weights and the refining table as one array."""
        return np.concatenate([self.weights.ravel(), self.refined]).astype(float)

    def restore(self, state: np.ndarray) -> None:
        """Take over a state or a mean of states."""
        cut = CONTEXTS * GATES
        self.weights = state[:cut].reshape(CONTEXTS, GATES).astype(np.float32)
        self.refined = state[cut:].astype(np.float32)

    def learn(self, text: bytes, counts: np.ndarray) -> None:
        """Go through the text bit by bit: predict from ``counts`` so far, then learn from the outcome.

        Each outcome moves the weights and the refining table against their errors
        and is added to the counts before the next bit is predicted.  A part of the
        text is read at up to LANES evenly spaced places at once.
        """
        flat = counts.reshape(-1)                                  # a view: [context, bit, slot]
        tables = np.arange(CONTEXTS)[:, None]
        for slots, places, bits in decisions(text, self.code):
            steps = -(-len(bits) // LANES)
            cells_of = np.stack(slots) + tables * (2 * SLOTS)
            for at in range(steps):
                own, bit = cells_of[:, at::steps], bits[at::steps]
                odds = log_odds(flat[own], flat[own + SLOTS])
                gates, mixed, cells = self.mix(odds, places[at::steps])
                error = bit - 1 / (1 + np.exp(-mixed))
                moved = np.bincount((gates + tables * GATES).ravel(), (error * odds).ravel(), CONTEXTS * GATES)
                self.weights += (RATE * moved).reshape(CONTEXTS, GATES).astype(np.float32)
                error = bit - 1 / (1 + np.exp(-self.refined[cells]))
                np.add.at(self.refined, cells, (REFINING_RATE * error).astype(np.float32))
                np.add.at(flat, own + bit * SLOTS, np.uint32(1))

    def bits_of(self, text: bytes) -> np.ndarray:
        """Bits that the model needs for each byte of the text."""
        costs = []
        for slots, places, bits in decisions(text, self.code):
            _, mixed, cells = self.mix([table[slot] for table, slot in zip(self.odds, slots)], places)
            odds = (mixed + self.refined[cells]) / 2
            costs.append(np.log2(1 + np.exp(np.where(bits, -odds, odds))))
        lengths = self.code.lengths[pairs_of(np.frombuffer(text, np.uint8), 0, len(text))]
        return np.add.reduceat(np.concatenate(costs).astype(float), np.cumsum(lengths) - lengths)
