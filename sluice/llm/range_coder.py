"""Adaptive range coding of token ids in independent blocks, all blocks of a frame in step.

Three predictions share the probability of the next id: the id that last
followed the two ids before it, the id that last followed the one before it,
and the frame's id frequencies. How much the first two get adapts to how often
they have been right, per block. Each block starts from the same state and can
be decoded alone; numpy steps through many blocks at once, one id of each.

Choices between arrays are written as products with a mask of 0 and 1, which
numpy works out several times faster than ``where`` on mixed masks.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np

BLOCK_IDS = 512
CONTEXT_BITS = 9  # contexts of each length that a block remembers, as a power of two
SHARE_BITS, ORDER_0_BITS = 16, 20
WHOLE = 1 << SHARE_BITS
WRONG, GAP, RATE = np.int32(500), np.int32(63500), 4  # where a wrong prediction's share tends to, how much higher a right one's, and how slowly
ONE = np.int8(1)
U = np.uint64
FULL = U(1 << 48)  # below it the top 16 bits are settled
LEAST = U(1 << 42)  # the range never stays below it


def checksum(ids: np.ndarray) -> int:
    return crc32(ids.astype("<u4").tobytes())


@dataclass
class Frequencies:
    """Order-0 model: slots of ``1 << ORDER_0_BITS``, shared out by how often each id occurs."""

    ids: np.ndarray
    slots: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray) -> Frequencies:
        counts = np.bincount(ids)
        values = np.flatnonzero(counts)
        counts = counts[values]
        free = (1 << ORDER_0_BITS) - len(values)
        slots = 1 + counts * free // counts.sum()
        slots[np.argmax(slots)] += (1 << ORDER_0_BITS) - slots.sum()
        return cls(values.astype(np.int32), slots.astype(np.int32))

    def starts(self) -> np.ndarray:
        return np.cumsum(self.slots, dtype=np.int64) - self.slots


class _Blocks:
    """What the model has seen in each block so far.

    A context's entry is the id it predicts, times four, plus how sure that is (0 to 3).
    """

    def __init__(self, count: int):
        self.one, self.two = np.zeros(count << CONTEXT_BITS, np.int32), np.zeros(count << CONTEXT_BITS, np.int32)
        self.trust_one, self.trust_two = np.full(count << 4, WHOLE >> 2, np.int32), np.full(count << 4, WHOLE >> 2, np.int32)
        self.last, self.before = np.zeros(count, np.uint32), np.zeros(count, np.uint32)
        self.rows = np.arange(count)

    def predict(self, n: int) -> None:
        """Both predictions for the first ``n`` blocks, and their shares of ``WHOLE``."""
        first = self.rows[:n] << CONTEXT_BITS
        hashed = self.last[:n] * np.uint32(0x9E3779B1)
        drop = np.uint32(32 - CONTEXT_BITS)
        self.at_one = first + (hashed >> drop)
        self.at_two = first + ((hashed ^ self.before[:n]) * np.uint32(0x85EBCA6B) >> drop)
        self.entry_one, self.entry_two = self.one[self.at_one], self.two[self.at_two]
        self.guess_one, self.guess_two = self.entry_one >> 2, self.entry_two >> 2
        self.mix = (self.rows[:n] << 4) + ((self.entry_two & 3) << 2 | self.entry_one & 3)
        self.share_two, self.raw_one = self.trust_two[self.mix], self.trust_one[self.mix]
        self.share_one = self.raw_one * (WHOLE - self.share_two >> 1) >> SHARE_BITS - 1
        self.both = self.share_two + self.share_one

    def learn(self, n: int, ids: np.ndarray, right_two: np.ndarray, right_one: np.ndarray) -> None:
        right_two, right_one = right_two.view(np.int8), right_one.view(np.int8)
        self.trust_two[self.mix] = self.share_two + (right_two * GAP + WRONG - self.share_two >> RATE)
        self.trust_one[self.mix] = self.raw_one + (right_one * GAP + WRONG - self.raw_one >> RATE) * (1 - right_two)
        fresh = ids << 2
        for table, at, entry, right in ((self.two, self.at_two, self.entry_two, right_two), (self.one, self.at_one, self.entry_one, right_one)):
            sure = (entry & 3).astype(np.int8)
            # Right: surer by one, up to 3. Wrong: less sure by one, or replaced if it wasn't sure at all.
            step = right * (1 + (sure < 3).view(np.int8)) - ONE
            table[at] = fresh + (entry + step - fresh) * (right | (sure > 0).view(np.int8))
        self.before[:n], self.last[:n] = self.last[:n], ids


class _Range:
    """Low end and width of each block's interval; ``shifted`` gets the blocks that settle 16 bits."""

    def __init__(self, count: int):
        self.low, self.width = np.zeros(count, U), np.full(count, U(2**64 - 1))

    def unit(self, n: int) -> np.ndarray:
        return self.width[:n] >> U(SHARE_BITS + ORDER_0_BITS)

    def narrow(self, n: int, unit: np.ndarray, start: np.ndarray, size: np.ndarray, shifted) -> None:
        low, width = self.low[:n], self.width[:n]
        low += unit * start.view(U)
        np.multiply(unit, size.view(U), out=width)
        at = np.flatnonzero((width < LEAST) | ((low ^ (low + width)) < FULL))
        while len(at):
            part, wide = low[at], width[at]
            settled = (part ^ (part + wide)) < FULL
            # A narrow interval that straddles a border is cut off there.
            wide = np.where(settled, wide, (U(0) - part) & (LEAST - U(1)))
            shifted(at, part)
            part, wide = part << U(16), wide << U(16)
            low[at], width[at] = part, wide
            at = at[(wide < LEAST) | ((part ^ (part + wide)) < FULL)]


def _active(sizes: np.ndarray) -> list[tuple[int, int]]:
    """(step, blocks still going) for sizes in falling order."""
    return [(t, int(n)) for t, n in enumerate(np.searchsorted(-sizes, -np.arange(sizes.max(initial=0)), side="left"))]


def encode(ids: np.ndarray, model: Frequencies) -> list[bytes]:
    """The ids in blocks of ``BLOCK_IDS``, the last one shorter."""
    count = -(-len(ids) // BLOCK_IDS)
    sizes = np.minimum(BLOCK_IDS, len(ids) - np.arange(count) * BLOCK_IDS)
    padded = np.zeros(count * BLOCK_IDS, np.int32)
    padded[: len(ids)] = ids
    steps = np.ascontiguousarray(padded.reshape(count, BLOCK_IDS).T)
    first, slots = np.zeros((2, int(model.ids.max(initial=0)) + 1), np.int64)
    first[model.ids], slots[model.ids] = model.starts(), model.slots
    room = 4 * BLOCK_IDS + 8
    out, begins = np.zeros(count * room, np.uint16), np.arange(count) * room
    used = begins.copy()
    blocks, interval = _Blocks(count), _Range(count)

    def put(at: np.ndarray, low: np.ndarray) -> None:
        place = used[at]
        out[place] = low >> U(48)
        used[at] = place + 1

    for t, n in _active(sizes):
        now = steps[t, :n]
        blocks.predict(n)
        two, one = now == blocks.guess_two, now == blocks.guess_one
        only_one, neither = one & ~two, ~(one | two)
        below = blocks.share_two * ~two + blocks.share_one * neither
        share = blocks.share_two * two + blocks.share_one * only_one
        rest = (WHOLE - blocks.both) * neither.astype(np.int64)
        start = (below.astype(np.int64) << ORDER_0_BITS) + rest * first[now]
        size = (share.astype(np.int64) << ORDER_0_BITS) + rest * slots[now]
        interval.narrow(n, interval.unit(n), start, size, put)
        blocks.learn(n, now, two, one)
    for _ in range(4):
        put(blocks.rows, interval.low)
        interval.low <<= U(16)
    return [out[a:b].astype(">u2").tobytes() for a, b in zip(begins.tolist(), used.tolist())]


def decode(data: list[bytes], total: int, model: Frequencies) -> np.ndarray:
    """The ``total`` ids of all blocks that ``encode`` gave."""
    count = len(data)
    sizes = np.minimum(BLOCK_IDS, total - np.arange(count) * BLOCK_IDS)
    lengths = np.fromiter(map(len, data), np.int64, count) // 2
    words = np.frombuffer(b"".join(data) + bytes(8), ">u2").astype(np.uint16)
    used = np.cumsum(lengths) - lengths
    code = np.zeros(count, U)
    for _ in range(4):
        code = code << U(16) | words[used]
        used += 1
    ranks = np.repeat(np.arange(len(model.ids), dtype=np.int32), model.slots)
    first, slots = model.starts(), model.slots.astype(np.int64)
    steps = np.zeros((BLOCK_IDS, count), np.int32)
    blocks, interval = _Blocks(count), _Range(count)

    def take(at: np.ndarray, low: np.ndarray) -> None:
        place = used[at]
        code[at] = code[at] << U(16) | words[place]
        used[at] = place + 1

    for t, n in _active(sizes):
        blocks.predict(n)
        unit = interval.unit(n)
        value = np.minimum((code[:n] - interval.low[:n]) // unit, U((1 << SHARE_BITS + ORDER_0_BITS) - 1)).view(np.int64)
        top = (value >> ORDER_0_BITS).astype(np.int32)
        in_two, both = top < blocks.share_two, blocks.both.astype(np.int64)
        start = (blocks.share_two * ~in_two).astype(np.int64) << ORDER_0_BITS
        size = (blocks.share_one + (blocks.share_two - blocks.share_one) * in_two).astype(np.int64) << ORDER_0_BITS
        now = blocks.guess_one + (blocks.guess_two - blocks.guess_one) * in_two
        free = np.flatnonzero(top >= blocks.both)
        rest, base = WHOLE - both[free], both[free] << ORDER_0_BITS
        rank = ranks[((value[free] - base) / rest).astype(np.int64)]
        start[free], size[free], now[free] = base + rest * first[rank], rest * slots[rank], model.ids[rank]
        interval.narrow(n, unit, start, size, take)
        steps[t, :n] = now
        blocks.learn(n, now, now == blocks.guess_two, now == blocks.guess_one)
    return steps.T.reshape(-1)[:total]
