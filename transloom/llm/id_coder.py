"""An adaptive range coder for token ids, which codes many blocks side by side with numpy.

A sequence of ids is cut into blocks of equal length; every block starts from the
same state, so it can be decoded on its own, and has a checksum. Within a block,
two predictions of the next id are learned as it goes: the id that last followed
the two ids before it, and the one that last followed the single id before it.
Each has the share of the range that predictions of its confidence have earned so
far in the block; what is left goes to all ids by their overall frequency, which
is stored once for all blocks. So a right prediction costs a fraction of a bit.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np

U64 = np.uint64
BLOCK_IDS = 4096
_SLOTS = 10  # bits of a context's hash
_TOTAL, _BASE = 31, 18  # bits of the range's shares, and of the overall frequencies
_TOP, _LOW = U64(1 << 48), U64(1 << 32)


class CodedIds(NamedTuple):
    n: int
    frequencies: bytes
    sizes: list[int]  # 16-bit words of each block
    checksums: list[int]
    data: bytes


class _Predictor:
    """Predictions of one order, for all blocks at once."""

    def __init__(self, blocks: int):
        self.at = np.arange(blocks) << _SLOTS
        self.cells = np.zeros(blocks << _SLOTS, np.int32)  # predicted id and, in the low 4 bits, its confidence
        self.row = np.arange(blocks) << 4
        self.trust = np.tile(np.linspace(2000, 60000, 16).astype(np.int64), blocks)

    def predict(self, context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Predicted ids and their chances of being right, in 65536ths."""
        self.slot = self.at + context
        cell = self.cells[self.slot]
        self.id, self.sure = cell >> 4, cell & 15
        self.level = self.row + self.sure
        self.chance = self.trust[self.level]
        return self.id, self.chance

    def learn(self, ids: np.ndarray) -> None:
        hit = self.id == ids
        self.trust[self.level] = self.chance + ((hit * 62000 + 1000 - self.chance) >> 5)
        sure = np.where(hit, np.minimum(self.sure + 1, 15), self.sure >> 1)
        self.cells[self.slot] = np.where(hit | (sure > 0), self.id, ids) << 4 | sure


class _Model:
    """Shares of the range: that of the second-order prediction, then of the first-order one, then of all ids."""

    def __init__(self, blocks: int):
        self.second, self.first = _Predictor(blocks), _Predictor(blocks)
        self.last, self.before = np.zeros(blocks, np.int64), np.zeros(blocks, np.int64)

    def shares(self) -> None:
        one = self.last * 40503
        self.a, chance = self.second.predict((one + self.before * 25717 >> 3) & (1 << _SLOTS) - 1)
        self.share_a = chance << _TOTAL - 16
        self.b, chance = self.first.predict((one >> 2) & (1 << _SLOTS) - 1)
        self.share_b = ((1 << _TOTAL) - self.share_a >> 16) * chance
        self.taken = self.share_a + self.share_b
        self.unit = (1 << _TOTAL) - self.taken >> _BASE

    def learn(self, ids: np.ndarray) -> None:
        self.second.learn(ids)
        self.first.learn(ids)
        self.before, self.last = self.last, ids


def _settled(low: np.ndarray, width: np.ndarray) -> np.ndarray:
    """Blocks whose top 16 bits can go out; a range too narrow to go on is cut so that they can."""
    same = (low ^ (low + width)) < _TOP
    narrow = ~same & (width < _LOW)
    if narrow.any():
        width[narrow] = (~low[narrow] + U64(1)) & (_LOW - U64(1))
    return np.flatnonzero(same | narrow)


def _cut(n: int) -> tuple[int, int]:
    """Number and length of the blocks of ``n`` ids."""
    blocks = max(1, n // BLOCK_IDS)
    return blocks, -(-n // blocks)


def encode_ids(ids: np.ndarray) -> CodedIds:
    """``ids``: unsigned, below 2^27."""
    n = len(ids)
    if not n:
        return CodedIds(0, b"", [], [], b"")
    used, places, counts = np.unique(ids, return_inverse=True, return_counts=True)
    scaled = np.maximum(1, counts * ((1 << _BASE) - len(used)) // n)
    scaled[np.argmax(scaled)] += (1 << _BASE) - scaled.sum()
    starts = np.concatenate([[0], np.cumsum(scaled)])
    blocks, length = _cut(n)
    rows = np.zeros(blocks * length, np.int64)
    rows[:n] = places
    columns = np.ascontiguousarray(rows.reshape(blocks, length).T)
    model = _Model(blocks)
    low, width = np.zeros(blocks, U64), np.full(blocks, 0xFFFFFFFFFFFFFFFF, U64)
    owners, words = [], []
    for now in columns:
        model.shares()
        hit_a = now == model.a
        hit_b = now == model.b
        start = np.where(hit_a, 0, np.where(hit_b, model.share_a, model.taken + starts[now] * model.unit))
        share = np.where(hit_a, model.share_a, np.where(hit_b, model.share_b, scaled[now] * model.unit))
        width >>= U64(_TOTAL)
        low += start.astype(U64) * width
        width *= share.astype(U64)
        while len(out := _settled(low, width)):
            owners.append(out)
            words.append((low[out] >> U64(48)).astype("<u2"))
            low[out] <<= U64(16)
            width[out] <<= U64(16)
        model.learn(now)
    for shift in (48, 32, 16, 0):
        owners.append(np.arange(blocks))
        words.append((low >> U64(shift) & U64(0xFFFF)).astype("<u2"))
    owner = np.concatenate(owners)
    data = np.concatenate(words)[np.argsort(owner, kind="stable")]
    whole = np.asarray(ids, "<u4")
    sums = [zlib.crc32(whole[i * length:(i + 1) * length].tobytes()) for i in range(blocks)]
    header = zlib.compress(np.concatenate([used, scaled]).astype("<u4").tobytes(), 1)
    return CodedIds(n, header, np.bincount(owner, minlength=blocks).tolist(), sums, data.tobytes())


def decode_ids(coded: CodedIds) -> np.ndarray:
    """The ids; raises ``ValueError`` if a block doesn't match its checksum."""
    if not coded.n:
        return np.zeros(0, "<u4")
    used, scaled = np.frombuffer(zlib.decompress(coded.frequencies), "<u4").astype(np.int64).reshape(2, -1)
    starts = np.concatenate([[0], np.cumsum(scaled)])
    of = np.repeat(np.arange(len(used), dtype=np.int32), scaled)
    blocks, length = _cut(coded.n)
    data = np.concatenate([np.frombuffer(coded.data, "<u2"), np.zeros(4, "<u2")]).astype(U64)
    at = np.concatenate([[0], np.cumsum(coded.sizes)[:-1]]).astype(np.int64)
    code = np.zeros(blocks, U64)
    for _ in range(4):
        code = code << U64(16) | data[at]
        at += 1
    model = _Model(blocks)
    low, width = np.zeros(blocks, U64), np.full(blocks, 0xFFFFFFFFFFFFFFFF, U64)
    columns = np.empty((length, blocks), np.int64)
    for row in range(length):
        model.shares()
        width >>= U64(_TOTAL)
        value = np.minimum((code - low) // width, U64((1 << _TOTAL) - 1)).astype(np.int64)
        hit_a = value < model.share_a
        hit_b = ~hit_a & (value < model.taken)
        now = of[np.minimum(np.maximum(value - model.taken, 0) // model.unit, (1 << _BASE) - 1)].astype(np.int64)
        start = np.where(hit_a, 0, np.where(hit_b, model.share_a, model.taken + starts[now] * model.unit))
        share = np.where(hit_a, model.share_a, np.where(hit_b, model.share_b, scaled[now] * model.unit))
        now = np.where(hit_a, model.a, np.where(hit_b, model.b, now))
        low += start.astype(U64) * width
        width *= share.astype(U64)
        while len(out := _settled(low, width)):
            code[out] = code[out] << U64(16) | data[at[out]]
            at[out] += 1
            low[out] <<= U64(16)
            width[out] <<= U64(16)
        columns[row] = now
        model.learn(now)
    ids = used[columns.T.ravel()[:coded.n]].astype("<u4")
    for i, checksum in enumerate(coded.checksums):
        if zlib.crc32(ids[i * length:(i + 1) * length].tobytes()) != checksum:
            raise ValueError(f"block {i} of the token ids is damaged")
    return ids
