"""A compact n-gram trie over bytes with smoothed, quantised probabilities.

Each level holds its nodes' last bytes, their probability and back-off codes,
and where each node's children begin on the next level.  These beginnings only
grow, so they are stored in Elias-Fano form: low bits as they are, high bits in
unary.  All arrays lie end to end in one string of bytes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

ORDER = 6
SYMBOLS = 257


def encode_monotone(values: np.ndarray) -> dict[str, np.ndarray]:
    """Elias-Fano form of non-decreasing numbers; the low part is 0, 8 or 16 bits wide."""
    wide = max(0, int(values[-1]) // len(values)).bit_length()
    low = 0 if wide < 5 else 8 if wide < 13 else 16
    marks = np.zeros((int(values[-1]) >> low) + len(values) + 64, dtype=np.uint8)
    marks[(values >> low) + np.arange(len(values))] = 1
    marks = marks[: len(marks) // 64 * 64]
    ones = marks.reshape(-1, 64).sum(axis=1)
    return {"low": (values & ((1 << low) - 1)).astype(np.uint16 if low == 16 else np.uint8) if low else np.empty(0, dtype=np.uint8), "high": np.packbits(marks, bitorder="little"), "ranks": np.concatenate([[0], np.cumsum(ones)[:-1]]).astype(np.uint32)}


def decode_monotone(code: dict[str, np.ndarray], at: np.ndarray) -> np.ndarray:
    """The numbers at the places ``at``: find each place's one in the unary part."""
    word = np.searchsorted(code["ranks"], at, side="right") - 1
    bits = np.unpackbits(code["high"].reshape(-1, 8)[word], axis=1, bitorder="little")
    nth = (at - code["ranks"][word]).astype(np.int64) + 1
    inside = np.argmax(np.cumsum(bits, axis=1, dtype=np.uint8) == nth[:, None], axis=1)
    high = word * 64 + inside - at
    return high if not len(code["low"]) else (high << (8 * code["low"].itemsize)) | code["low"][at]


def quantised(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One byte for each number, and the 256 numbers (means of equal shares) they stand for."""
    order = np.argsort(values, kind="stable")
    codes = np.empty(len(values), dtype=np.uint8)
    codes[order] = np.arange(len(values)) * 256 // max(1, len(values))
    counts = np.maximum(np.bincount(codes, minlength=256), 1)
    return codes, np.bincount(codes, weights=values, minlength=256) / counts


def build(grams: np.ndarray, counts: np.ndarray, pairs: np.ndarray, pair_counts: np.ndarray, order: int = ORDER) -> list[dict[str, np.ndarray]]:
    """Levels 0 (the root) to ``order`` from the counts of n-grams of that order.

    A gram is a number whose last byte is the one predicted.  Probabilities are
    Witten-Bell estimates, each mixed with that of the next shorter context.

    ``grams`` may be a part of the corpus that holds all grams whose contexts
    end in certain two bytes; the trie is then right for these.  The shorter
    contexts are counted from ``pairs``, the two-byte grams of the whole corpus.
    """
    keys, seen = [np.zeros(1, dtype=np.uint64)], [np.array([pair_counts.sum()])]
    for size in range(1, order + 1):
        source, weights = (pairs, pair_counts) if size <= 2 else (grams, counts)
        own, place = np.unique(source & np.uint64((1 << 8 * size) - 1), return_inverse=True)
        keys.append(own)
        seen.append(np.bincount(place, weights=weights, minlength=len(own)))
    for size in range(order, 1, -1):
        # Contexts that only stand before a text's first bytes, or were counted in another part, have no count here.
        missing = np.setdiff1d(keys[size] >> np.uint64(8), keys[size - 1])
        places = np.searchsorted(keys[size - 1], missing)
        keys[size - 1], seen[size - 1] = np.insert(keys[size - 1], places, missing), np.insert(seen[size - 1], places, 0)
    levels, chance = [], np.full(1, 1 / SYMBOLS)
    for size in range(order + 1):
        level = {"bytes": (keys[size] & np.uint64(255)).astype(np.uint8)}
        if size:
            context = np.searchsorted(keys[size - 1], keys[size] >> np.uint64(8))
            shorter = keys[size] & np.uint64((1 << 8 * (size - 1)) - 1)
            at = np.minimum(np.searchsorted(keys[size - 1], shorter), len(keys[size - 1]) - 1)
            lower = np.where(keys[size - 1][at] == shorter, chance[at], 1 / SYMBOLS)
            total, kinds = (np.bincount(context, weights=x, minlength=len(keys[size - 1])) for x in (seen[size], seen[size] > 0))
            levels[-1]["backoff"], levels[-1]["backoffs"] = quantised(np.log10(np.where(kinds > 0, kinds / np.maximum(total + kinds, 1), 1)))
            levels[-1] |= encode_monotone(np.append(np.searchsorted(context, np.arange(len(keys[size - 1]))), len(context)))
            chance = (seen[size] + kinds[context] * lower) / np.maximum(total + kinds, 1)[context]
            chance = np.where(chance > 0, chance, lower)
            level["chance"], level["chances"] = quantised(np.log10(chance))
        levels.append(level)
    return levels


def packed(levels: list[dict[str, np.ndarray]]) -> tuple[bytes, list[dict[str, tuple[int, int, str]]]]:
    """All arrays in one string of bytes, and where each lies."""
    parts, places, end = [], [], 0
    for level in levels:
        places.append({})
        for name, values in level.items():
            raw = values.tobytes()
            places[-1][name] = (end, len(values), values.dtype.str)
            parts += [raw, bytes(-len(raw) % 8)]
            end += len(raw) + -len(raw) % 8
    return b"".join(parts), places


@dataclass
class Trie:
    levels: list[dict[str, np.ndarray]]

    @classmethod
    def opened(cls, packed_arrays: bytes | memoryview, places: list[dict[str, tuple[int, int, str]]]) -> Trie:
        """The trie of ``packed`` arrays, without copying them."""
        raw = np.frombuffer(packed_arrays, dtype=np.uint8)
        return cls([{name: raw[start : start + size * np.dtype(kind).itemsize].view(kind) for name, (start, size, kind) in level.items()} for level in places])

    def child(self, depth: int, node: np.ndarray, byte: np.ndarray) -> np.ndarray:
        """The nodes' children for a byte, -1 where there is none: a search for the byte's successor among each node's own children."""
        level, labels = self.levels[depth], self.levels[depth + 1]["bytes"]
        low, end = decode_monotone(level, node), decode_monotone(level, node + 1)
        high = end.copy()
        while (open_ := low < high).any():
            middle = (low + high) // 2
            less = open_ & (labels[np.minimum(middle, len(labels) - 1)] < byte)
            low, high = np.where(less, middle + 1, low), np.where(open_ & ~less, middle, high)
        found = (low < end) & (labels[np.minimum(low, len(labels) - 1)] == byte)
        return np.where(found, low, -1)

    def chances(self, grams: np.ndarray) -> np.ndarray:
        """log10 of the probability of each gram's last byte after the bytes before it."""
        total, open_ = np.zeros(len(grams)), np.arange(len(grams))
        for size in range(len(self.levels) - 1, 0, -1):
            alive, node = np.arange(len(open_)), np.zeros(len(open_), dtype=np.int64)
            for depth in range(size):
                if depth == size - 1:
                    level = self.levels[depth]
                    context, back = alive, level["backoffs"][level["backoff"][node]]
                # Sorted grams share their beginnings: each beginning is looked up once.
                beginning = grams[open_[alive]] >> np.uint64(8 * (size - 1 - depth))
                new = np.ones(len(beginning), dtype=bool)
                new[1:] = beginning[1:] != beginning[:-1]
                node = self.child(depth, node[new], beginning[new].astype(np.uint8))[np.cumsum(new) - 1]
                alive, node = alive[node >= 0], node[node >= 0]
            missed = np.isin(context, alive, invert=True)
            total[open_[context[missed]]] += back[missed]
            level = self.levels[size]
            total[open_[alive]] += level["chances"][level["chance"][node]]
            open_ = np.delete(open_, alive)
        total[open_] -= np.log10(SYMBOLS)
        return total
