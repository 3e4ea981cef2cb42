"""Minimal perfect hashing: number n different keys from 0 to n - 1, in about four bits for each.

Keys are dealt into buckets. In a bucket, every key points to a place of a bit
array; a key that is alone there sets the bit, and the others go on to the next,
smaller array. A key's number is the count of bits set before its own.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from marketlens.llm.textarrays import mixed

ROOM = 2.0  # places for each key


def _place(keys: np.ndarray, level: int, sizes: np.ndarray | int) -> np.ndarray:
    seed = np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    return (mixed(keys.astype(np.uint64) ^ seed) % np.asarray(sizes, np.uint64)).astype(np.int64)


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    return _place(keys, -1, buckets)


def build_bucket(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sizes of the bucket's arrays, all their places (true where a bit is set), and the keys in order of their numbers."""
    sizes, bits, ordered = [], [], []
    while len(keys):
        size = int(ROOM * len(keys)) + 1
        place = _place(keys, len(sizes), size)
        alone = np.bincount(place, minlength=size) == 1
        fits = alone[place]
        sizes.append(size)
        bits.append(alone)
        ordered.append(keys[fits][np.argsort(place[fits])])
        keys = keys[~fits]
    if not sizes:
        return np.zeros(0, np.int64), np.zeros(0, bool), keys
    return np.array(sizes), np.concatenate(bits), np.concatenate(ordered)


@dataclass
class PerfectHash:
    """Numbers of the keys of several buckets."""

    first: np.ndarray  # by level and bucket: where its array begins
    sizes: np.ndarray  # by level and bucket; 0: the bucket has no such level
    bits: np.ndarray  # all places, eight in a byte
    before: np.ndarray  # bits set before each byte
    keys: np.ndarray  # by number

    @classmethod
    def joined(cls, buckets: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> PerfectHash:
        """Put together what ``build_bucket`` made of each bucket, in order."""
        levels = max((len(sizes) for sizes, _, _ in buckets), default=0)
        sizes = np.zeros((levels, len(buckets)), np.int64)
        for k, (own, _, _) in enumerate(buckets):
            sizes[: len(own), k] = own
        ends = np.cumsum(sizes.T.ravel()).reshape(len(buckets), levels).T if levels else sizes
        bits = np.packbits(np.concatenate([b for _, b, _ in buckets]) if buckets else np.zeros(0, bool), bitorder="little")
        before = np.append(0, np.cumsum(np.bitwise_count(bits), dtype=np.int64))
        return cls(ends - sizes, sizes, bits, before, np.concatenate([k for _, _, k in buckets]) if buckets else np.zeros(0, np.int64))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; -1 for keys that it was not built of."""
        found = np.full(len(keys), -1)
        if not len(self.keys):
            return found
        waiting = np.arange(len(keys))
        bucket = bucket_of(keys, self.sizes.shape[1])
        for level in range(len(self.sizes)):
            size = self.sizes[level][bucket[waiting]]
            waiting, size = waiting[size > 0], size[size > 0]
            if not len(waiting):
                break
            at = self.first[level][bucket[waiting]] + _place(keys[waiting], level, size)
            byte, bit = self.bits[at >> 3], (at & 7).astype(np.uint8)
            hit = (byte >> bit & 1).astype(bool)
            number = self.before[at[hit] >> 3] + np.bitwise_count(byte[hit] & ((1 << bit[hit]) - 1).astype(np.uint8))
            found[waiting[hit]] = np.where(self.keys[number] == keys[waiting[hit]], number, -1)
            waiting = waiting[~hit]
        return found
