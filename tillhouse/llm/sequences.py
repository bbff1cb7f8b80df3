"""Hashing and sampling utilities for the word or byte sequence of a single text."""

import math
from collections.abc import Sequence

import numpy as np
import xxhash

# The odd number nearest to 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def hash_strings_128(strings: Sequence[bytes]) -> np.ndarray:
    """Return a 128-bit hash of each string as two int64 values, wide enough to use as a unique key."""
    return np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, strings)), np.int64
    ).reshape(-1, 2)


def hash_ngrams(values: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every n-gram of ``ngram_size`` uint64 values, doubling the covered length on each pass."""
    covered = 1
    while covered < ngram_size:
        step = min(covered, ngram_size - covered)
        values = values[:-step] * _HASH_MULTIPLIER + values[step:]
        values ^= values >> np.uint64(29)
        covered += step
    return values


def sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the minimum hash in each sliding window, taking the leftmost on ties.

    The result depends only on the window's contents, so identical windows always select the same hash.
    """
    minima = (hashes & ~_LOW_32_BITS_MASK) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return (minima & _LOW_32_BITS_MASK).astype(np.int64)


def difference_cover(period: int) -> np.ndarray:
    """Return a mask of about ``sqrt(2 * period)`` residues that cover every difference modulo ``period``.

    For any two positions, some shift smaller than ``period`` therefore moves both onto the cover.
    """
    stride = math.ceil(math.sqrt(period / 2))
    cover = np.zeros(period, bool)
    cover[:stride] = True
    cover[np.arange(2 * stride - 1, period // 2 + stride, stride) % period] = True
    return cover


def coverage_mask(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Return a mask of ``size`` positions that is true within ``[start, start + length)`` for each start."""
    start_counts = np.bincount(np.clip(starts, 0, size), minlength=size + 1)
    end_counts = np.bincount(np.clip(starts + length, 0, size), minlength=size + 1)
    return np.cumsum(start_counts - end_counts)[:size] > 0


def find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal runs of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]
