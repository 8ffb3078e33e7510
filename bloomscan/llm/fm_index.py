"""Substring deduplication of word sequences with a compressed FM-index per shard."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bloomscan.llm.common import read_table
from bloomscan.llm.repeats import Hashes, Rule, remove_repeats
from bloomscan.llm.suffix_array import suffixes_by_doubling

#: Windows searched side by side.
QUERIES = 500_000


class BitRanks:
    """A bit vector that counts the ones before any position in constant time."""

    def __init__(self, bits: np.ndarray):
        words = np.zeros(len(bits) // 64 + 1, "u8")
        packed = np.packbits(bits, bitorder="little")
        words.view("u1")[: len(packed)] = packed
        self.words = words
        self.before = np.append(0, np.cumsum(np.bitwise_count(words), dtype="i8")[:-1])

    def ones(self, at: np.ndarray) -> np.ndarray:
        word, bit = at >> 6, (at & 63).astype("u8")
        part = self.words[word] & ((np.uint64(1) << bit) - np.uint64(1))
        return self.before[word] + np.bitwise_count(part)


class FmIndex:
    """Backward search over the wavelet matrix of a text's Burrows-Wheeler transform.

    The text holds small whole numbers and ends with its only 0.
    """

    def __init__(self, text: np.ndarray):
        order = suffixes_by_doubling(text, len(text))
        last = text[order - 1]
        counts = np.bincount(text)
        #: Suffixes that begin with a smaller symbol.
        self.smaller = np.cumsum(counts) - counts
        self.size = len(text)
        self.levels: list[tuple[int, BitRanks, int]] = []
        for shift in reversed(range(int(text.max()).bit_length())):
            bits = (last >> shift & 1).astype(bool)
            self.levels.append((shift, BitRanks(bits), int(np.count_nonzero(~bits))))
            last = np.concatenate([last[~bits], last[bits]])
        self.first = self._down(np.arange(len(counts)), np.zeros(len(counts), "i8"))

    def _down(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for shift, bits, zeros in self.levels:
            ones = bits.ones(at)
            at = np.where(symbols >> shift & 1, zeros + ones, at - ones)
        return at

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffix ranges after putting one more symbol before each pattern."""
        base = self.smaller[symbols] - self.first[symbols]
        return base + self._down(symbols, low), base + self._down(symbols, high)

    def matches(self, text: np.ndarray, ends: np.ndarray, threshold: int) -> tuple[np.ndarray, np.ndarray]:
        """Matching statistics, counted up to ``threshold``, for texts that end before ``ends``.

        Returns how many symbols before each end occur together in the index,
        and the start of their suffix range, which names the matched string.
        """
        length, name = np.zeros(len(ends), "i8"), np.zeros(len(ends), "i8")
        open_, low, high = np.arange(len(ends)), np.zeros(len(ends), "i8"), np.full(len(ends), self.size)
        for k in range(1, threshold + 1):
            low, high = self.extend(text[ends[open_] - k], low, high)
            found = low < high
            open_, low, high = open_[found], low[found], high[found]
            length[open_], name[open_] = k, low
        return length, name


def equal_windows(symbols: np.ndarray, lengths: np.ndarray, window: int) -> np.ndarray:
    """A number per window start, the same where the windows are equal."""
    _, words = np.unique(symbols, return_inverse=True)
    stops = np.cumsum(lengths)
    index = FmIndex(np.append(np.insert(words + 2, stops, 1), 0))
    ends = np.ones(len(symbols) + 1, bool)
    ends[((stops - lengths)[:, None] + np.arange(window)).ravel()] = False
    ends[0] = False
    ends[stops] = True
    ends = np.flatnonzero(ends)
    classes = np.empty(len(ends), "i8")
    for begin in range(0, len(ends), QUERIES):
        part = slice(begin, begin + QUERIES)
        matched, classes[part] = index.matches(words + 2, ends[part], window)
        if (matched < window).any():
            raise ValueError("an indexed window was not found")
    return classes


_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True


def word_symbols(text: bytes) -> np.ndarray:
    """A 64-bit hash of every word; words end at ASCII white space."""
    letters = np.frombuffer(text, "u1")
    inside = np.zeros(len(letters) + 2, bool)
    inside[1:-1] = ~_SPACE[letters]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return Hashes(letters).runs(edges[::2], edges[1::2])


def _without(text: bytes, gone: np.ndarray) -> bytes:
    words = text.split()
    return b" ".join([w for w, out in zip(words, gone.tolist()) if not out] if gone.any() else words)


def remove_repeated_words(docs: DataFrame, window: int) -> DataFrame:
    """Cut the words of sequences of ``window`` words that smaller documents have too.

    See ``remove_repeats`` for columns and odd rows; ``_symbols`` counts words,
    and the words that stay are joined by one space.
    """
    rule = Rule(window, max(1, min(4, window // 2)), word_symbols, equal_windows, "u8", _without)
    return remove_repeats(docs, rule)


def documents_without_repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from every document because a smaller one has the same 13 words."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_words(docs, 13).select(
        "doc_id", F.col("_symbols").alias("n_words"), F.col("_removed").alias("n_removed"),
        F.sha2("_kept", 256).alias("kept_sha256"),
    )
