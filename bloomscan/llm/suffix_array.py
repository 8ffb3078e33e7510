"""Suffix-array deduplication: repeated byte strings found by external induced sorting."""

from __future__ import annotations

import tempfile

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bloomscan.llm.common import read_table
from bloomscan.llm.repeats import Rule, remove_repeats

#: Bytes that a queue keeps in memory; the rest waits in a file of the task.
QUEUE_BYTES = 64_000_000


class InducedQueue:
    """A priority queue of suffix tuples for induced sorting, partly on disk.

    A tuple is a suffix's position and the prefix it shares with the tuple put
    before it under the same first symbol.  Suffixes are induced in the order
    of what follows their first symbol, so among equal first symbols the order
    of arrival is the order of the suffixes, and taking symbol by symbol gives
    the smallest first.  The file is private to the task and vanishes with it.
    """

    def __init__(self, symbols: int):
        self.lanes: list[list] = [[] for _ in range(symbols)]
        #: Shortest prefix shared since a lane's last tuple, along the order of the sources.
        self.since = np.full(symbols, 255, "u1")
        self.used = np.zeros(symbols, bool)
        self.held = 0
        self.file = None

    def put(self, symbols: np.ndarray, positions: np.ndarray, shared: np.ndarray) -> None:
        """``symbols`` is sorted; equal symbols are in suffix order."""
        cuts = np.flatnonzero(symbols[1:] != symbols[:-1]) + 1
        bounds = [0, *cuts.tolist(), len(symbols)]
        for a, b in zip(bounds, bounds[1:]):
            self.lanes[symbols[a]].append((positions[a:b], shared[a:b]))
        self.held += len(symbols) * 5
        if self.held > QUEUE_BYTES:
            self._to_disk()

    def _to_disk(self) -> None:
        self.file = self.file or tempfile.TemporaryFile()
        self.file.seek(0, 2)
        for lane in self.lanes:
            for i, part in enumerate(lane):
                if isinstance(part[0], np.ndarray):
                    lane[i] = (self.file.tell(), len(part[0]))
                    self.file.write(part[0].tobytes())
                    self.file.write(part[1].tobytes())
        self.held = 0

    def take(self, symbol: int) -> tuple[np.ndarray, np.ndarray]:
        """All waiting tuples with this first symbol, in order."""
        parts, self.lanes[symbol] = self.lanes[symbol], []
        for i, part in enumerate(parts):
            if isinstance(part[0], int):
                self.file.seek(part[0])
                parts[i] = (np.frombuffer(self.file.read(4 * part[1]), "i4"), np.frombuffer(self.file.read(part[1]), "u1"))
            else:
                self.held -= 5 * len(part[0])
        if not parts:
            return np.zeros(0, "i4"), np.zeros(0, "u1")
        return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])


def _least(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The smallest value in each range ``first`` to ``last``, both included."""
    widths = last - first + 1
    level = np.frexp(widths)[1] - 1
    out, table = np.empty(len(first), "u1"), values
    for k in range(int(level.max(initial=-1)) + 1):
        at = np.flatnonzero(level == k)
        out[at] = np.minimum(table[first[at]], table[last[at] - (1 << k) + 1])
        table = np.minimum(table[: -(1 << k)], table[1 << k :]) if len(table) > 1 << k else table[:0]
    return out


class _Induction:
    """One level of induced sorting over a text that ends with its only 0."""

    def __init__(self, text: np.ndarray, depth: int):
        # Sixteen-bit keys are sorted by radix.
        text = text.astype("u2") if text.max() < 1 << 16 else text
        self.text, self.depth, self.symbols = text, depth, int(text.max()) + 1
        differs = np.append(text[1:] != text[:-1], True)
        #: The last position of the run of equal symbols that each position is in.
        self.run_end = np.minimum.accumulate(np.where(differs, np.arange(len(text)), len(text))[::-1])[::-1]
        following = text[np.minimum(self.run_end + 1, len(text) - 1)]
        self.rising = text < following
        self.rising[-1] = True
        self.turns = (np.flatnonzero(self.rising[1:] & ~self.rising[:-1]) + 1).astype("i4")

    def _induce(self, queue: InducedQueue, at: np.ndarray, shared: np.ndarray, rising: bool) -> None:
        """Put the suffixes one symbol longer than these, if they are of the wanted type."""
        before = np.maximum(at - 1, 0)
        wanted = np.flatnonzero((at > 0) & (self.rising[before] == rising))
        symbols = self.text[before[wanted]]
        order = np.argsort(symbols, kind="stable")
        wanted, symbols = wanted[order], symbols[order]
        head = np.ones(len(wanted), bool)
        head[1:] = symbols[1:] != symbols[:-1]
        low = np.where(head, 0, np.append(0, wanted[:-1] + 1)[: len(wanted)])
        prefix = _least(shared, low, wanted)
        prefix[head] = np.minimum(prefix[head], queue.since[symbols[head]])
        # What the lanes have seen since their last tuple.
        tails = np.minimum.accumulate(np.append(shared, 255)[::-1])[::-1].astype("u1")
        np.minimum(queue.since, tails[0], out=queue.since)
        if len(wanted):
            last = np.flatnonzero(np.append(head[1:], True))
            queue.since[symbols[last]] = tails[wanted[last] + 1]
            prefix = np.minimum(prefix, self.depth - 1) + 1
            prefix[head & ~queue.used[symbols]] = 0
            queue.used[symbols[last]] = True
            queue.put(symbols, before[wanted], prefix.astype("u1"))

    def sort(self, turns: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All suffixes in order, from the order of those at the turning points.

        Returns their positions and the prefix each shares with the one before,
        both counted up to ``depth`` symbols.
        """
        first = self.text[turns]
        bounds = np.searchsorted(first, np.arange(self.symbols + 1))
        falling: list[tuple[np.ndarray, np.ndarray]] = []
        queue = InducedQueue(self.symbols)
        for symbol in range(self.symbols):
            waves = []
            while len((wave := queue.take(symbol))[0]):
                waves.append(wave)
                self._induce(queue, *wave, rising=False)
            done = tuple(np.concatenate(x) for x in zip(*waves)) if waves else (np.zeros(0, "i4"), np.zeros(0, "u1"))
            falling.append(done)
            here = slice(bounds[symbol], bounds[symbol + 1])
            seeds, common = turns[here], shared[here].copy()
            if len(seeds):
                common[0] = self._seam(done[0][-1:], seeds[:1])
                self._induce(queue, seeds, common, rising=False)
        queue = InducedQueue(self.symbols)
        order: list[np.ndarray] = []
        prefixes: list[np.ndarray] = []
        for symbol in reversed(range(self.symbols)):
            waves = []
            while len((wave := queue.take(symbol))[0]):
                waves.append(wave)
                self._induce(queue, *wave, rising=True)
            up = tuple(np.concatenate(x) for x in zip(*waves)) if waves else (np.zeros(0, "i4"), np.zeros(0, "u1"))
            down, common = falling[symbol]
            falling[symbol] = None
            # Downwards, each prefix is the one shared with the suffix above.
            down, common = down[::-1], np.append(0, common[:0:-1]).astype("u1") if len(down) else common
            if len(down):
                common[0] = self._seam(down[:1], up[0][-1:])
                self._induce(queue, down, common, rising=True)
            order += [up[0], down]
            prefixes += [up[1], common]
        # The end of the text is the smallest suffix and is induced by nothing.
        positions = np.append(np.concatenate(order), np.int32(len(self.text) - 1))[::-1]
        with_next = np.append(np.concatenate(prefixes), 0)[::-1]
        return positions, np.append(0, with_next[:-1]).astype("u1")

    def _seam(self, falling: np.ndarray, rising: np.ndarray) -> int:
        """Shared prefix of a falling and a rising suffix with the same first symbol."""
        if not len(falling) or not len(rising):
            return 0
        runs = [int(self.run_end[x[0]] - x[0]) + 1 for x in (falling, rising)]
        return min(*runs, self.depth)


def suffixes_by_doubling(names: np.ndarray, enough: int) -> np.ndarray:
    """The order of all suffixes over a large alphabet, by their first ``enough`` names at least.

    The first ranks come from as many names as fit into 63 bits; every round
    then ranks twice as many.
    """
    bits = int(names.max() + 1).bit_length()
    rank, width = np.zeros(len(names), "i8"), 63 // bits
    for k in range(width):
        rank <<= bits
        rank[: max(len(names) - k, 0)] += names[k:] + 1
    while True:
        order = np.argsort(rank)
        ranked = rank[order]
        new = np.append(0, np.cumsum(ranked[1:] != ranked[:-1]))
        if width >= min(enough, len(names)) or new[-1] + 1 == len(names):
            return order
        rank = np.empty(len(names), "i8")
        rank[order] = new
        after = np.zeros(len(names), "i8")
        after[:-width] = rank[width:] + 1
        rank, width = rank * (len(names) + 1) + after, width * 2


def _shared_prefix(text: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Symbols that each suffix in ``order`` shares with the one before, up to ``depth``."""
    shared = np.zeros(len(order), "u1")
    open_, end = np.arange(1, len(order)), len(text) - 1
    for k in range(depth):
        a, b = order[open_] + k, order[open_ - 1] + k
        open_ = open_[(np.maximum(a, b) <= end) & (text[np.minimum(a, end)] == text[np.minimum(b, end)])]
        shared[open_] += 1
    return shared


def sorted_suffixes(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffix array and common prefixes (up to ``depth``) of a text that ends with its only 0.

    Suffixes that share ``depth`` symbols or more stand in any order.

    Suffixes at turning points, where the text stops falling and starts to
    rise, are sorted first: a first induction sorts the pieces between them,
    equal pieces get one name, and the much shorter text of names is sorted.
    A second induction sorts all suffixes from them.
    """
    level = _Induction(text, depth)
    turns = level.turns
    seeds = turns[np.argsort(text[turns], kind="stable")]
    rough, _ = level.sort(seeds, np.zeros(len(seeds), "u1"))
    is_turn = np.zeros(len(text), bool)
    is_turn[turns] = True
    pieces = rough[is_turn[rough]]
    number = np.empty(len(text), "i8")
    number[turns] = np.arange(len(turns))
    ends = np.append(turns[1:], len(text) - 1)[number[pieces]] + 1
    lengths = ends - pieces
    same = np.zeros(len(pieces), bool)
    open_ = np.flatnonzero(lengths[1:] == lengths[:-1]) + 1
    k = 0
    while len(open_):
        open_ = open_[text[pieces[open_] + k] == text[pieces[open_ - 1] + k]]
        k += 1
        same[open_[lengths[open_] == k]] = True
        open_ = open_[lengths[open_] > k]
    names = np.empty(len(turns), "i8")
    names[number[pieces]] = np.cumsum(~same) - 1
    # Every piece has at least two symbols that are its own.
    turns = turns[suffixes_by_doubling(names, depth // 2 + 1)]
    return level.sort(turns, _shared_prefix(text, turns, depth))


def equal_windows(symbols: np.ndarray, lengths: np.ndarray, window: int) -> np.ndarray:
    """A number per window start, the same where the windows are equal."""
    ends = np.cumsum(lengths)
    text = np.insert(symbols.astype("u2") + np.uint16(2), ends, 1)
    order, shared = sorted_suffixes(np.append(text, np.uint16(0)), window)
    classes = np.empty(len(order), "i8")
    classes[order] = np.cumsum(shared < window) - 1
    starts = np.ones(len(text), bool)
    ends = ends + np.arange(1, len(ends) + 1)
    starts[(ends[:, None] - np.arange(1, window + 1)).ravel()] = False
    return classes[:-1][starts]


def _without(text: bytes, gone: np.ndarray) -> bytes:
    return np.frombuffer(text, "u1")[~gone].tobytes() if gone.any() else text


def remove_repeated_bytes(docs: DataFrame, window: int) -> DataFrame:
    """Cut the bytes of strings of ``window`` bytes that smaller documents have too.

    See ``remove_repeats`` for columns and odd rows; ``_symbols`` counts bytes.
    """
    rule = Rule(window, max(1, window // 2), lambda t: np.frombuffer(t, "u1"), equal_windows, "u1", _without)
    return remove_repeats(docs, rule)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes removed from every document because a smaller one has the same 50 bytes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_bytes(docs, 50).select(
        "doc_id", F.col("_symbols").alias("n_bytes"), F.col("_removed").alias("n_removed"),
        F.col("_spans").alias("n_spans"), F.sha2("_kept", 256).alias("kept_sha256"),
    )
