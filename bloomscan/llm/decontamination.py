"""Find benchmark passages in training documents with an FM-index per shard of the documents.

A task indexes a few megabytes of documents at a time and searches the benchmark's
windows in them, so documents are read once and nothing is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bloomscan.llm.common import read_table
from bloomscan.llm.fm_index import BitRanks
from bloomscan.llm.repeats import Hashes
from bloomscan.llm.suffix_array import suffixes_by_doubling

#: Letters hashed at a time, letters indexed together, and letters of benchmark text searched together.
HASHED, SHARD, SEARCHED = 1 << 20, 1 << 23, 1 << 23
#: Every so many text positions, an index keeps the place of the suffix.
SAMPLED = 8
#: Symbols of an index: its end, a break between stretches, then the benchmark's words.
BREAK, FIRST_WORD = 1, 2

_LOWER = np.arange(256, dtype="u1")
_LOWER[65:91] += 32
#: Letters of words: digits, a to z, and all that is not ASCII.
_WORD = np.zeros(256, bool)
_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True
_GAP = re.compile(rb"[^0-9A-Za-z\x80-\xff]")


def hashed_words(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A 64-bit hash of every lower-cased word, and where the words start and stop."""
    found, begin = [], 0
    while begin < len(text):
        gap = _GAP.search(text, begin + HASHED)
        stop = gap.start() if gap else len(text)
        letters = _LOWER[np.frombuffer(text, "u1", stop - begin, begin)]
        inside = np.zeros(len(letters) + 2, bool)
        inside[1:-1] = _WORD[letters]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        found.append((Hashes(letters).runs(edges[::2], edges[1::2]), edges[::2] + begin, edges[1::2] + begin))
        begin = stop
    if not found:
        return np.zeros(0, "u8"), np.zeros(0, "i8"), np.zeros(0, "i8")
    return tuple(np.concatenate(columns) for columns in zip(*found))


@dataclass
class Windows:
    """The distinct windows of some benchmark items."""

    #: Hashes of the items' words, sorted; word i is symbol ``FIRST_WORD`` + i.
    words: np.ndarray
    #: Symbols from the last word to the first, then 0.
    reversed: np.ndarray
    lengths: np.ndarray
    #: Pairs of a window and an item that has it, by window.
    owned: np.ndarray
    owners: np.ndarray
    names: list[str]

    @staticmethod
    def of(items: list[tuple[str, bytes]], size: int) -> Windows:
        hashes = [hashed_words(text)[0] for _, text in items]
        words = np.unique(np.concatenate([np.zeros(0, "u8"), *hashes]))
        rows, owners = [np.zeros((0, size), "i8")], []
        for number, item in enumerate(hashes):
            symbols = np.searchsorted(words, item) + FIRST_WORD
            width = min(size, len(symbols))
            if width:
                views = np.lib.stride_tricks.sliding_window_view(symbols, width)[:, ::-1]
                rows.append(np.pad(views, ((0, 0), (0, size - width))))
                owners += [number] * len(views)
        distinct, at = np.unique(np.concatenate(rows), axis=0, return_inverse=True)
        pairs = np.unique(np.column_stack([at.ravel(), np.array(owners, "i8")]), axis=0)
        lengths = (distinct > 0).sum(axis=1)
        return Windows(words, distinct, lengths, pairs[:, 0], pairs[:, 1], [name for name, _ in items])


class LocatingIndex:
    """A text's Burrows-Wheeler transform as a wavelet tree, with sampled suffix positions.

    The text holds small whole numbers and ends with its only 0.
    """

    def __init__(self, text: np.ndarray):
        order = suffixes_by_doubling(text, len(text))
        counts = np.bincount(text)
        self.size, self.smaller = len(text), np.cumsum(counts) - counts
        kept = order % SAMPLED == 0
        self.marked, self.places = BitRanks(kept), order[kept]
        self.levels: list[tuple[int, BitRanks, int]] = []
        last = text[order - 1]
        for shift in reversed(range(int(text.max()).bit_length())):
            bits = (last >> shift & 1).astype(bool)
            self.levels.append((shift, BitRanks(bits), int(np.count_nonzero(~bits))))
            last = np.concatenate([last[~bits], last[bits]])
        self.first = self._ranks(np.arange(len(counts)), np.zeros(len(counts), "i8"))

    def _ranks(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        for shift, bits, zeros in self.levels:
            ones = bits.ones(rows)
            rows = np.where(symbols >> shift & 1, zeros + ones, rows - ones)
        return rows

    def search(self, windows: Windows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Windows that occur, each with its range of suffixes: backward, a word at a time."""
        open_ = np.arange(len(windows.lengths))
        low, high = np.zeros(len(open_), "i8"), np.full(len(open_), self.size)
        done = []
        for column in windows.reversed.T:
            symbols = column[open_]
            whole = symbols == 0
            done.append((open_[whole], low[whole], high[whole]))
            known = ~whole & (symbols < len(self.smaller))
            open_, symbols, low, high = open_[known], symbols[known], low[known], high[known]
            base = self.smaller[symbols] - self.first[symbols]
            low, high = base + self._ranks(symbols, low), base + self._ranks(symbols, high)
            found = low < high
            open_, low, high = open_[found], low[found], high[found]
        done.append((open_, low, high))
        return tuple(np.concatenate(columns) for columns in zip(*done))

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The text positions of suffixes: walk back to one whose place was kept."""
        places, steps, open_ = np.empty(len(rows), "i8"), 0, np.arange(len(rows))
        while len(open_):
            known = _bits(self.marked, rows)
            places[open_[known]] = self.places[self.marked.ones(rows[known])] + steps
            open_, rows, steps = open_[~known], rows[~known], steps + 1
            symbols = np.zeros(len(rows), "i8")
            for shift, bits, zeros in self.levels:
                one, ones = _bits(bits, rows), bits.ones(rows)
                symbols |= one.astype("i8") << shift
                rows = np.where(one, zeros + ones, rows - ones)
            rows = self.smaller[symbols] + rows - self.first[symbols]
        return places


def _bits(of: BitRanks, at: np.ndarray) -> np.ndarray:
    return (of.words[at >> 6] >> (at & 63).astype("u8") & np.uint64(1)).astype(bool)


def occurrences(documents: list[np.ndarray], windows: Windows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the windows occur in documents given as word hashes.

    Returns each occurrence's document, first word there, and window.  Words that no
    item has part the text into stretches; the index holds those that are long
    enough for a window.
    """
    none = np.zeros((3, 0), "i8")
    if not len(windows.lengths):
        return tuple(none)
    sizes = np.array([len(d) + 1 for d in documents])
    begins = np.cumsum(sizes) - sizes
    symbols = np.full(sizes.sum(), BREAK)
    for begin, words in zip(begins, documents):
        at = np.minimum(np.searchsorted(windows.words, words), len(windows.words) - 1)
        symbols[begin : begin + len(words)] = np.where(windows.words[at] == words, at + FIRST_WORD, BREAK)
    known = np.zeros(len(symbols) + 1, bool)
    known[1:] = symbols != BREAK
    edges = np.flatnonzero(known[1:] != known[:-1])  # the last symbol is a break
    first, stop = edges[::2], edges[1::2]
    long = stop - first >= windows.lengths.min()
    first, lengths = first[long], (stop - first)[long] + 1  # with the break behind
    if not len(first):
        return tuple(none)
    source = np.arange(lengths.sum()) + np.repeat(first - (np.cumsum(lengths) - lengths), lengths)
    index = LocatingIndex(np.append(symbols[source], 0))
    found, low, high = index.search(windows)
    counts = high - low
    rows = np.arange(counts.sum()) + np.repeat(low - (np.cumsum(counts) - counts), counts)
    word = source[index.locate(rows)]
    document = np.searchsorted(begins, word, side="right") - 1
    return document, word - begins[document], np.repeat(found, counts)


def _lots(texts: pa.Array) -> Iterator[tuple[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]]]:
    """Hashed documents, about ``SHARD`` letters at a time, with the first one's number."""
    lot, size, begin = [], 0, 0
    for number, text in enumerate(texts):
        text = text.as_py() or b""
        lot.append(hashed_words(text))
        size += len(text)
        if size >= SHARD:
            yield begin, lot
            lot, size, begin = [], 0, number + 1
    if lot:
        yield begin, lot


def _search_batch(batch: pa.RecordBatch, windows: Windows) -> pa.RecordBatch:
    """Add the windows' occurrences to what earlier windows found."""
    earlier_spans, earlier_items = batch["_spans"].to_pylist(), batch["_items"].to_pylist()
    rows = []
    for begin, lot in _lots(batch["text"].cast(pa.binary())):
        document, word, window = occurrences([hashes for hashes, _, _ in lot], windows)
        order = np.argsort(document, kind="stable")
        cuts = np.searchsorted(document[order], np.arange(len(lot) + 1))
        for number, (hashes, starts, stops) in enumerate(lot):
            here = order[cuts[number] : cuts[number + 1]]
            spans, items = earlier_spans[begin + number], earlier_items[begin + number]
            change = np.zeros(len(hashes) + 1, "i8")
            if len(here):
                seen = np.unique(window[here])
                np.add.at(change, word[here], 1)
                np.add.at(change, word[here] + windows.lengths[window[here]], -1)
                low, high = np.searchsorted(windows.owned, seen), np.searchsorted(windows.owned, seen, side="right")
                owners = {o for a, b in zip(low, high) for o in windows.owners[a:b].tolist()}
                items = sorted({*items, *(windows.names[o] for o in owners if windows.names[o] is not None)})
            for span in spans:
                change[np.searchsorted(starts, span["start"])] += 1
                change[np.searchsorted(starts, span["stop"])] -= 1
            hit = np.cumsum(change) > 0
            edges = np.flatnonzero(np.diff(hit, prepend=False))
            spans = [{"start": int(starts[a]), "stop": int(stops[b - 1])} for a, b in zip(edges[::2], edges[1::2])]
            rows.append((len(hashes), int(hit.sum()), items, spans))
    words, hits, items, spans = zip(*rows) if rows else ([], [], [], [])
    added = [
        ("_words", pa.array(words, pa.int64())), ("_hit", pa.array(hits, pa.int64())),
        ("_items", pa.array(items, pa.list_(pa.string()))),
        ("_spans", pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))),
    ]
    for name, column in added:
        batch = batch.set_column(batch.schema.get_field_index(name), name, column)
    return batch


def _item_lots(benchmark: DataFrame) -> Iterator[list[tuple[str, bytes]]]:
    """The benchmark in lots of bounded size; at least one."""
    lot, size = [], 0
    texts = benchmark.select(F.col("item_id").cast("string"), F.coalesce("text", F.lit("")).cast("binary"))
    for name, text in texts.toLocalIterator():
        lot.append((name, bytes(text)))
        size += len(text)
        if size >= SEARCHED:
            yield lot
            lot, size = [], 0
    yield lot


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    """Mark the words of documents that benchmark items have too, ``window`` in a row.

    Words are runs of digits, letters and characters beyond ASCII, with A to Z
    lower-cased; an item with fewer words counts as one window.  Reads ``text`` of the
    documents and ``item_id`` and ``text`` of the benchmark, where null texts have no
    words; all columns of the documents stay, repeated rows too.  Adds (or replaces) ``_words``,
    ``_hit`` (words inside any occurrence), ``_items`` (sorted ids, as strings, of
    items with an occurrence; those without an id are not listed) and ``_spans``, the
    merged byte ranges to remove from the text.

    The benchmark is sent to the tasks.  A large one is searched in lots of
    bounded size, one after the other.
    """
    nothing = {"_words": "bigint", "_hit": "bigint", "_items": "array<string>", "_spans": "array<struct<start:bigint,stop:bigint>>"}
    found = docs.withColumns({c: (F.lit(0) if t == "bigint" else F.array()).cast(t) for c, t in nothing.items()})
    for items in _item_lots(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(Windows.of(items, window))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield _search_batch(batch, shared.value)

        found = found.mapInArrow(run, found.schema)
    return found


def documents_with_benchmark_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in ten words shared with a benchmark item."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = contaminated_documents(docs, read_table(spark, data_dir, "benchmark"), 10)
    return found.select(
        "doc_id", F.col("_words").alias("n_words"), F.col("_hit").alias("n_hit"),
        F.size("_items").cast("bigint").alias("n_items"), F.sha2(F.array_join("_items", ","), 256).alias("items_sha256"),
        (F.col("_hit") > 0).alias("contaminated"),
    )
