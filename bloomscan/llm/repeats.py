"""Remove what a document repeats from documents with smaller ids, at any corpus size.

Texts are sequences of symbols (bytes or words) and a window is a run of so
many symbols.  Every window has an anchor: the smallest hash among the short
grams inside it, so equal windows have equal anchors.  Only windows whose anchor
occurs in several documents can repeat.  They are cut out as stretches, sent to
the shard of their anchor and compared there exactly; the answers go back to
the documents.  Texts stay where they were read: only hashes and stretches move.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType

from bloomscan.llm.common import cut_lineage, new_folder, text_or_empty

#: Symbols hashed at a time.
CHUNK = 1 << 17
#: Text that is read as one block, and text whose stretches make up one shard.  Tasks
#: hold one of either at a time, so a larger corpus has more of them, not larger ones.
BLOCK_BYTES, SHARD_BYTES = 1 << 24, 1 << 21
#: An anchor found in more documents has its windows dealt out one by one, by
#: their own hashes, so a passage that very many documents quote is not one shard's.
#: That costs a whole window per symbol, and so many stretches take less than 1 MB.
HOT_DOCUMENTS = 10_000
#: Null document ids count as larger than all others.
NO_ID = np.iinfo("i8").max
_BASE, _INVERSE = np.uint64(0x9E3779B97F4A7C15), np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_PARTS = "part int, block int, {}"


@dataclass(frozen=True)
class Rule:
    """What counts as a repeat.

    ``symbols`` gives the hashed symbols of a text and ``classes`` tells, for
    stretches laid end to end (symbols, lengths), which windows are equal: a
    number per window start, the same for equal windows.
    """

    window: int
    gram: int
    symbols: Callable[[bytes], np.ndarray]
    classes: Callable[[np.ndarray, np.ndarray, int], np.ndarray]
    #: Symbols are stored in stretches with this type.
    stored: str
    keep: Callable[[bytes, np.ndarray], bytes]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Hashes:
    """Hashes of any run of symbols in constant time, from one running sum."""

    _powers = np.ones(1, "u8"), np.ones(1, "u8")

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        if len(Hashes._powers[0]) <= n:
            size = max(n + 1, CHUNK * 4)
            Hashes._powers = tuple(
                np.cumprod(np.concatenate([[np.uint64(1)], np.full(size, b)])) for b in (_BASE, _INVERSE)
            )
        self.sums = np.zeros(n + 1, "u8")
        np.cumsum(mixed(symbols.astype("u8") + np.uint64(1)) * Hashes._powers[0][:n], out=self.sums[1:])

    def runs(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return mixed((self.sums[stops] - self.sums[starts]) * Hashes._powers[1][starts] + (stops - starts).astype("u8"))

    def every(self, length: int) -> np.ndarray:
        """The hashes of all runs of one length."""
        n = max(len(self.sums) - length, 0)
        return mixed((self.sums[length:] - self.sums[:n]) * Hashes._powers[1][:n] + np.uint64(length))


@dataclass
class Stretches:
    """Windows with the same anchor that follow each other: starts ``first`` to ``last``."""

    document: np.ndarray
    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray


def _chunks(texts: pa.ChunkedArray, rule: Rule) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Texts in lots: the first text's number, all symbols, and each text's end."""
    lot: list[np.ndarray] = []
    begin = size = 0
    for number, text in enumerate(texts):
        lot.append(rule.symbols(text.as_py()))
        size += len(lot[-1])
        if size >= CHUNK:
            yield begin, np.concatenate(lot), np.cumsum([*map(len, lot)])
            lot, size, begin = [], 0, number + 1
    if lot:
        yield begin, np.concatenate(lot), np.cumsum([*map(len, lot)])


def _stretches(hashes: Hashes, ends: np.ndarray, rule: Rule) -> Stretches:
    if len(hashes.sums) <= rule.window:
        return Stretches(*np.zeros((3, 0), "i8"), np.zeros(0, "u8"))
    anchor, width = hashes.every(rule.gram), 1
    span = rule.window - rule.gram + 1
    while width < span:
        step = min(width, span - width)
        anchor = np.minimum(anchor[: len(anchor) - step], anchor[step:])
        width += step
    count = len(anchor)
    edge = np.zeros(count + 1, bool)
    edge[1:-1] = anchor[1:] != anchor[:-1]
    starts = np.concatenate([[0], ends[:-1]])
    inside = np.clip(ends - rule.window + 1, starts, None)  # from here on, windows would leave the document
    edge[np.minimum(starts, count)] = edge[np.minimum(inside, count)] = True
    edge[0] = edge[-1] = True
    bounds = np.flatnonzero(edge)
    first, stop = bounds[:-1], bounds[1:]
    document = np.searchsorted(ends, first, side="right")
    valid = first < inside[document]
    return Stretches(document[valid], first[valid], stop[valid] - 1, anchor[first[valid]])


def _split_hot(found: Stretches, hot: np.ndarray, hashes: Hashes, window: int) -> Stretches:
    """Stretches of hot anchors become single windows, dealt by their own hashes."""
    if not hot.any():
        return found
    counts = np.where(hot, found.last - found.first + 1, 1)
    owner = np.repeat(np.arange(len(counts)), counts)
    step = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    first = found.first[owner] + step
    last = np.where(hot[owner], first, found.last[owner])
    anchor = np.where(hot[owner], hashes.runs(first, first + window), found.anchor[owner])
    return Stretches(found.document[owner], first, last, anchor)


def _joined(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _packed(data: bytes) -> bytes:
    """Compressed, after its size: stretches overlap, so most of their text is a repeat."""
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _unpacked(column: pa.ChunkedArray, kind: str) -> list[np.ndarray]:
    rows = column.to_pylist()
    return [np.frombuffer(pa.decompress(r[8:], int.from_bytes(r[:8], "little"), "zstd"), kind) for r in rows]


def _all_unpacked(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *_unpacked(column, kind)])


def _places(anchors: np.ndarray, parts: int) -> np.ndarray:
    """Each anchor's shard and, in the lower half, its 32-bit key there.

    Shards grow in number with the data, so keys stay short.  Different anchors
    with one key cost a comparison, nothing else.
    """
    spread = mixed(anchors)
    return (spread >> np.uint64(32)) % np.uint64(parts) << np.uint64(32) | spread & np.uint64(0xFFFFFFFF)


def _by_part(block: int, places: np.ndarray, columns: list[np.ndarray]) -> pa.Table:
    """One row of packed arrays per shard."""
    part = places >> np.uint64(32)
    order = np.argsort(part, kind="stable")
    cuts = np.flatnonzero(np.diff(part[order])) + 1
    numbers = part[order][np.concatenate([[0], cuts]).astype("i8")] if len(part) else part
    packed = [[x.tobytes() for x in np.split(c[order], cuts)] if len(part) else [] for c in columns]
    return pa.table(
        [pa.array(numbers.astype("i4")), pa.array([block] * len(numbers), pa.int32()), *(pa.array(p, pa.binary()) for p in packed)],
        names=["part", "block", *(f"c{i}" for i in range(len(columns)))],
    )


def _gather(symbols: np.ndarray, first: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The symbols of many ranges, laid end to end."""
    before = np.cumsum(lengths) - lengths
    return symbols[np.arange(lengths.sum()) + np.repeat(first - before, lengths)]


def _ids(table: pa.Table) -> np.ndarray:
    return table["doc_id"].cast(pa.int64()).fill_null(NO_ID).to_numpy()


def _shared(
    found: Stretches, anchors: np.ndarray, hot: np.ndarray, hashes: Hashes, window: int, parts: int
) -> Stretches:
    """The stretches whose anchor other documents have too; ``anchors`` are sorted places."""
    if not len(anchors):
        return Stretches(*(x[:0] for x in (found.document, found.first, found.last, found.anchor)))
    places = _places(found.anchor, parts)
    at = np.minimum(np.searchsorted(anchors, places), len(anchors) - 1)
    hit = anchors[at] == places
    kept = Stretches(found.document[hit], found.first[hit], found.last[hit], found.anchor[hit])
    return _split_hot(kept, hot[at[hit]], hashes, window)


def _sorted_anchors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    anchors, hot = _joined(table["c0"], "u8"), _joined(table["c1"], "?")
    order = np.argsort(anchors)
    return anchors[order], hot[order]


def remove_repeats(docs: DataFrame, rule: Rule) -> DataFrame:
    """Cut every symbol covered by a window that also starts in a document with a smaller id.

    Reads ``doc_id`` and ``text`` (null counts as empty) and keeps all other
    columns.  Windows are judged on the input, not on what is left, and never
    cross documents.  Adds ``_symbols``, ``_removed``, ``_spans`` (runs removed)
    and ``_kept`` (the bytes that remain).  Rows with equal ids do not count as
    smaller than each other; rows without an id come last.
    """
    spark = docs.sparkSession
    size = docs.agg(F.count(F.lit(1)).alias("rows"), F.sum(F.octet_length("text")).alias("bytes")).first()
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = max(buckets, (size["bytes"] or 0) // SHARD_BYTES)
    block_rows = max(size["rows"] * BLOCK_BYTES // max(size["bytes"] or 0, 1), 1)
    # The id's upper bits are the partition's number, the lower 33 count its rows.
    row = F.monotonically_increasing_id()
    inside = F.floor(row.bitwiseAND(F.lit((1 << 33) - 1)) / F.lit(block_rows)) % (1 << 16)
    block = (F.spark_partition_id() % (1 << 15) * (1 << 16) + inside).cast("int")
    # Bucketed as read, without a shuffle: every task writes its own blocks.
    name = f"text_blocks_{uuid.uuid4().hex}"
    (
        docs.withColumn("text", text_or_empty().cast("binary")).withColumn("block", block)
        .write.format("parquet").option("compression", "zstd").option("path", new_folder(spark, "text-blocks"))
        .bucketBy(buckets, "block").saveAsTable(name)
    )
    texts = spark.table(name)
    slim = texts.select("block", "doc_id", "text")

    def anchors_of(table: pa.Table) -> pa.Table:
        anchors, documents = [], []
        for begin, symbols, ends in _chunks(table["text"], rule):
            found = _stretches(Hashes(symbols), ends, rule)
            anchors.append(_places(found.anchor, parts))
            documents.append(found.document + begin)
        keys, owners = np.concatenate([np.zeros(0, "u8"), *anchors]), np.concatenate([np.zeros(0, "i8"), *documents])
        order = np.argsort(keys, kind="stable")
        keys, owners = keys[order], owners[order]
        new = np.ones(len(keys), bool)
        new[1:] = keys[1:] != keys[:-1]
        once = new.copy()
        once[1:] |= owners[1:] != owners[:-1]
        starts = np.flatnonzero(new)
        counts = np.add.reduceat(once.astype("i4"), starts) if len(starts) else np.zeros(0, "i4")
        return _by_part(table["block"][0].as_py(), keys[starts], [keys[starts].astype("u4"), counts.astype("i4")])

    def repeated(table: pa.Table) -> pa.Table:
        sizes = [len(x) // 4 for x in table["c0"].to_pylist()]
        keys = _joined(table["c0"], "u4") | np.uint64(table["part"][0].as_py() << 32)
        counts = _joined(table["c1"], "i4")
        distinct, at = np.unique(keys, return_inverse=True)
        total = np.bincount(at, counts, len(distinct))[at]
        rows = [
            (b, keys[o : o + n][hit].tobytes(), (total[o : o + n][hit] > HOT_DOCUMENTS).tobytes())
            for b, o, n in zip(table["block"].to_pylist(), np.cumsum([0, *sizes]).tolist(), sizes)
            if (hit := total[o : o + n] > 1).any()
        ]
        return pa.table([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int32(), pa.binary(), pa.binary()))], names=["block", "c0", "c1"])

    def stretches_of(table: pa.Table, shared: pa.Table) -> pa.Table:
        anchors, hot = _sorted_anchors(shared)
        ids = _ids(table)
        out: dict[int, list[tuple]] = defaultdict(list)
        for begin, symbols, ends in _chunks(table["text"], rule):
            hashes = Hashes(symbols)
            found = _shared(_stretches(hashes, ends, rule), anchors, hot, hashes, rule.window, parts)
            address = hashes.runs(found.first, found.last + rule.window)
            order = np.lexsort((ids[found.document + begin], address))
            address, owner = address[order], ids[found.document + begin][order]
            starts = np.flatnonzero(np.append(True, address[1:] != address[:-1])) if len(address) else order
            lowest, highest = owner[starts], owner[np.append(starts[1:], len(owner)) - 1] if len(starts) else owner
            # By shard and then in the order of the text, where neighbours have much in common.
            part = _places(found.anchor[order[starts]], parts) >> np.uint64(32)
            position = np.lexsort((order[starts], part))
            part, one, lowest, highest = part[position], order[starts][position], lowest[position], highest[position]
            lengths = found.last[one] - found.first[one] + rule.window
            text = _gather(symbols.astype(rule.stored), found.first[one], lengths)
            columns = [a.tobytes() for a in (text, lengths.astype("i4"), lowest, highest - lowest)]
            cuts = np.flatnonzero(np.append(part[1:] != part[:-1], True)) + 1 if len(part) else np.zeros(0, "i8")
            stops = zip((np.cumsum(lengths)[cuts - 1] * text.itemsize).tolist(), (4 * cuts).tolist(), (8 * cuts).tolist())
            begins = 0, 0, 0
            for number, ends_ in zip(part[cuts - 1].tolist(), stops):
                (a, b, c), (x, y, z), begins = begins, ends_, ends_
                out[number].append((columns[0][a:x], columns[1][b:y], columns[2][c:z], columns[3][c:z]))
        numbers = [pa.array(list(out), pa.int32()), pa.array([table["block"][0].as_py() for _ in out], pa.int32())]
        packed = [pa.array([_packed(b"".join(r[i] for r in rows)) for rows in out.values()], pa.binary()) for i in range(4)]
        return pa.table([*numbers, *packed], names=["part", "block", "c0", "c1", "c2", "c3"])

    def compared(table: pa.Table) -> pa.Table:
        return _smallest_owners(table, rule)

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        return _cut_texts(table, answers, rule, parts)

    anchors = slim.groupBy("block").applyInArrow(anchors_of, _PARTS.format("c0 binary, c1 binary"))
    shared = cut_lineage(anchors.groupBy("part").applyInArrow(repeated, "block int, c0 binary, c1 binary"))
    stretches = slim.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(
        stretches_of, _PARTS.format("c0 binary, c1 binary, c2 binary, c3 binary")
    )
    owners = stretches.groupBy("part").applyInArrow(compared, "block int, c2 binary, c3 binary, c4 binary")
    nothing = F.lit(None).cast("binary")
    answers = cut_lineage(
        shared.select("block", "c0", "c1", nothing.alias("c2"), nothing.alias("c3"), nothing.alias("c4"))
        .union(owners.select("block", nothing, nothing, "c2", "c3", "c4"))
    )
    schema = StructType([f for f in docs.schema if f.name != "text"])
    for column in ("_symbols", "_removed", "_spans"):
        schema = schema.add(column, LongType())
    return texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(cut, schema.add("_kept", BinaryType()))


#: Ranges of windows within a stretch whose smallest owner is the same.
_ANSWER = np.dtype([("first", "<i4"), ("count", "<i4")])


def _may_share_windows(hashes: Hashes, begins: np.ndarray, rule: Rule) -> np.ndarray:
    """Which of these different stretches have another one's anchor; only they can have equal windows."""
    grams = begins[:, None] + np.arange(rule.window - rule.gram + 1)
    anchors = hashes.runs(grams, grams + rule.gram).min(axis=1)
    _, at, counts = np.unique(anchors, return_inverse=True, return_counts=True)
    return counts[at] > 1


def _smallest_owners(table: pa.Table, rule: Rule) -> pa.Table:
    """For one shard's stretches: which windows start in a document with a smaller id."""
    by_row = _unpacked(table["c1"], "i4")
    lengths, all_symbols = np.concatenate(by_row).astype("i8"), _all_unpacked(table["c0"], rule.stored)
    lowest = _all_unpacked(table["c2"], "i8")
    highest = lowest + _all_unpacked(table["c3"], "i8")
    stops = np.cumsum(lengths)
    hashes = Hashes(all_symbols)
    address = hashes.runs(stops - lengths, stops)
    block = np.repeat(table["block"].to_numpy(), [len(x) for x in by_row])
    distinct, one, at = np.unique(address, return_index=True, return_inverse=True)
    smallest = np.full(len(distinct), NO_ID)
    np.minimum.at(smallest, at, lowest)
    begins, sizes = (stops - lengths)[one], lengths[one]
    windows = sizes - rule.window + 1
    owner = np.repeat(smallest, windows)
    alike = _may_share_windows(hashes, begins, rule)
    if alike.any():
        classes = rule.classes(_gather(all_symbols, begins[alike], sizes[alike]), sizes[alike], rule.window)
        compared = np.repeat(alike, windows)
        least = np.full(int(classes.max()) + 1, NO_ID)
        np.minimum.at(least, classes, owner[compared])
        owner[compared] = least[classes]
    # Ranges of equal owners inside each stretch.
    starts = np.cumsum(windows) - windows
    edge = np.append(True, owner[1:] != owner[:-1])
    edge[starts] = True
    first = np.flatnonzero(edge)
    count = np.diff(np.append(first, len(owner)))
    stretch = np.repeat(np.arange(len(sizes)), windows)[first]
    # Every block that has the stretch gets its ranges, unless no row there has a larger id.
    ranges = np.bincount(stretch, minlength=len(sizes))
    before = np.cumsum(ranges) - ranges
    row = np.repeat(np.arange(len(at)), ranges[at])
    which = _gather(np.arange(len(first)), before[at], ranges[at])
    useful = owner[first[which]] < highest[row]
    row, which = row[useful], which[useful]
    order = np.argsort(block[row], kind="stable")
    row, which = row[order], which[order]
    answer = np.empty(len(row), _ANSWER)
    answer["first"], answer["count"] = first[which] - starts[stretch[which]], count[which]
    cuts = np.flatnonzero(np.diff(block[row])) + 1
    columns = [np.split(x, cuts) for x in (address[row], owner[first[which]], answer)] if len(row) else [[], [], []]
    blocks = block[row][np.append(0, cuts).astype("i8")] if len(row) else block[:0]
    return pa.table(
        [pa.array(blocks.astype("i4")), *(pa.array([_packed(x.tobytes()) for x in c], pa.binary()) for c in columns)],
        names=["block", "c2", "c3", "c4"],
    )


def _cut_texts(table: pa.Table, answers: pa.Table, rule: Rule, parts: int) -> pa.Table:
    """Apply the answers to one block's texts."""
    present = answers["c0"].is_valid()
    anchors, hot = _sorted_anchors(answers.filter(present))
    found = answers.filter(answers["c2"].is_valid())
    address, owner = _all_unpacked(found["c2"], "u8"), _all_unpacked(found["c3"], "i8")
    ranges = _all_unpacked(found["c4"], _ANSWER)
    order = np.argsort(address, kind="stable")
    address, owner, ranges = address[order], owner[order], ranges[order]
    ids, texts = _ids(table), table["text"]
    results: list[tuple[int, int, int, bytes]] = []
    for begin, symbols, ends in _chunks(texts, rule):
        gone = np.zeros(len(symbols), bool)
        if len(address):
            hashes = Hashes(symbols)
            mine = _shared(_stretches(hashes, ends, rule), anchors, hot, hashes, rule.window, parts)
            here = hashes.runs(mine.first, mine.last + rule.window)
            low, high = np.searchsorted(address, here), np.searchsorted(address, here, side="right")
            row = np.repeat(np.arange(len(here)), high - low)
            which = _gather(np.arange(len(address)), low, high - low)
            earlier = owner[which] < ids[mine.document[row] + begin]
            row, which = row[earlier], which[earlier]
            first = mine.first[row] + ranges["first"][which]
            change = np.zeros(len(symbols) + 1, "i4")
            np.add.at(change, first, 1)
            np.add.at(change, first + ranges["count"][which] + rule.window - 1, -1)
            gone = np.cumsum(change[:-1]) > 0
        start = 0
        for number, end in enumerate(ends.tolist(), begin):
            mask = gone[start:end]
            removed = int(np.count_nonzero(mask))
            spans = int(mask[0]) + int(np.count_nonzero(mask[1:] > mask[:-1])) if removed else 0
            results.append((end - start, removed, spans, rule.keep(texts[number].as_py(), mask)))
            start = end
    columns = list(zip(*results)) or [[], [], [], []]
    kept = table.drop_columns(["text", "block"])
    for name, column, kind in zip(("_symbols", "_removed", "_spans", "_kept"), columns, [pa.int64()] * 3 + [pa.binary()]):
        kept = kept.append_column(name, pa.array(column, kind))
    return kept
