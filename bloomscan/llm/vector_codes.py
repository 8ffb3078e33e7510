"""Compress vectors to short codes: a codebook per part, found with bounds instead of all distances.

Every part of a vector keeps its closest codebook entries with lower bounds on
their distances, and one bound for all entries beyond.  When the entries move, bounds
shrink by the distance moved.  Only parts whose bounds no longer prove the nearest entry
are compared again, in whole numbers, first with the entries they keep.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bloomscan.llm.common import read_table

SCALE = 1024
#: Larger components could leave the range of exact sums.
LARGEST = 1 << 23
#: Vectors that share a row while they are fitted.
BLOCK = 4096
#: Closest entries kept per part: at first, and the range they adapt in.
KEPT, LEAST_KEPT, MOST_KEPT = 16, 4, 64
#: A block keeps twice as many if more than this share of its parts left their bounds.
LOST = 0.2


@dataclass
class Nearest:
    """For the vectors of a block: closest entries in order, their lower bounds, one bound for the others."""

    entries: np.ndarray
    bounds: np.ndarray
    outer: np.ndarray

    def pack(self) -> bytes:
        return b"".join([self.entries.astype("u1").tobytes(), _down(self.bounds).tobytes(), _down(self.outer).tobytes()])

    @staticmethod
    def unpack(packed: bytes, rows: int) -> Nearest:
        kept = (len(packed) // rows - 4) // 5
        edge = rows * kept
        numbers = np.frombuffer(packed[edge:], "f4").astype("f8")
        entries = np.frombuffer(packed[:edge], "u1").reshape(rows, kept).astype("i8")
        return Nearest(entries, numbers[:edge].reshape(rows, kept), numbers[edge:])


def _down(bounds: np.ndarray) -> np.ndarray:
    """As 32-bit numbers that are not larger."""
    return np.nextafter(bounds.astype("f4"), np.float32(-np.inf))


def search_all(parts: np.ndarray, book: np.ndarray, kept: int) -> Nearest:
    """The ``kept`` nearest entries of every part; equal distances go by index."""
    x, c = parts.astype("f8"), book.astype("f8")
    # Whole numbers below 2**53 throughout, so these sums are exact.
    distances = (x * x).sum(axis=1)[:, None] - 2 * (x @ c.T) + (c * c).sum(axis=1)
    keys = distances.astype("i8") * 256 + np.arange(len(book))
    if kept < len(book):
        keys = np.partition(keys, kept, axis=1)[:, : kept + 1]
    keys.sort(axis=1)
    roots = np.sqrt(keys >> 8)
    outer = roots[:, kept] if kept < len(book) else np.full(len(parts), np.inf)
    return Nearest(keys[:, :kept] & 255, roots[:, :kept], outer)


def search_again(parts: np.ndarray, book: np.ndarray, moved: np.ndarray, before: Nearest) -> Nearest:
    """The nearest entries after each entry moved by at most ``moved``."""
    rows, kept = before.entries.shape
    entries, bounds = before.entries.copy(), before.bounds - moved[before.entries]
    outer = before.outer - moved.max()
    own = np.sqrt(((parts - book[entries[:, 0]]) ** 2).sum(axis=1))
    bounds[:, 0] = own
    # Ordered bounds: what lies at a place or beyond it is at least so far away.
    beyond = np.minimum.accumulate(np.column_stack([bounds[:, 1:], outer])[:, ::-1], axis=1)[:, ::-1]
    needed = (beyond <= (own * (1 + 1e-9) + 1e-6)[:, None]).sum(axis=1)
    lost, open_ = needed == kept, np.flatnonzero((needed > 0) & (needed < kept))
    if lost.mean() > LOST:
        return search_all(parts, book, min(2 * kept, MOST_KEPT))
    near = entries[open_]
    keys = ((parts[open_, None, :] - book[near]) ** 2).sum(axis=2) * 256 + near
    keys.sort(axis=1)
    entries[open_], bounds[open_] = keys & 255, np.sqrt(keys >> 8)
    if lost.any():
        again = search_all(parts[lost], book, kept)
        width = again.entries.shape[1]
        entries[lost, :width], bounds[lost, :width], outer[lost] = again.entries, again.bounds, again.outer
    useful = max(LEAST_KEPT, int(needed[~lost].max(initial=0)) + 1)
    if useful < kept:
        outer = np.minimum(outer, bounds[:, useful:].min(axis=1))
    return Nearest(entries[:, :useful], bounds[:, :useful], outer)


def _blocks(vectors: DataFrame, size: int) -> DataFrame:
    """Vectors as whole numbers, many to a row; their other columns go along unread."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, BLOCK):
                part = batch.slice(begin, BLOCK)
                numbers = np.floor(part["embedding"].flatten().to_numpy().astype("f8") * SCALE)
                if np.abs(numbers).max() > LARGEST:
                    raise ValueError(f"components above {LARGEST // SCALE} cannot be coded")
                sink = pa.BufferOutputStream()
                others = part.drop_columns(["embedding"])
                with pa.ipc.new_stream(sink, others.schema) as stream:
                    stream.write_batch(others)
                yield pa.RecordBatch.from_pydict({
                    "rows": pa.array([part.num_rows], pa.int32()), "numbers": [numbers.astype("<i4").tobytes()],
                    "others": [sink.getvalue().to_pybytes()], "nearest": pa.array([None], pa.list_(pa.binary())),
                })

    usable = vectors.where(F.size("embedding") == size)
    return usable.mapInArrow(run, "rows int, numbers binary, others binary, nearest array<binary>")


def _parts(row: dict, parts: int) -> np.ndarray:
    """A block's numbers as [part, vector, component]."""
    return np.frombuffer(row["numbers"], "<i4").reshape(row["rows"], parts, -1).transpose(1, 0, 2).astype("i8")


def _assigned(blocks: DataFrame, books: np.ndarray, moved: np.ndarray) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            found = []
            for i, numbers in enumerate(_parts(row, len(books))):
                if row["nearest"] is None:
                    near = search_all(numbers, books[i], min(KEPT, books.shape[1]))
                else:
                    near = search_again(numbers, books[i], moved[i], Nearest.unpack(row["nearest"][i], row["rows"]))
                found.append(near.pack())
            yield pa.RecordBatch.from_pydict({
                "rows": pa.array([row["rows"]], pa.int32()), "numbers": [row["numbers"]], "others": [row["others"]],
                "nearest": pa.array([found], pa.list_(pa.binary())),
            })

    return blocks.mapInArrow(run, blocks.schema)


def _codes(row: dict) -> np.ndarray:
    """A block's codes as [part, vector]."""
    return np.stack([Nearest.unpack(near, row["rows"]).entries[:, 0] for near in row["nearest"]])


def _moved_books(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """Every entry replaced by the mean of its parts; a task sums up before anything is sent."""
    parts, entries, size = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((parts * entries, size), "i8"), np.zeros(parts * entries, "i8")
        for row in (row for batch in batches for row in batch.to_pylist()):
            for i, (code, numbers) in enumerate(zip(_codes(row), _parts(row, parts))):
                np.add.at(sums, code + i * entries, numbers)
                counts += np.bincount(code + i * entries, minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({
            "place": pa.array(used, pa.int32()), "n": counts[used], **{f"s{j}": sums[used, j] for j in range(size)}
        })

    names = ["n", *(f"s{j}" for j in range(size))]
    summed = blocks.mapInArrow(run, "place int, " + ", ".join(f"{c} bigint" for c in names))
    after = books.reshape(-1, size).copy()
    # One row per entry, however many vectors there are.
    for place, count, *total in summed.groupBy("place").agg(*(F.sum(c).alias(c) for c in names)).collect():
        after[place] = np.array(total) // count
    return after.reshape(books.shape)


def compress_vectors(
    vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4
) -> tuple[DataFrame, np.ndarray]:
    """Code vectors with learned codebooks; returns the coded rows and the codebooks.

    Reads ``vec_id`` and ``embedding`` and keeps all other columns.  Components
    become whole numbers (1024 times their value, rounded down) and vectors are cut
    into equal parts.  A part's codebook starts as that part of the vectors with
    the smallest ids (at most 256) and moves to the mean of its members in each
    round.  Adds (or replaces) ``_code``, the entries' indexes as bytes, and ``_error``, the
    squared distances to them.  Vectors that are null or empty, hold null or
    non-finite components or have another length than most are left out.
    Repeated rows are coded each, and null ids come last.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.drop("_code", "_error").where(finite & (F.size("embedding") > 0))
    size = usable.agg(F.mode(F.size("embedding"), True)).first()[0] or parts
    if size % parts:
        raise ValueError(f"vectors of {size} components have no {parts} equal parts")
    first = usable.where(F.size("embedding") == size).orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries)
    seeds = np.array([r[0] for r in first.select("embedding").collect()], "f8").reshape(-1, parts, size // parts)
    books = np.floor(seeds * SCALE).astype("i8").transpose(1, 0, 2)

    blocks, moved = _blocks(usable, size), np.zeros(books.shape[:2])
    for _ in range(rounds if len(seeds) else 0):
        assigned = _assigned(blocks, books, moved).persist()
        after = _moved_books(assigned, books)
        moved = np.sqrt(((after - books) ** 2).sum(axis=2)) * (1 + 1e-9)
        blocks.unpersist()
        blocks, books = assigned, after
    return _coded(_assigned(blocks, books, moved), usable, books), books


def _coded(blocks: DataFrame, vectors: DataFrame, books: np.ndarray) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            codes = _codes(row)
            error = sum(
                ((numbers - book[code]) ** 2).sum(axis=1) for numbers, book, code in zip(_parts(row, len(books)), books, codes)
            )
            packed = pa.array([c.tobytes() for c in codes.T.astype("u1")], pa.binary())
            for others in pa.ipc.open_stream(row["others"]):
                yield others.append_column("_code", packed).append_column("_error", pa.array(error, pa.int64()))

    schema = vectors.drop("embedding").schema.add("_code", "binary").add("_error", "long")
    return blocks.mapInArrow(run, schema)


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in order, as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def coded_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all embeddings and their errors, also summed over equal labels."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding", "label")
    coded, books = compress_vectors(vectors)
    coded = coded.persist()
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.sum("_error").alias("label_error"))
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("_code")).alias("code"), F.col("_error").alias("error"), "label_error",
        F.lit(codebook_digest(books)).alias("codebooks_sha256"),
    )
