"""Pack tokenized documents into training sequences with minimum bin slack."""

from __future__ import annotations

import base64
import functools
import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bloomscan.llm.common import read_table, text_or_empty

#: GPT-2's split of a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: Pieces that wait in a task for partners; half of them stay as choice for later ones.
POOL_PIECES = 4_000
BATCH_TOKENS = 2_000_000
SCHEMA = (
    "start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
)


def fullest_window(counts: dict[int, int], capacity: int) -> list[int]:
    """The lengths, from a multiset, that leave the least slack in one window.

    The longest piece is always taken, so none is left to the end.  For the
    rest, bit ``n`` of a bitset says that some of the lengths seen so far sum
    to ``n``; repeated lengths enter in doubling lots.  The bitsets are walked
    back from the highest reachable sum.
    """
    first = max(counts)
    room = capacity - first
    within = (1 << (room + 1)) - 1
    reachable, lots = [1], []
    for length in sorted(counts, reverse=True):
        left, lot = counts[length] - (length == first), 1
        while left > 0 and length <= room and not reachable[-1] >> room & 1:
            take = min(lot, left)
            lots.append((length, take))
            reachable.append((reachable[-1] | reachable[-1] << length * take) & within)
            left, lot = left - take, lot * 2
    chosen, total = [first], reachable[-1].bit_length() - 1
    for (length, take), before in zip(reversed(lots), reversed(reachable[:-1])):
        if not before >> total & 1:
            chosen += [length] * take
            total -= length * take
    return chosen


@functools.lru_cache(maxsize=1)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={END_OF_TEXT: len(merges)})


class _Packer:
    """Cuts the documents of one task into pieces and fills windows with them."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.sequence = capacity, first_sequence
        self.pool: dict[int, list[tuple]] = defaultdict(list)
        self.waiting = 0
        self.done: list[tuple] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        for start in range(0, len(ids), self.capacity):
            piece = ids[start : start + self.capacity]
            row = (doc_id, start, len(piece), piece.tobytes(), len(ids))
            if len(piece) == self.capacity:
                self._emit([row])
            else:
                self.pool[len(piece)].append(row)
                self.waiting += 1
        if self.waiting >= POOL_PIECES:
            self.fill(POOL_PIECES // 2)

    def fill(self, keep: int) -> None:
        while self.waiting > keep:
            rows = []
            for length in fullest_window({n: len(x) for n, x in self.pool.items()}, self.capacity):
                rows.append(self.pool[length].pop())
                if not self.pool[length]:
                    del self.pool[length]
            self.waiting -= len(rows)
            self._emit(rows)

    def _emit(self, rows: list[tuple]) -> None:
        offset = 0
        for row in rows:
            self.done.append((*row, self.sequence, offset))
            offset += row[2]
        self.sequence += 1


def pack_documents(docs: DataFrame, ranks: str, capacity: int, end_id: int) -> DataFrame:
    """Lay the tokens of all documents into sequences of at most ``capacity``.

    Reads ``doc_id`` and ``text`` (null counts as empty) and ignores other
    columns.  Every document ends with ``end_id``, so an empty one has one
    token.  Long documents are cut into whole windows and a rest; rests share
    windows.  Each task packs its own partition, so nothing is shuffled and a
    lost task is repeated alone; a partition leaves at most its last windows
    partly empty.  Returns a row per piece: ``doc_id``, ``start``, ``length``,
    ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and
    ``offset``.  ``ranks`` is the path of a file of merge ranks.
    """
    with open(ranks, "rb") as f:
        spec = f.read()
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoding(spec).encode
        packer = _Packer(capacity, TaskContext.get().partitionId() << 33)

        def packed(schema: pa.Schema) -> pa.RecordBatch:
            rows, packer.done = packer.done, []
            return pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows), schema)], schema=schema)

        tokens, schema = 0, None
        for batch in batches:
            kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            names = ["start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            schema = pa.schema([("doc_id", batch.schema.field("doc_id").type), *zip(names, kinds)])
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids = np.array([*encode(text.as_py(), allowed_special="all"), end_id], "<u4")
                packer.add(doc_id.as_py(), ids)
                tokens += len(ids)
                if tokens >= BATCH_TOKENS and packer.done:
                    yield packed(schema)
                    tokens = 0
        packer.fill(0)
        if packer.done:
            yield packed(schema)

    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(run, f"doc_id {id_type}, {SCHEMA}")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 2048 tokens."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = pack_documents(read_table(spark, data_dir, "documents"), ranks, capacity=2048, end_id=1)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
