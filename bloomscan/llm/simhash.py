"""Near-duplicate detection by SimHash fingerprints of word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bloomscan.llm.common import cut_lineage, read_table, text_or_empty
from bloomscan.llm.components import components

SEED = 42
#: A fingerprint has two segments of 32 bits: of at most three differing bits,
#: one segment has at most one.
SEGMENT_BITS = 32
MAX_DISTANCE = 3


def fingerprint(text: str, words: int) -> int:
    """The SimHash of a text: a bit is set if it is in over half the shingle hashes.

    Words are split at ASCII white space after lowering A to Z; a text with
    fewer than ``words`` words is one shingle, one without words gives 0.
    """
    line = b" ".join(text.encode().lower().split())
    if not line:
        return 0
    gaps = np.flatnonzero(np.frombuffer(line, "u1") == 32).tolist()
    starts = [0, *(g + 1 for g in gaps)]
    stops = [*gaps[words - 1:], len(line)]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(line[a:b], SEED) for a, b in zip(starts, stops)])
    bits = np.unpackbits(np.frombuffer(hashes, "u1").reshape(-1, 8), axis=1)
    return int.from_bytes(np.packbits(bits.sum(axis=0, dtype="i8") * 2 > len(bits)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (64 bits as a long) of every row's whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py(), words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])

    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprint bigint"
    )


def linked_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Pairs ``a`` < ``b`` of distinct fingerprints that differ in at most ``distance`` bits.

    Every segment is indexed 32 times, each time with another bit as wildcard,
    so segments one bit apart share an entry.  A pair is taken from one entry
    per segment only: the one whose wildcard is the differing bit, or the
    first for equal segments.
    """
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"two segments find at most {MAX_DISTANCE} differing bits")

    def segment(of: Column, number: Column) -> Column:
        return F.when(number == 0, F.shiftrightunsigned(of, SEGMENT_BITS)).otherwise(of.bitwiseAND(F.lit(0xFFFFFFFF)))

    bits = F.array(*[F.lit(1 << i) for i in range(SEGMENT_BITS)])
    entries = (
        prints.select("fingerprint", F.explode(F.array(F.lit(0), F.lit(1))).alias("number"))
        .select("fingerprint", "number", F.explode(bits).alias("wildcard"))
        .withColumn("rest", segment(F.col("fingerprint"), F.col("number")).bitwiseAND(F.bitwise_not("wildcard")))
    )
    left, right = entries.withColumnRenamed("fingerprint", "a"), entries.withColumnRenamed("fingerprint", "b")
    differing = F.col("a").bitwiseXOR(F.col("b"))
    here = segment(differing, F.col("number"))
    return (
        left.join(right, ["number", "wildcard", "rest"])
        .where((F.col("a") < F.col("b")) & (F.bit_count(differing) <= distance))
        .where((here == F.col("wildcard")) | ((here == 0) & (F.col("wildcard") == 1)))
        .select("a", "b")
    )


def near_duplicates(docs: DataFrame, words: int, distance: int) -> DataFrame:
    """Group documents whose fingerprints are linked by at most ``distance`` differing bits.

    Reads ``doc_id`` and ``text`` (null counts as empty) and ignores other
    columns.  Texts without words share the fingerprint 0.  Returns a row per
    input row with ``doc_id``, ``fingerprint`` and ``component_id``, the
    smallest ``doc_id`` reachable.  Equal fingerprints are compared once.
    """
    rows = cut_lineage(fingerprints(docs, words))
    distinct = cut_lineage(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    groups = components(linked_fingerprints(distinct.select("fingerprint"), distance))
    member = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    smallest = member.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = member.join(smallest, "component").select("fingerprint", "component_id")
    return rows.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents within two bits of each other over three-word shingles."""
    grouped = near_duplicates(read_table(spark, data_dir, "documents"), words=3, distance=2)
    return grouped.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
