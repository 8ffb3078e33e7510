"""Near-duplicate vectors: binary codes by iterative quantisation, multi-index search, exact rerank."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bloomscan.llm.common import cut_lineage, read_table
from bloomscan.llm.components import components

#: The rotations are learned on at most so many vectors; all vectors are indexed.
SAMPLE_ROWS = 10_000
CODE_BITS = 64
#: Vectors are compared if one of so many tables holds both under the same key of so
#: many bits.  At a cosine of 0.9 that finds over 90% of the pairs, however many vectors
#: there are; closer pairs are found more often.
TABLES, KEY_BITS = 96, 21
#: Vectors at the cosine threshold differ in far fewer bits, unrelated ones in far more.
CANDIDATE_BITS = 20


def learn_rotations(sample: np.ndarray, count_bits: int, rounds: int = 50, seed: int = 42) -> tuple[np.ndarray, list[np.ndarray]]:
    """The mean and projections whose signs are balanced binary codes, of so many bits in all.

    Principal directions are rotated so that the projected vectors lie close to
    the corners of a cube: corners and rotation are fitted in turn.  Every
    projection starts from another random rotation and ends in another code.
    """
    mean = sample.mean(axis=0)
    centred = sample - mean
    bits = min(CODE_BITS, sample.shape[1])
    _, directions = np.linalg.eigh(centred.T @ centred)
    directions = directions[:, ::-1][:, :bits]
    projected = (centred @ directions).astype("f4")
    rng = np.random.default_rng(seed)
    projections = []
    for _ in range(-(-count_bits // bits)):
        rotation = np.linalg.qr(rng.standard_normal((bits, bits)))[0].astype("f4")
        for _ in range(rounds):
            left, _, right = np.linalg.svd(np.sign(projected @ rotation).T @ projected)
            rotation = (left @ right).T
        projections.append(directions @ rotation)
    return mean, projections


def binary_codes(vectors: DataFrame, mean: np.ndarray, projections: list[np.ndarray]) -> DataFrame:
    """Add ``code``, a long with the first projection's signs, and ``keys``, one for each table.

    Keys are cut from the signs of all projections, laid end to end.
    """
    weights = 1 << np.arange(KEY_BITS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centred = batch.column("unit").flatten().to_numpy().reshape(-1, len(mean)) - mean
            signs = np.concatenate([centred @ p > 0 for p in projections], axis=1)
            code = np.zeros((len(signs), CODE_BITS), bool)
            code[:, : projections[0].shape[1]] = signs[:, : projections[0].shape[1]]
            keys = np.stack([signs[:, t * KEY_BITS : (t + 1) * KEY_BITS] @ weights for t in range(TABLES)], axis=1)
            ends = pa.array(np.arange(len(keys) + 1) * TABLES, pa.int32())
            batch = batch.append_column("code", pa.array(np.packbits(code, axis=1).view("<i8").ravel()))
            yield batch.append_column("keys", pa.ListArray.from_arrays(ends, pa.array(keys.ravel(), pa.int64())))

    return vectors.mapInArrow(run, "vec_id bigint, unit array<double>, code bigint, keys array<bigint>")


def _candidates(codes: DataFrame) -> DataFrame:
    """Pairs ``a`` < ``b`` with a common key in a table and codes that differ in few bits."""
    entries = codes.select("vec_id", "code", F.posexplode("keys").alias("number", "key")).select(
        "vec_id", "code", (F.col("number") * (1 << KEY_BITS) + F.col("key")).alias("key")
    )
    x, y = entries.alias("x"), entries.alias("y")
    near = F.bit_count(F.col("x.code").bitwiseXOR(F.col("y.code"))) <= CANDIDATE_BITS
    both = x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.vec_id") < F.col("y.vec_id")) & near)
    return both.select(F.col("x.vec_id").alias("a"), F.col("y.vec_id").alias("b")).distinct()


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``unit``, the vector at length 1, for one usable vector of every id."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    exact = vectors.where("vec_id IS NOT NULL").where(finite).select("vec_id", F.col("embedding").cast("array<double>").alias("v"))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    return exact.withColumn("norm", norm).where("norm > 0").select(
        "vec_id", F.transform("v", lambda x: x / F.col("norm")).alias("unit")
    ).dropDuplicates(["vec_id"])


def linked_vectors(units: DataFrame, cosine: float) -> DataFrame:
    """Pairs ``a`` < ``b`` of ``vec_id`` whose unit vectors, all of one size, have at least this cosine."""
    sample = units.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ROWS).toPandas()["unit"]
    if sample.empty:
        return units.select(F.col("vec_id").alias("a"), F.col("vec_id").alias("b")).limit(0)
    mean, projections = learn_rotations(np.stack(sample), TABLES * KEY_BITS)
    coded = cut_lineage(binary_codes(units, mean, projections))
    unit = coded.select("vec_id", "unit")
    both = _candidates(coded).join(unit.toDF("a", "unit_a"), "a").join(unit.toDF("b", "unit_b"), "b")
    dot = F.aggregate(F.zip_with("unit_a", "unit_b", lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
    return both.where(dot >= cosine).select("a", "b")


def near_duplicate_vectors(vectors: DataFrame, cosine: float) -> DataFrame:
    """Link vectors of at least this cosine and group what the links connect.

    Reads ``vec_id`` and ``embedding`` and ignores other columns.  Vectors that
    are null, zero, hold null or non-finite components or have another length
    than most link with nothing.  Rows that repeat an id get the same result.
    Returns ``vec_id``, ``n_links``, ``component_id`` (the smallest id reachable)
    and ``kept`` (whether that is the row's own id).

    Equal vectors are searched as one, under their smallest id, and links are
    counted from the sizes of such groups: a vector with very many copies costs
    no more than another.
    """
    units = cut_lineage(unit_vectors(vectors))
    usual = units.agg(F.mode(F.size("unit"), True)).first()[0]
    units = units.where(F.size("unit") == F.lit(usual))
    groups = cut_lineage(units.groupBy("unit").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies")))
    links = cut_lineage(linked_vectors(groups.select("vec_id", "unit"), cosine))
    sizes = groups.select(F.col("vec_id").alias("b"), "copies")
    ends = links.union(links.select("b", "a"))
    counts = ends.join(sizes, "b").groupBy(F.col("a").alias("vec_id")).agg(F.sum("copies").alias("others"))
    reached = components(links).toDF("vec_id", "component_id")
    # Stored apart from the groups, so that rows of a very common vector can be split among tasks.
    decided = cut_lineage(
        groups.join(counts, "vec_id", "left").join(reached, "vec_id", "left").where("copies > 1 OR others > 0").select(
            "unit", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
            F.coalesce("component_id", "vec_id").alias("component_id"),
        )
    )
    linked = units.join(decided, "unit").select("vec_id", "n_links", "component_id")
    component = F.coalesce("component_id", "vec_id")
    return vectors.select("vec_id").join(linked, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.9 or more."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"), cosine=0.9)
