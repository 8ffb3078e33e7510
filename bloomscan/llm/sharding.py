"""Assign rows to storage shards by descending a weighted hash tree."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bloomscan.llm.common import number_rows, read_table, text_or_empty


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree: its place, its number and its share of the rows."""

    region: str
    rack: str
    number: int
    weight: float = 1.0


def uniform_tree(shards: int, per_rack: int = 4, racks: int = 2) -> list[Shard]:
    """``shards`` equal shards, filled rack by rack and region by region."""
    return [
        Shard(f"region-{i // (per_rack * racks)}", f"rack-{i // per_rack}", i) for i in range(shards)
    ]


def with_new_region(tree: list[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree with one more shard in a region of its own.

    No old subtree changes its weight, so rows move only to the new shard.
    """
    number = max((s.number for s in tree), default=-1) + 1
    return [*tree, Shard(f"region-of-{number}", f"rack-of-{number}", number, weight)]


def _children(tree: list[Shard]) -> list[dict[str, dict[str, float]]]:
    """Per level: parent -> child -> weight of the child's subtree."""
    levels: list[dict[str, dict[str, float]]] = [{}, {}, {}]
    for s in tree:
        if s.weight <= 0:
            raise ValueError(f"shard {s.number} needs a positive weight")
        path = ["", s.region, f"{s.region}/{s.rack}", str(s.number)]
        for level, parent, child in zip(levels, path, path[1:]):
            children = level.setdefault(parent, {})
            children[child] = children.get(child, 0.0) + s.weight
    return levels


def _descend(key: Column, parent: Column, level: dict[str, dict[str, float]]) -> Column:
    """The child with the smallest weighted draw.

    Each draw is exponential with the subtree's weight as its rate, and
    depends on the key and that child alone.  A changed weight therefore moves
    keys only into or out of the changed child.
    """
    nodes = F.create_map(*[
        x
        for name, children in level.items()
        for x in (
            F.lit(name),
            F.array(*[F.struct(F.lit(c).alias("node"), F.lit(float(w)).alias("weight")) for c, w in children.items()]),
        )
    ])

    def draw(child: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(child["node"], key), 11) + F.lit(0.5)) / F.lit(float(2**53))
        return F.struct((-F.log(uniform) / child["weight"]).alias("draw"), child["node"].alias("node"))

    return F.array_min(F.transform(nodes[parent], draw))["node"]


def shard_of(df: DataFrame, key: str, tree: list[Shard], into: str) -> DataFrame:
    """Add ``into``, the shard that ``key`` reaches from the root of ``tree``.

    Only the key and the tree decide.  All null keys go to one shard.
    """
    node: Column = F.lit("")
    for level, children in enumerate(_children(tree)):
        df = df.withColumn(f"_node{level}", _descend(F.col(key), node, children))
        node = F.col(f"_node{level}")
    return df.withColumn(into, node.cast("int")).drop("_node0", "_node1", "_node2")


def shard_documents(docs: DataFrame, tree: list[Shard], grown: list[Shard]) -> DataFrame:
    """Place every document in a shard, with a gapless slot inside the shard.

    Reads ``doc_id`` and ``text`` and ignores other columns.  A null text has
    size 1 like an empty one.  Repeated ``doc_id`` values share a shard but get
    slots of their own; an empty table gives an empty result.
    """
    text = text_or_empty()
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    rows = shard_of(shard_of(rows, "doc_id", tree, "shard"), "doc_id", grown, "grown_shard")
    placed = number_rows(rows, ["shard"], ["doc_id", "text_crc32", "size"], "slot")
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread the documents over 16 shards, with the shard each takes when a 17th joins."""
    tree = uniform_tree(16)
    return shard_documents(read_table(spark, data_dir, "documents"), tree, with_new_region(tree))
