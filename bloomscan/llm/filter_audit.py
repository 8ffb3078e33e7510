"""Audit how text filters interact: what each removes in every order, and its fair share.

Filters form a removal game: a set of filters is worth the documents that at least one
of them removes.  Its values for all sets follow from one small table, the documents
counted by the filters they fail, so the texts are read once whatever the number of orders.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bloomscan.llm.common import read_table, text_or_empty

#: The filters' names; filter i is bit i of a set.
FILTERS = "ABCDE"
_COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def text_failures(text: Column) -> list[Column]:
    """Whether a text is too short, repetitive, loud or marked up.

    Fewer than 100 words; fewer than 80% distinct words; more than 10% of the
    characters A to Z; any of the characters # $ % & * |.
    """
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    loud = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return [
        F.size(words) < 100,
        F.size(F.array_distinct(words)) * 100 < F.size(words) * 80,
        loud * 100 > F.length(text) * 10,
        text.rlike(r"[#$%&*|]"),
    ]


def failure_counts(docs: DataFrame, labels: DataFrame, part: str) -> DataFrame:
    """Documents per ``part`` (null: empty) and set of failed text filters.

    ``n`` counts all, ``first`` those whose text no smaller ``doc_id`` has, all
    others fail the last filter.  ``good`` and ``toxic`` say how they are labelled.
    Copies are combined before they are shuffled, and meet as a few counts.
    """
    failed = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(text_failures(text_or_empty()))), F.lit(0))
    rows = docs.select(
        "doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), failed.alias("failed"),
        F.unhex(F.sha2(text_or_empty().cast("binary"), 256)).alias("digest"),
    )
    marks = labels.groupBy("doc_id").agg(*(F.max(F.coalesce(F.col(c) == 1, F.lit(False))).alias(n) for c, n in (("quality", "good"), ("toxic", "toxic"))))
    kinds = ["part", "failed", "good", "toxic"]
    texts = rows.join(marks, "doc_id", "left").fillna(False, ["good", "toxic"]).groupBy("digest", *kinds).agg(
        F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("smallest")
    )
    # A text has at most one row here per part and labelling, however many copies there are.
    order = Window.partitionBy("digest").orderBy(F.col("smallest").asc_nulls_last(), *kinds)
    first = texts.withColumn("first", (F.row_number().over(order) == 1).cast("long"))
    return first.groupBy(*kinds).agg(F.sum("n").alias("n"), F.sum("first").alias("first"))


def removed_by_sets(failing: np.ndarray) -> list[int]:
    """For every set of filters, the documents that fail any of them.

    ``failing`` counts documents by the exact set that they fail.
    """
    sets = np.arange(len(failing))
    return [int(failing[(sets & s) > 0].sum()) for s in sets]


def shapley_sums(worth: list[int]) -> list[int]:
    """Each player's marginal worth, summed over all orders, from the potential of the game.

    The potential of a set is its worth plus the potentials of the sets with one
    player less, divided by its size.  Here a set of k players carries k! times
    its potential, so all numbers stay whole.
    """
    players = (len(worth) - 1).bit_length()
    potential = [0] * len(worth)
    for s in range(1, len(worth)):
        smaller = sum(potential[s ^ (1 << i)] for i in range(players) if s >> i & 1)
        potential[s] = factorial(s.bit_count() - 1) * worth[s] + smaller
    return [potential[-1] - players * potential[-1 - (1 << i)] for i in range(players)]


def audit_part(counts: pd.DataFrame) -> pd.DataFrame:
    """All orders and steps for the at most 64 count rows of one part."""
    full = 1 << len(FILTERS)

    def game(rows: pd.DataFrame) -> list[int]:
        failing = np.zeros(full, "i8")
        np.add.at(failing, rows["failed"], rows["first"])
        np.add.at(failing, rows["failed"] + full // 2, rows["n"] - rows["first"])
        return removed_by_sets(failing)

    removed, good, toxic = game(counts), game(counts[counts["good"]]), game(counts[counts["toxic"]])
    shares, total = shapley_sums(removed), int(counts["n"].sum())
    out = []
    for order in permutations(range(len(FILTERS))):
        before = 0
        for step, i in enumerate(order, 1):
            after = before | 1 << i
            gone = removed[after] - removed[before]
            out.append((
                counts["part"].iloc[0], "".join(FILTERS[f] for f in order), step, total - removed[after], gone,
                removed[1 << i] - gone, removed[-1] - removed[full - 1 - (1 << i)],
                good[after] - good[before], toxic[after] - toxic[before], shares[i],
            ))
            before = after
    return pd.DataFrame(out, columns=["part", "filter_order", "step", *_COUNTS])


def audit_filters(docs: DataFrame, labels: DataFrame, part: str) -> DataFrame:
    """One row per part, order of the filters and step, with what happens at that step.

    Reads ``doc_id``, ``text`` (null: empty) and ``part`` of the documents and
    ``doc_id``, ``quality`` and ``toxic`` of the labels; other columns are
    ignored.  The last filter removes copies of a text with a smaller id; ids that
    are null count as largest, and of rows with equal ids and texts one is the first.
    ``shapley`` is what a filter removes, summed over all orders.  Without documents there are no rows.
    """
    schema = "part string, filter_order string, step int, " + ", ".join(f"{c} bigint" for c in _COUNTS)
    return failure_counts(docs, labels, part).groupBy("part").applyInPandas(audit_part, schema)


def audited_document_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of all documents by language."""
    return audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), "lang")
