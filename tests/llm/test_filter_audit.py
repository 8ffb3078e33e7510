"""The filter audit against a replay of every order on every document."""

from __future__ import annotations

import re
from itertools import permutations

import pytest

from bloomscan.llm.filter_audit import audit_filters, shapley_sums

SPACE = re.compile(r"[\x20\x09-\x0D]+")


def fails(rows, row):
    words = [w for w in SPACE.split(row[1] or "") if w]
    text = row[1] or ""
    return {
        "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search("[#$%&*|]", text)),
        "E": any((r[1] or "") == text and r[0] < row[0] for r in rows),
    }


def replayed(rows, marks):
    failing = {r[0]: fails(rows, r) for r in rows}
    out, shares = {}, {}
    for part in {r[2] or "" for r in rows}:
        ids = [r[0] for r in rows if (r[2] or "") == part]
        for order in permutations("ABCDE"):
            left = set(ids)
            for step, f in enumerate(order, 1):
                gone = {i for i in left if failing[i][f]}
                left -= gone
                every = {i for i in ids if failing[i][f]}
                alone = sum(1 for i in every if sum(failing[i].values()) == 1)
                shares[part, f] = shares.get((part, f), 0) + len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), len(every) - len(gone), alone,
                    sum(marks.get(i, (0, 0))[0] == 1 for i in gone), sum(marks.get(i, (0, 0))[1] == 1 for i in gone),
                ]
    return {k: (*v, shares[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


@pytest.fixture(scope="module")
def rows():
    long = " ".join(f"w{i}" for i in range(120))
    texts = [long, long, long + " #", "LOUD TEXT", "", None, " \t", "a " * 150, "a " * 150 + "$", long.upper(), "é" * 30 + "ABC", "LOUD TEXT"]
    return [(i, t, ["en", "de", None, ""][i % 4], "x") for i, t in enumerate(texts * 2)]


def test_equals_a_replay_of_every_order(spark, rows):
    marks = {i: (i % 2, int(i % 3 == 0)) for i in range(0, 20, 2)} | {1: (None, 1)}
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, part string").repartition(3)
    labels = spark.createDataFrame([(i, *m) for i, m in marks.items()], "doc_id long, quality int, toxic int")
    got = audit_filters(docs, labels, "lang").collect()
    assert len(got) == 3 * 600
    assert {tuple(r[:3]): tuple(r[3:]) for r in got} == replayed(rows, marks)


def test_without_documents_or_labels(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, part string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(docs.limit(0), labels, "lang").count() == 0
    assert {r.good_lost for r in audit_filters(docs, labels, "lang").collect()} == {0}


def test_shares_of_a_small_game():
    # Player 0 alone earns 1, player 1 alone 2, both 4: over both orders 1 + 2 and 2 + 3.
    assert shapley_sums([0, 1, 2, 4]) == [3, 5]
