"""Vector codes against codebooks fitted by comparing everything."""

from __future__ import annotations

import math

import numpy as np
import pytest

from bloomscan.llm import vector_codes
from bloomscan.llm.vector_codes import codebook_digest, compress_vectors, search_again, search_all


def fitted(vectors, parts, entries, rounds):
    numbers = np.floor(np.array(vectors, "f8") * 1024).astype("i8").reshape(len(vectors), parts, -1)
    books = numbers[:entries].transpose(1, 0, 2).copy()

    def nearest():
        return np.stack([((numbers[:, p, None] - books[p]) ** 2).sum(axis=2).argmin(axis=1) for p in range(parts)], axis=1)

    for _ in range(rounds):
        codes = nearest()
        for p in range(parts):
            for e in range(books.shape[1]):
                if (codes[:, p] == e).any():
                    books[p, e] = numbers[codes[:, p] == e, p].sum(axis=0) // (codes[:, p] == e).sum()
    codes = nearest()
    error = sum(((numbers[:, p] - books[p][codes[:, p]]) ** 2).sum(axis=1) for p in range(parts))
    return codes, error, books


@pytest.mark.parametrize(("entries", "count"), [(256, 900), (40, 700), (256, 60)])
def test_equals_comparing_everything(spark, monkeypatch, entries, count):
    rng = np.random.default_rng(count)
    vectors = (rng.normal(size=(30, 16))[rng.integers(0, 30, count)] + rng.normal(size=(count, 16)) / 5).round(2)
    vectors[5::7] = vectors[5]
    odd = [None, [], [None] * 16, [math.nan] * 16, [math.inf] + [0.0] * 15, [1.0] * 8]
    rows = [(i, v, "extra") for i, v in enumerate([*odd, *vectors.tolist()])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, _code string").repartition(3)
    coded, books = compress_vectors(frame, parts=4, entries=entries)
    codes, error, expected = fitted(vectors, 4, entries, 4)
    assert (books == expected).all()
    got = {r.vec_id - len(odd): (bytes(r._code), r._error) for r in coded.collect()}
    assert got == {i: (bytes(c.tolist()), int(e)) for i, (c, e) in enumerate(zip(codes, error))}


def test_bounds_settle_most_parts_and_never_the_wrong_way():
    rng = np.random.default_rng(3)
    parts, book = rng.integers(-900, 900, (800, 4)), rng.integers(-900, 900, (200, 4))
    near = search_all(parts, book, 16)
    for scale in (0, 1, 5, 40, 400):
        after = book + rng.integers(-scale, scale + 1, book.shape)
        near = search_again(parts, after, np.sqrt(((after - book) ** 2).sum(axis=1)), near)
        book = after
        assert (near.entries[:, 0] == ((parts[:, None] - book) ** 2).sum(axis=2).argmin(axis=1)).all()


def test_empty_table(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    coded, books = compress_vectors(empty)
    assert coded.count() == 0 and coded.columns == ["vec_id", "_code", "_error"]
    assert codebook_digest(books) == codebook_digest(np.zeros(0))


def test_blocks_keep_more_entries_when_many_parts_leave_their_bounds():
    rng = np.random.default_rng(4)
    parts, book = rng.integers(-900, 900, (300, 4)), rng.integers(-900, 900, (200, 4))
    near = search_again(parts, book[::-1], np.full(200, 4000.0), search_all(parts, book, 8))
    assert near.entries.shape[1] == 16 <= vector_codes.MOST_KEPT
