"""Benchmark passages in documents, against a comparison of every window."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from bloomscan.llm import decontamination
from bloomscan.llm.decontamination import LocatingIndex, contaminated_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def expected(docs, items, size):
    windows = {}
    for name, text in items:
        words = WORD.findall(lowered(text))
        width = min(size, len(words))
        for s in range(len(words) - width + 1 if width else 0):
            windows.setdefault(tuple(words[s : s + width]), set()).add(name)
    out = {}
    for i, text in docs:
        found = list(WORD.finditer(lowered(text)))
        words = [m[0] for m in found]
        hit, names = [False] * len(words), set()
        for width in {len(w) for w in windows}:
            for s in range(len(words) - width + 1):
                if tuple(words[s : s + width]) in windows:
                    hit[s : s + width] = [True] * width
                    names |= windows[tuple(words[s : s + width])]
        out[i] = (len(words), sum(hit), sorted(str(n) for n in names if n is not None))
    return out


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(2)
    words = ["river", "Lake", "algae", "été", "ÉTÉ", "x1", "7", "of", "in"]
    items = [(n, " ".join(rng.choices(words, k=k))) for n, k in enumerate([12, 10, 14, 30, 11, 3, 9])]
    items += [(7, None), (8, ""), (9, "?!"), (None, items[0][1]), (3, items[1][1]), (10, items[2][1].upper())]
    texts = [" ".join(rng.choices([*words, "other", "word"], k=rng.randint(0, 90))) for _ in range(60)]
    for t in range(0, 60, 4):
        texts[t] += "...\n" + rng.choice(items)[1].__str__().replace(" ", ", ") + "; " + texts[t][:40]
    texts += [None, "", " ", items[3][1] * 2, items[1][1], items[1][1], "of " * 5000]
    return list(enumerate(texts)), items


@pytest.mark.parametrize(("hashed", "shard", "searched"), [(1 << 20, 1 << 23, 1 << 23), (50, 300, 60)])
def test_equals_comparing_every_window(spark, tables, monkeypatch, hashed, shard, searched):
    docs, items = tables
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    monkeypatch.setattr(decontamination, "SEARCHED", searched)
    frame = spark.createDataFrame([(i, t, "extra", "extra") for i, t in docs], "doc_id long, text string, _items string, number string")
    got = contaminated_documents(frame.repartition(2), benchmark, 10).collect()
    want = expected(docs, items, 10)
    assert {r.doc_id: (r._words, r._hit, r._items) for r in got} == want
    for r in got:
        inside = [(r.text.encode()[s.start : s.stop]).decode() for s in r._spans]
        assert sum(len(WORD.findall(lowered(t))) for t in inside) == r._hit
    monkeypatch.setattr(decontamination, "HASHED", hashed)
    monkeypatch.setattr(decontamination, "SHARD", shard)
    for _, text in docs[:20]:
        raw = (text or "").encode()
        _, starts, stops = decontamination.hashed_words(raw)
        assert [lowered(raw[a:b].decode()) for a, b in zip(starts, stops)] == WORD.findall(lowered(text))


def test_empty_tables(spark, tables):
    docs = spark.createDataFrame(tables[0], "doc_id long, text string")
    benchmark = spark.createDataFrame(tables[1], "item_id int, text string")
    assert contaminated_documents(docs.limit(0), benchmark, 10).count() == 0
    clean = contaminated_documents(docs, benchmark.limit(0), 10).collect()
    assert {(r._hit, len(r._items), len(r._spans)) for r in clean} == {(0, 0, 0)}


def test_index_locates_every_suffix():
    text = np.append(np.random.default_rng(1).integers(1, 4, 500), 0)
    index = LocatingIndex(text)
    assert sorted(index.locate(np.arange(len(text)))) == list(range(len(text)))
