"""Corpus operators on small rows made up here, against brute force."""

from __future__ import annotations

import hashlib
import math
import os
import random
import tracemalloc
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bloomscan.llm import (
    bpe, embeddings, exact_dedup, fm_index, packing, sharding, simhash, suffix_array, toxicity, warc,
)
from bloomscan.llm.common import new_folder

DOCS = "doc_id long, text string, kept string"


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    words = ["river", "lake", "algae", "bloom", "été", "grün", "water", "sample", "é", "in", "of"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 80))) for _ in range(40)]
    shared = " ".join(rng.choices(words, k=60))
    texts += [t + " " + shared + "\n" + t for t in texts[:10]] + texts[:5] + [None, "", "  ", "x", "long " * 3000]
    return [(i, t, "extra") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def without_repeats(rows, window, split):
    """Per document: symbols, removed and kept ones, by looking at every window."""
    texts = {i: split(t or "") for i, t, _ in rows}
    first = {}
    for i in sorted(texts):
        for s in range(len(texts[i]) - window + 1):
            first.setdefault(tuple(texts[i][s : s + window]), i)
    out = {}
    for i, t in texts.items():
        gone = [False] * len(t)
        for s in range(len(t) - window + 1):
            if first[tuple(t[s : s + window])] < i:
                gone[s : s + window] = [True] * window
        out[i] = (len(t), sum(gone), [x for x, g in zip(t, gone) if not g])
    return out


@pytest.mark.parametrize("hot", [0, 200])
def test_repeated_bytes(docs, rows, empty, monkeypatch, hot):
    monkeypatch.setattr("bloomscan.llm.repeats.HOT_DOCUMENTS", hot)
    want = {i: (n, r, bytes(k)) for i, (n, r, k) in without_repeats(rows, 50, lambda t: t.encode()).items()}
    got = suffix_array.remove_repeated_bytes(docs, 50)
    assert {r.doc_id: (r._symbols, r._removed, bytes(r._kept)) for r in got.collect()} == want
    assert got.columns[:2] == ["doc_id", "kept"]
    assert suffix_array.remove_repeated_bytes(empty, 50).count() == 0


def test_texts_are_compared_in_blocks_of_bounded_size(spark, monkeypatch):
    """One input partition becomes many blocks and shards, with the same answers."""
    texts = [(i, f"{i % 7} common passage that is longer than the window of fifty bytes {i}" * 3, 0) for i in range(60)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, kept int").coalesce(1)
    monkeypatch.setattr("bloomscan.llm.repeats.BLOCK_BYTES", 2000)
    monkeypatch.setattr("bloomscan.llm.repeats.SHARD_BYTES", 100)
    before = {t.name for t in spark.catalog.listTables()}
    got = suffix_array.remove_repeated_bytes(docs, 50).collect()
    want = without_repeats(texts, 50, lambda t: t.encode())
    assert {r.doc_id: (r._symbols, r._removed, [*r._kept]) for r in got} == want
    [blocks] = {t.name for t in spark.catalog.listTables() if t.name.startswith("text_blocks")} - before
    sizes = spark.table(blocks).groupBy("block").agg(F.sum(F.octet_length("text")).alias("n")).collect()
    assert len(sizes) > 5 and max(r.n for r in sizes) <= 2500


def test_repeated_words(docs, rows, empty):
    want = {i: (n, r, b" ".join(k)) for i, (n, r, k) in without_repeats(rows, 13, lambda t: t.encode().split()).items()}
    got = fm_index.remove_repeated_words(docs, 13).collect()
    assert {r.doc_id: (r._symbols, r._removed, bytes(r._kept)) for r in got} == want
    assert fm_index.remove_repeated_words(empty, 13).count() == 0


def test_induced_sorting():
    rng = np.random.default_rng(3)
    for _ in range(300):
        text, depth = np.append(rng.integers(1, 4, rng.integers(1, 60)), 0), int(rng.integers(1, 9))
        order, shared = suffix_array.sorted_suffixes(text, depth)
        starts = [tuple(text[i : i + depth]) for i in order]
        assert starts == sorted(tuple(text[i : i + depth]) for i in range(len(text)))
        prefixes = [next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))) for a, b in zip(starts, starts[1:])]
        assert shared.tolist() == [0, *prefixes]


def test_queue_on_disk(monkeypatch):
    text = np.append(np.random.default_rng(1).integers(1, 9, 500), 0)
    want = suffix_array.sorted_suffixes(text, 50)
    monkeypatch.setattr(suffix_array, "QUEUE_BYTES", 100)
    got = suffix_array.sorted_suffixes(text, 50)
    assert all((a == b).all() for a, b in zip(got, want))


def test_bpe_equals_the_tokenizer(docs, rows, empty):
    path = vocabulary("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    odd = ["ΟΔΟΣ Σ", "a\x1cb c\x85d", "I'LL we're 123", "x<|endoftext|>y", "é", "\U0001f600!?", "a" * 3000]
    words = bpe.WordBpe(open(path, "rb").read())
    for text in odd:
        assert words.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    for row in bpe.encode_and_decode(docs, path).collect():
        ids = tokenizer.encode(rows[row.doc_id][1] or "", add_special_tokens=False).ids
        assert (row.ids, row.decoded) == (ids, tokenizer.decode(ids, skip_special_tokens=False))
    assert bpe.encode_and_decode(empty, path).count() == 0


def test_packing_keeps_every_token(docs, rows, empty):
    ranks = vocabulary("byte_bpe_50k.tiktoken")
    tokenizer = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    pieces = packing.pack_documents(docs, ranks, 256, 1).collect()
    texts, sequences = {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        texts[p.doc_id] = texts.get(p.doc_id, b"") + bytes(p.ids)
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert texts == {
        i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4").tobytes() for i, t, _ in rows
    }
    for parts in sequences.values():
        ends = np.cumsum([0, *(n for _, n in sorted(parts))]).tolist()
        assert [o for o, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 256
    assert packing.pack_documents(empty, ranks, 256, 1).count() == 0


def test_fullest_window():
    assert sum(packing.fullest_window({7: 1, 5: 2, 3: 4}, 16)) == 16
    assert packing.fullest_window({9: 3}, 16) == [9]


def test_simhash_groups(docs, rows, empty):
    got = {r.doc_id: r for r in simhash.near_duplicates(docs, words=3, distance=2).collect()}
    prints = {i: simhash.fingerprint(t or "", 3) for i, t, _ in rows}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if ((prints[i] ^ prints[j]) & (2**64 - 1)).bit_count() <= 2) for i in prints}
    assert {i: (r.fingerprint, r.component_id) for i, r in got.items()} == {i: (prints[i], group[i]) for i in prints}
    assert simhash.near_duplicates(empty, words=3, distance=2).count() == 0


def test_exact_dedup_remembers_batches(spark, docs, rows, empty):
    index = exact_dedup.new_index(spark)
    got = exact_dedup.deduplicate(docs, index).collect()
    by_text = {}
    for i, t, _ in rows:
        by_text.setdefault(hashlib.sha256((t or "").encode()).hexdigest(), []).append(i)
    assert all((r.keep_id, r.group_size) == (max(g := by_text[r.text_sha256]), len(g)) for r in got)
    assert sorted(r.doc_id for r in got if r.kept) == sorted(max(g) for g in by_text.values())
    assert not any(r.kept for r in exact_dedup.deduplicate(docs, index).collect())
    assert exact_dedup.deduplicate(empty, index).count() == 0


def test_a_repeated_batch_is_decided_as_before(spark, docs):
    index = exact_dedup.new_index(spark)
    exact_dedup.deduplicate(docs.where("doc_id < 10"), index, "first")
    exact_dedup.deduplicate(docs, index, "second")  # its result is lost
    again = [sorted(map(tuple, exact_dedup.deduplicate(docs, index, "second").collect())) for _ in range(2)]
    assert again[0] == again[1] and any(r[3] for r in again[0])
    assert not any(r.kept for r in exact_dedup.deduplicate(docs, index, "third").collect())


def test_exact_dedup_continues_an_index_the_catalog_does_not_know(spark, docs):
    first = exact_dedup.new_index(spark, buckets=5)
    exact_dedup.deduplicate(docs, first).count()
    # As in a new process: only the files are there.
    spark.sql(f"DROP TABLE {first.table}")
    again = exact_dedup.DigestIndex(spark, first.table, first.path, buckets=3)
    more = docs.union(spark.createDataFrame([(1000, "a text not seen before", "extra")], DOCS))
    assert [r.doc_id for r in exact_dedup.deduplicate(more, again).collect() if r.kept] == [1000]
    assert again.read().count() == again.read().select("digest").distinct().count()


def test_sharding_moves_rows_only_into_the_new_shard(docs, rows, empty):
    tree = sharding.uniform_tree(16)
    got = sharding.shard_documents(docs, tree, sharding.with_new_region(tree)).collect()
    assert all(r.grown_shard in (r.shard, 16) for r in got)
    assert all(r.text_crc32 == zlib.crc32((rows[r.doc_id][1] or "").encode()) for r in got)
    for shard in {r.shard for r in got}:
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert sharding.shard_documents(empty, tree, tree).count() == 0


def test_archives_with_magic_lines_inside_payloads(spark):
    # Made-up pages; some payloads look like records themselves.
    fake = "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    html = [None, "", "<p>é</p>", fake, "a" * 900 + fake * 30, "same" * 400, "same" * 400, "short", "short"]
    pages = spark.createDataFrame([(i, "http://example.org/a b", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    folder = new_folder(spark, "test-archives")
    warc.write_archives(pages, folder)
    got = {r.record_id: (r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for r in warc.read_archives(spark, folder).collect()}
    for i, h in enumerate(html):
        payload = (h or "").encode()
        kind = ("revisit", "<urn:page:6>") if i == 5 else ("response", None)
        assert got[f"<urn:page:{i}>"] == (*kind, len(payload), hashlib.sha1(payload).hexdigest())
    assert len(got) == len(html)


def test_archives_split_differently_when_read_again(spark, monkeypatch):
    # Made-up pages that quote records, so their payloads are read a second time.
    html = [f"{i} WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n" * (i % 7 + 1) for i in range(200)]
    pages = spark.createDataFrame([(i, "http://example.org", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    folder = new_folder(spark, "test-archives")
    warc.write_archives(pages.coalesce(1), folder)
    joined, names = warc._joined_payloads, ["spark.sql.files.minPartitionNum", "spark.sql.files.openCostInBytes"]

    def split_again(*args):
        spark.conf.set(names[0], "17")
        return joined(*args)

    monkeypatch.setattr(warc, "_joined_payloads", split_again)
    spark.conf.set(names[0], "3")
    spark.conf.set(names[1], "1")
    try:
        got = {r.record_id: r.payload_digest for r in warc.read_archives(spark, folder).collect()}
    finally:
        for name in names:
            spark.conf.unset(name)
    assert got == {f"<urn:page:{i}>": hashlib.sha1(h.encode()).hexdigest() for i, h in enumerate(html)}


def test_vectors_find_their_neighbours(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((150, 32))
    near = base + 0.1 * rng.standard_normal(base.shape)
    vectors = [*base.tolist(), *near.tolist(), None, [0.0] * 32, [float("nan")] * 32, [None] * 32]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    units = np.vstack([base, near])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    links = (units @ units.T >= 0.9).sum(axis=1) - 1
    got = {r.vec_id: r for r in embeddings.near_duplicate_vectors(table, 0.9).collect()}
    found = np.array([got[i].n_links for i in range(300)])
    assert (found <= links).all() and found.sum() >= 0.9 * links.sum()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(300, 304))
    assert embeddings.near_duplicate_vectors(table.limit(0), 0.9).count() == 0


def test_vectors_at_the_threshold_are_found_in_larger_tables(spark):
    rng = np.random.default_rng(3)
    units = rng.standard_normal((6000, 64))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    aside = rng.standard_normal(units.shape)
    aside -= (aside * units).sum(axis=1, keepdims=True) * units
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    partners = 0.9001 * units + np.sqrt(1 - 0.9001**2) * aside
    table = spark.createDataFrame(list(enumerate([*units.tolist(), *partners.tolist()])), "vec_id long, embedding array<double>")
    got = embeddings.near_duplicate_vectors(table, 0.9).where("vec_id >= 6000 AND component_id = vec_id - 6000").count()
    assert got >= 0.9 * len(units)


def test_equal_vectors_are_searched_once(spark, monkeypatch):
    searched = []
    search = embeddings.linked_vectors
    monkeypatch.setattr(embeddings, "linked_vectors", lambda units, cosine: searched.append(units.count()) or search(units, cosine))
    vectors = [[1.0, 0.0, 0.0]] * 50 + [[1.0, 0.01, 0.0]] * 3 + [[0.0, 0.0, 1.0]] + [[1.0, 0.0]] * 2
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    got = sorted(tuple(r) for r in embeddings.near_duplicate_vectors(table, 0.9).collect())
    assert got == [(i, 52, 0, i == 0) for i in range(53)] + [(i, 0, i, True) for i in (53, 54, 55)]
    assert searched == [3]


def test_rare_ordinary_phrases_correct_a_toxic_last_word(spark):
    # Made-up texts; "zonk" stands for an insult, "garden zonk" for a harmless phrase.
    toxic = [(1, f"t{i} zonk") for i in range(60)]
    ordinary = [(0, f"o{i} p{i} q{i} r{i}") for i in range(100)] + [(0, f"the{i} garden zonk") for i in range(3)]
    ratios = toxicity.log_ratios(spark.createDataFrame(toxic + ordinary, "toxic int, text string"))
    assert ratios["garden zonk"] <= ratios["zonk"] - 1


def test_word_likelihoods_against_counting(spark):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(30)]
    rows = [(int(i % 3 == 0), " ".join(rng.choices(words[i % 3 :], k=rng.randint(0, 40)))) for i in range(60)]
    others = [(None, " ".join(rng.choices([*words, "unseen"], k=50))) for _ in range(40)] + [(None, None), (None, "")]
    labelled = spark.createDataFrame(rows, "toxic int, text string")
    texts = spark.createDataFrame(rows + others, "toxic int, text string").repartition(5)
    got = toxicity.log_ratios(labelled, texts)

    def before(chosen):
        pairs = {p for _, t in chosen for w in [(t or "").split()] for p in zip(["", *w], w)}
        return {w: sum(b == w for _, b in pairs) for w in words}

    toxic, ordinary, shared = before([r for r in rows if r[0]]), before([r for r in rows if not r[0]]), before(rows + others)
    for word in words:
        likelihoods = [
            (max(own[word] - 0.75, 0) + 5) / (sum(own.values()) * shared[word] / sum(shared.values()) + 5) for own in (toxic, ordinary)
        ]
        assert got[word] == pytest.approx(math.log(likelihoods[0] / likelihoods[1]))
    assert "unseen" not in got


def test_word_codes_stay_bounded_and_counts_stay_whole(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "REMEMBERED", 50)
    codes = toxicity._Codes({"w7": 3})
    assert {codes[f"w{i}"] >> 32 for i in range(1000) if i % 100 == 7} == {0, 4} and codes["w7"] >> 32 == 4
    for i in range(1000):
        codes[f"w{i}"]
    assert len(codes) <= 50
    monkeypatch.setattr(toxicity, "LOT", 30)
    monkeypatch.setattr(toxicity, "HELD", 45)
    texts = [" ".join(f"w{i * j % 17}" for j in range(40)) for i in range(30)]
    pairs = {(w, b) for t in texts for b, w in zip(["", *t.split()], t.split())}
    vocabulary = {f"w{i}": i for i in range(17)}
    got = toxicity.context_counts(spark.createDataFrame([(t,) for t in texts], "text string"), vocabulary, 3)
    assert got.tolist() == [sum(w == word for w, _ in pairs) for word in vocabulary]


def test_many_labelled_words_take_little_memory(spark):
    rows = [(i % 2, " ".join(f"w{i}x{j}" for j in range(1000))) for i in range(100)]
    labelled = spark.createDataFrame(rows, "toxic int, text string")
    tracemalloc.start()
    ratios = toxicity.log_ratios(labelled)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(ratios) >= 100_000 and peak < 10_000_000


def test_classes_with_equal_texts_tell_nothing(spark):
    labelled = spark.createDataFrame([(i % 2, "calm clear water") for i in range(4)], "toxic int, text string")
    assert {*toxicity.log_ratios(labelled).items()} == {("calm", 0.0), ("clear", 0.0), ("water", 0.0)}


def test_toxicity_on_texts_not_seen(spark):
    # Made-up texts; "blarg" and "zonk" stand for insults.
    rng = random.Random(4)
    words = [f"w{i}" for i in range(200)]
    rows = []
    for i in range(600):
        text = rng.choices(words, k=60)
        if i % 5 == 0:
            text[rng.randrange(60)], text[rng.randrange(60)] = "blarg", "Zonk!"
        rows.append((i, " ".join(text), "x"))
    docs = spark.createDataFrame([*rows, (600, None, "x"), (601, "", "x")], DOCS)
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)], "doc_id long, toxic int")
    got = {r.doc_id: r._toxicity for r in toxicity.score_toxicity(docs, labels).collect()}
    wrong = sum((got[i] >= 0.5) != (i % 5 == 0) for i in range(400, 600))
    assert wrong <= 4 and got[600] == got[601] == 0.0
    assert len({got[i] for i in range(600)}) > 550
    assert toxicity.score_toxicity(docs, labels.limit(0)).where("_toxicity > 0").count() == 0
