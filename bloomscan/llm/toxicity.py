"""Score texts for toxicity with class-conditional Kneser-Ney models."""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from bloomscan.llm.common import cut_lineage, read_table, text_or_empty
from bloomscan.llm.repeats import mixed

#: The models are learned from at most so many labelled documents.
SAMPLE_DOCUMENTS = 10_000
#: Taken off every class count, as in absolute discounting.
DISCOUNT = 0.75
#: Weight of the shared model against a class's own counts.
BACKOFF_COUNTS = 5.0
#: A pair whose log ratio differs from its last word's by less is backed off to that word.
LEAST_RATIO = 1.0
#: Pairs seen after fewer different words are backed off too, unless their last word tells the classes apart.
LEAST_CONTEXTS = 4
#: Pairs of words sorted at a time, different pairs held before they are sent, and text per shard when they are counted.
LOT, HELD, SHARD_BYTES = 1 << 20, 1 << 21, 1 << 25
#: Words whose codes a task remembers.
REMEMBERED = 1 << 17
_WORD = re.compile(r"[^\W_]+")


def words_of(text: str) -> list[str]:
    return _WORD.findall(text.lower())


class WordTable(Mapping):
    """Numbers by word, in two arrays.

    A dict of all labelled words takes many times their memory, so tasks make one
    from ``items`` for as long as they look words up; single look-ups scan the array.
    """

    def __init__(self, words: pa.Array, numbers: np.ndarray):
        self.words, self.numbers = words, numbers

    def __getitem__(self, word: str) -> float:
        at = pc.index(self.words, word).as_py()
        if at < 0:
            raise KeyError(word)
        return self.numbers[at].item()

    def __iter__(self) -> Iterator[str]:
        return iter(self.words.to_pylist())

    def __len__(self) -> int:
        return len(self.words)

    def items(self) -> Iterator[tuple[str, float]]:
        return zip(self.words.to_pylist(), self.numbers.tolist())


class _Codes(dict):
    """Words as numbers, computed once per word: place in the vocabulary plus 1 (or 0), then 32 bits of hash."""

    def __init__(self, vocabulary: dict[str, int]):
        self.vocabulary = vocabulary

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        code = self[word] = self.vocabulary.get(word, -1) + 1 << 32 | zlib.crc32(word.encode())
        return code


def _distinct(parts: list[np.ndarray]) -> np.ndarray:
    keys = np.concatenate(parts)
    keys.sort()
    return keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys


def context_counts(texts: DataFrame, vocabulary: Mapping[str, int], parts: int) -> np.ndarray:
    """How many different words stand before each word of ``vocabulary``, over all ``texts``.

    Every task drops its own repeats first.  Pairs are then dealt by both words, so a
    frequent word is counted in many shards and no shard gets all of it.
    """
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def packed(pairs: list[np.ndarray]) -> pa.RecordBatch:
        keys = _distinct(pairs)
        part = (mixed(keys) % np.uint64(parts)).astype("i4")
        order = np.argsort(part, kind="stable")
        keys, cuts = keys[order], np.flatnonzero(np.diff(part[order])) + 1
        columns = [np.diff(k >> np.uint64(32), prepend=np.uint64(0)).astype("u4").tobytes() for k in np.split(keys, cuts)]
        before = [k.astype("u4").tobytes() for k in np.split(keys, cuts)]
        numbers = part[order][np.append(0, cuts)]
        return pa.RecordBatch.from_arrays([pa.array(numbers), pa.array(columns, pa.binary()), pa.array(before, pa.binary())], ["part", "words", "before"])

    def pairs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, lot, size = _Codes(dict(shared.value.items())), [], 0
        held: list[np.ndarray] = []
        for batch in batches:
            for text in batch.column(0):
                words = ["", *words_of(text.as_py() or "")]
                code = np.fromiter(map(codes.__getitem__, words), "u8", len(words))
                place, before = code[1:] >> np.uint64(32), code[:-1] & np.uint64(0xFFFFFFFF)
                known = place > 0
                lot.append(place[known] - np.uint64(1) << np.uint64(32) | before[known])
                size += len(lot[-1])
                if size >= LOT:
                    held.append(_distinct(lot))
                    lot, size = [], 0
                    if sum(map(len, held)) >= HELD:
                        yield packed(held)
                        held = []
        if held or size:
            yield packed(held + lot)

    def counted(table: pa.Table) -> pa.Table:
        keys = _distinct([
            np.cumsum(np.frombuffer(w, "u4"), dtype="u8") << np.uint64(32) | np.frombuffer(b, "u4")
            for w, b in zip(table["words"].to_pylist(), table["before"].to_pylist())
        ])
        words = keys >> np.uint64(32)
        first = np.flatnonzero(np.append(True, words[1:] != words[:-1]))
        return pa.table({"word": words[first].astype("i4"), "n": np.diff(first, append=len(words))})

    pairs = texts.select("text").mapInArrow(pairs_of, "part int, words binary, before binary")
    found = pairs.groupBy("part").applyInArrow(counted, "word int, n bigint").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    shared.destroy()
    counts = np.zeros(len(vocabulary))
    counts[found["word"].to_numpy()] = found["n"].to_numpy()
    return counts


def word_likelihoods(toxic: np.ndarray, ordinary: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How much likelier each class makes a word than the shared model does.

    A class's discounted count is interpolated with what the shared counts let
    expect, so a rare word stays near 1 and a frequent one follows the class.
    """
    return tuple(
        (np.maximum(own - DISCOUNT, 0) + BACKOFF_COUNTS) / (own.sum() * shared / shared.sum() + BACKOFF_COUNTS)
        for own in (toxic, ordinary)
    )


def _pair_counts(labelled: DataFrame, telling: DataFrame) -> DataFrame:
    """Different words before each pair of words, by class.

    Rare pairs without a last word in ``telling`` only count in the totals, as one row without a name.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = ["", "", *words_of(text.as_py())]
                seen = {*zip(map(" ".join, zip(words[1:], words[2:])), words)}
                if seen:
                    grams, before = zip(*seen)
                    columns = [pa.array([toxic] * len(grams), pa.int32()), pa.array(grams), pa.array(before)]
                    yield pa.RecordBatch.from_arrays(columns, ["toxic", "gram", "before"])

    # Dealt by pair, so that they can be counted where they are.
    contexts = labelled.select("toxic", "text").mapInArrow(run, "toxic int, gram string, before string").repartition("gram").distinct()
    classes = contexts.groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("ordinary"))
    known = F.broadcast(telling.select("last", F.lit(True).alias("tells")))
    classes = classes.withColumn("last", F.substring_index("gram", " ", -1)).join(known, "last", "left")
    named = F.when((F.col("toxic") + F.col("ordinary") >= LEAST_CONTEXTS) | F.col("tells").isNotNull(), F.col("gram"))
    return cut_lineage(classes.groupBy(named.alias("gram")).agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")))


def _pair_ratios(labelled: DataFrame, telling: DataFrame) -> dict[str, float]:
    """Log ratios of the pairs that say something else than their last word."""
    counts = _pair_counts(labelled, telling)
    total = counts.agg(F.sum("toxic").alias("t"), F.sum("ordinary").alias("o")).first()
    share = total["t"] / (total["t"] + total["o"])
    seen = F.col("toxic") + F.col("ordinary")

    def likelihood(count: str, expected: float, prior: str):
        own = F.greatest(F.col(count) - DISCOUNT, F.lit(0.0))
        return (own + BACKOFF_COUNTS * F.coalesce(prior, F.lit(1.0))) / (seen * expected + BACKOFF_COUNTS)

    pairs = counts.where("gram IS NOT NULL").withColumn("last", F.substring_index("gram", " ", -1)).join(F.broadcast(telling), "last", "left")
    ratio = F.log(likelihood("toxic", share, "rt") / likelihood("ordinary", 1 - share, "ro"))
    lower = F.coalesce(F.log(F.col("rt") / F.col("ro")), F.lit(0.0))
    kept = pairs.select("gram", ratio.alias("ratio"), lower.alias("lower")).where(F.abs(F.col("ratio") - F.col("lower")) >= LEAST_RATIO)
    return {r["gram"]: r["ratio"] for r in kept.collect()}


def log_ratios(labelled: DataFrame, texts: DataFrame | None = None) -> WordTable:
    """Log of toxic over ordinary likelihood, for every labelled word and for telling pairs.

    ``labelled`` has ``toxic`` (1 or 0) and ``text``; the shared counts come from all of
    ``texts`` (the labelled ones if there are no others).  As in Kneser-Ney models an
    expression counts once per different word before it, so copied texts weigh
    no more than one.  Pairs back off to their last word, words to the shared
    counts; a word that no labelled text has is equally likely in both classes.
    """
    texts = labelled if texts is None else texts
    words = labelled.select("text").mapInArrow(_distinct_words, "word string").distinct().toArrow()["word"].combine_chunks()
    vocabulary = WordTable(words, np.arange(len(words)))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    toxic, ordinary = (context_counts(labelled.where(F.col("toxic") == c), vocabulary, 8) for c in (1, 0))
    if not toxic.any() or not ordinary.any():
        return WordTable(words[:0], np.zeros(0))
    shared = context_counts(texts, vocabulary, 8 + size // SHARD_BYTES)
    likelier = word_likelihoods(toxic, ordinary, shared)
    ratios = np.log(likelier[0] / likelier[1])
    tells = np.flatnonzero(np.abs(ratios) >= LEAST_RATIO)
    # Made from an Arrow table, which needs no Python process on the executors.
    telling = pa.table({"last": words.take(pa.array(tells)), "rt": likelier[0][tells], "ro": likelier[1][tells]})
    pairs = _pair_ratios(labelled, labelled.sparkSession.createDataFrame(telling))
    return WordTable(pa.concat_arrays([words, pa.array(pairs, words.type)]), np.append(ratios, [*pairs.values()]))


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = {word for text in batch.column(0) for word in words_of(text.as_py())}
        yield pa.RecordBatch.from_arrays([pa.array(list(words), pa.string())], ["word"])


def evidence(ratio: float) -> float:
    """A log ratio, damped where it is weak.

    Labels are spread unevenly over languages and subjects, whose many words all differ a
    little; undamped, they would outweigh the few strong words of a long text.
    """
    return ratio * ratio**4 / (1 + ratio**4)


def mean_log_ratio(text: str, weights: dict[str, float], ends: set[str]) -> float:
    """The difference of the two log-likelihoods per word; 0 for a text without words.

    ``ends`` are the last words of the pairs in ``weights``.
    """
    words = words_of(text)
    total, before = 0.0, ""
    for word in words:
        weight = weights.get(word, 0.0)
        total += weights.get(f"{before} {word}", weight) if word in ends else weight
        before = word
    return total / max(len(words), 1)


def best_threshold(scores: np.ndarray, toxic: np.ndarray) -> float:
    """The positive score that splits the classes with the highest F1."""
    order = np.argsort(-scores, kind="stable")
    ranked, hits = scores[order], np.cumsum(toxic[order])
    last = np.flatnonzero((ranked > 0) & (np.append(ranked[1:], -np.inf) < ranked))
    if not len(last) or not hits[-1]:
        return math.inf
    best = last[np.argmax(2 * hits[last] / (last + 1 + hits[-1]))]
    return float(ranked[best] + max(ranked[best + 1] if best + 1 < len(ranked) else 0.0, 0.0)) / 2


def _scored(docs: DataFrame, table: WordTable, score: Callable[[float], float]) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = dict(shared.value.items())
        ends = {gram.rpartition(" ")[2] for gram in weights if " " in gram}
        for batch in batches:
            texts = (text.as_py() or "" for text in batch.column("text"))
            scores = [score(mean_log_ratio(t, weights, ends)) if _WORD.search(t) else 0.0 for t in texts]
            yield batch.append_column("_toxicity", pa.array(scores, pa.float64()))

    return docs.mapInArrow(run, StructType([*docs.schema, StructField("_toxicity", DoubleType())]))


def scale(threshold: float) -> Callable[[float], float]:
    """Mean log ratios as scores from 0 to 1, in the same order; ``threshold`` becomes 0.5."""

    def score(value: float) -> float:
        distance = value / threshold - 1
        return (1 + distance / (1 + abs(distance))) / 2

    return score if math.isfinite(threshold) else lambda value: 0.0


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``_toxicity`` to every document: a score from 0 to 1, as ``labels`` marks it.

    ``docs`` has ``doc_id`` and ``text`` (null counts as empty); ``labels`` has
    ``doc_id`` and ``toxic``, and rows without either are not used.  Other
    columns of ``docs`` are kept.  The class counts come from a sample of the labelled
    documents, bounded by ``SAMPLE_DOCUMENTS``, and the shared counts from all
    documents; all are scored over their whole texts.  0.5 is the split with the best F1 on that sample.
    Texts without words score 0, as do all if only one class has labels.
    """
    sample = (
        labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS)
    )
    labelled = cut_lineage(
        docs.select("doc_id", text_or_empty().alias("text")).join(F.broadcast(sample), "doc_id").select("toxic", "text")
    )
    texts = docs.select(text_or_empty().alias("text"))
    ratios = log_ratios(labelled, texts)
    weights = WordTable(ratios.words, np.fromiter(map(evidence, ratios.numbers.tolist()), "f8", len(ratios)))
    known = _scored(labelled, weights, float).select("toxic", "_toxicity").toPandas()
    threshold = best_threshold(known["_toxicity"].to_numpy("f8"), known["toxic"].to_numpy("i8"))
    return _scored(docs, weights, scale(threshold))


def toxicity_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labelled ones is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_toxicity(docs, labels).select(
        "doc_id", held_out.alias("held_out"), F.col("_toxicity").alias("score"),
        (F.col("_toxicity") >= 0.5).cast("int").alias("predicted"),
    )
