"""Encode texts with a word-level BPE vocabulary, and decode them again."""

from __future__ import annotations

import array
import functools
import heapq
import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bloomscan.llm.common import read_table, text_or_empty

#: Words kept with their ids by one worker; older ones are forgotten.
CACHED_WORDS = 1_000_000
#: About so many characters of text go into one result batch.
BATCH_CHARS = 4_000_000
_POSITION = (1 << 32) - 1


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class WordBpe:
    """A BPE vocabulary whose words end in a suffix (``</w>``), from its JSON file.

    Texts are put in NFC and lower case, white space is dropped, and each word
    is merged on its own.  Special tokens written out in a text are their ids.
    """

    def __init__(self, spec: bytes):
        spec = json.loads(spec)
        model = spec["model"]
        self.vocab: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings = {i: s for s, i in {**self.vocab, **self.special}.items()}
        letters = _byte_letters()
        self.inner = [self.vocab[x] for x in letters]
        self.final = [self.vocab[x + model["end_of_word_suffix"]] for x in letters]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.merges = {
            (self.vocab[a], self.vocab[b]): (rank << 32, self.vocab[a + b]) for rank, (a, b) in enumerate(pairs)
        }
        pattern = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")["pattern"]["Regex"]
        self.words = regex.compile(pattern)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.new: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}

    def merge(self, symbols: list[int]) -> list[int]:
        """Apply the merges to one word, the lowest rank first and then the leftmost.

        The queue holds (rank, position) of neighbours in a doubly linked list.
        An entry whose neighbours have changed since is stale and is skipped.
        """
        merges, end = self.merges, len(symbols)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        queue = [m[0] | i for i in range(end - 1) if (m := merges.get((symbols[i], symbols[i + 1])))]
        heapq.heapify(queue)
        while queue:
            entry = heapq.heappop(queue)
            i = entry & _POSITION
            j = after[i]
            if symbols[i] < 0 or j == end:
                continue
            found = merges.get((symbols[i], symbols[j]))
            if found is None or found[0] | i != entry:
                continue
            symbols[i], symbols[j] = found[1], -1
            k = after[i] = after[j]
            if k < end:
                before[k] = i
                if m := merges.get((symbols[i], symbols[k])):
                    heapq.heappush(queue, m[0] | i)
            h = before[i]
            if h >= 0 and (m := merges.get((symbols[h], symbols[i]))):
                heapq.heappush(queue, m[0] | h)
        return [s for s in symbols if s >= 0]

    def _encode_chunk(self, chunk: str) -> bytes:
        """The ids, as 32-bit integers, of a text without white space."""
        if not chunk.isascii():
            chunk = unicodedata.normalize("NFC", chunk)
        # A sigma at a word's end has a lower case of its own only in whole-word lowering.
        chunk = "".join(map(str.lower, chunk)) if "Σ" in chunk else chunk.lower()
        ids: list[int] = []
        for word in [chunk] if chunk.isascii() and chunk.isalpha() else self.words.findall(chunk):
            letters = word.encode()
            symbols = [self.inner[b] for b in letters]
            symbols[-1] = self.final[letters[-1]]
            ids += self.merge(symbols)
        return array.array("i", ids).tobytes()

    def _ids(self, chunk: str) -> bytes:
        ids = self.old.get(chunk)
        if ids is None:
            ids = self._encode_chunk(chunk)
        if len(self.new) >= CACHED_WORDS // 2:
            self.old, self.new = self.new, {}
        if len(chunk) < 100:
            self.new[chunk] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text."""
        parts: list[bytes] = []
        known, ids = self.new.get, self._ids
        for piece in self.specials.split(text) if "<|" in text else (text,):
            if piece in self.special:
                parts.append(np.array([self.special[piece]], "<i4").tobytes())
            else:
                parts += [known(w) or ids(w) for w in _SPACE.split(piece) if w] if _RARE.search(piece) else [
                    known(w) or ids(w) for w in piece.split()
                ]
        return np.frombuffer(b"".join(parts), "<i4")

    def decode(self, ids: np.ndarray) -> str:
        """The vocabulary strings of the ids, joined by spaces, as files without a decoder define it."""
        return " ".join(map(self.strings.__getitem__, ids.tolist()))


#: str.split() also splits at these control characters, which are not white space in Unicode.
_RARE = regex.compile("[\x1c-\x1f]")
_SPACE = regex.compile(r"[^\S\x1c-\x1f]+")


@functools.lru_cache(maxsize=1)
def _vocabulary(spec: bytes) -> WordBpe:
    """One vocabulary per worker, kept with its cached words from task to task."""
    return WordBpe(spec)


def encode_and_decode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Give the token ids of every text and the text that they decode to.

    Reads ``doc_id`` and ``text`` (null counts as empty) and ignores other
    columns; an empty text has no ids and decodes to an empty text.  Repeated
    rows stay.  ``vocabulary`` is the path of the JSON file, read once where
    the job is started.
    """
    with open(vocabulary, "rb") as f:
        spec = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _vocabulary(spec)
        for batch in batches:
            start = 0
            while start < batch.num_rows:
                ids, decoded, chars, stop = [], [], 0, start
                while stop < batch.num_rows and chars < BATCH_CHARS:
                    text = batch.column(1)[stop].as_py()
                    ids.append(bpe.encode(text))
                    decoded.append(bpe.decode(ids[-1]))
                    chars, stop = chars + len(text), stop + 1
                offsets = np.cumsum([0, *map(len, ids)], dtype="i4")
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(start, stop - start),
                        pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids))),
                        pa.array(decoded, pa.string()),
                    ],
                    ["doc_id", "ids", "decoded"],
                )
                start = stop

    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>, decoded string"
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the decoded text."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    coded = encode_and_decode(read_table(spark, data_dir, "documents"), vocabulary)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
