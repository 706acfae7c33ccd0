"""Byte-pair encoding and decoding with a published vocabulary file.

A word's symbols form a doubly linked list. A priority queue holds the merges
that its neighbours allow, best rank first; a merge whose symbols have changed
since it was queued is stale and skipped. A word of any length so takes
n log n steps. Decoding looks the ids up and concatenates vocabulary strings.

Ids equal those of the ``tokenizers`` library for files of this kind: NFC, lower
case, white space dropped, byte-level symbols and an end-of-word mark.
"""

from __future__ import annotations

import json
import os
import struct
import unicodedata
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

VOCABULARY_FILE = "word_bpe_49k.json"
#: Words kept with their ids in each Python worker; about 200 bytes each.
CACHED_WORDS = 300_000
#: Longest word that is kept.
CACHED_LENGTH = 40
#: Characters of text encoded, or ids decoded, per Arrow batch sent back.
BATCH_CHARS = 1_000_000

#: White space as Unicode defines it; Python's ``split`` also splits at these four separators.
_SEPARATORS = regex.compile(r"[\x1c-\x1f]")
_SPACE = regex.compile(r"[\t-\r\x20\x85\xa0  -     　]+")


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    rest = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(rest)) for b in range(256)]


class BytePairCoder:
    """Encoder and decoder of one vocabulary; remembers the ids of recent words."""

    def __init__(self, definition: str, cached_words: int = CACHED_WORDS):
        self.definition, self.cached_words = definition, cached_words
        spec = json.loads(definition)
        model = spec["model"]
        vocab: dict[str, int] = dict(model["vocab"])
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        suffix = model["end_of_word_suffix"] or ""
        self.strings = [""] * (max([*vocab.values(), *special.values()]) + 1)
        for text, i in [*vocab.items(), *special.items()]:
            self.strings[i] = text
        symbols = _byte_symbols()
        self.inner = [vocab.get(s) for s in symbols]
        self.final = [vocab.get(s + suffix) for s in symbols]
        self.merges = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.merges[vocab[left], vocab[right]] = (rank, vocab[left + right])
        self.special = special
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.pieces = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.whole_words = r"|[\p{L}]+|" in self.pieces.pattern  # letters alone are never cut
        self.words = _WordIds(self)

    def __reduce__(self):
        return BytePairCoder, (self.definition, self.cached_words)

    def merge_symbols(self, ids: list[int]) -> list[int]:
        """Apply the merges to one word's symbols, best rank first, leftmost first among equals."""
        n, merge = len(ids), self.merges.get
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        # A queued merge is one number, its rank and then its place; a rank belongs to one pair only.
        queue = [found[0] * n + i for i, pair in enumerate(zip(ids, ids[1:])) if (found := merge(pair))]
        heapify(queue)
        while queue:
            rank, i = divmod(heappop(queue), n)
            j = after[i]
            if j >= n or not (found := merge((ids[i], ids[j]))) or found[0] != rank:
                continue
            made = found[1]
            ids[i], ids[j] = made, -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if found := merge((made, ids[k])):
                    heappush(queue, found[0] * n + i)
            if (h := before[i]) >= 0 and (found := merge((ids[h], made))):
                heappush(queue, found[0] * n + h)
        return [i for i in ids if i >= 0]

    def encode_word(self, word: str) -> bytes:
        """Ids of one normalised run without white space, as 32-bit integers."""
        out = []
        for piece in [word] if self.whole_words and word.isalpha() else self.pieces.findall(word):
            raw = piece.encode("utf-8", "surrogatepass")
            ids = [*(self.inner[b] for b in raw[:-1]), self.final[raw[-1]]]
            out += self.merge_symbols([i for i in ids if i is not None])
        return struct.pack(f"<{len(out)}i", *out)

    def encode(self, text: str) -> bytes:
        """Ids of a text as 32-bit little-endian integers."""
        if self.special_split and "<|" in text:
            parts = self.special_split.split(text)
            return b"".join(struct.pack("<i", self.special[p]) if k % 2 else self._encode_plain(p)
                            for k, p in enumerate(parts))
        return self._encode_plain(text)

    def _encode_plain(self, text: str) -> bytes:
        text = unicodedata.normalize("NFC", text)
        if "Σ" in text:  # a capital sigma becomes the plain small one, also at a word's end
            text = text.replace("Σ", "σ")
        text = text.lower()
        words = _SPACE.split(text) if _SEPARATORS.search(text) else text.split()
        return b"".join(map(self.words.__getitem__, words))

    def decode(self, ids) -> str:
        """The ids' vocabulary strings, one blank between, as for any file that names no decoder."""
        return " ".join(map(self.strings.__getitem__, ids))


class _WordIds(dict):
    """Ids by word, from the second time that a word comes.

    When half of all words that may be kept are here, they become the old half, and words still in use come back.
    """

    def __init__(self, coder: BytePairCoder):
        super().__init__()
        self.coder, self.old = coder, {}
        self.met = bytearray(1 << 20)

    def __missing__(self, word: str) -> bytes:
        ids = self.old.get(word)
        if ids is None:
            ids = self.coder.encode_word(word)
            mark = hash(word) % len(self.met)
            if not self.met[mark]:
                self.met[mark] = 1
                return ids
        if len(word) <= CACHED_LENGTH:
            if len(self) >= self.coder.cached_words // 2:
                self.old = dict(self)
                self.clear()
                self.met = bytearray(len(self.met))
            self[word] = ids
        return ids


def load_coder(folder: str | None = None, name: str = VOCABULARY_FILE, cached_words: int = CACHED_WORDS) -> BytePairCoder:
    """Read a vocabulary file on the driver; ``folder`` defaults to the ``TOKENIZER_DIR`` variable.

    Fewer ``cached_words`` save memory in each Python worker and take more time.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return BytePairCoder(f.read(), cached_words)


def _runs(sizes, most: int):
    """Ranges of rows whose sizes add up to about ``most``, at least one row each."""
    start, total = 0, 0
    for i, size in enumerate(sizes):
        if total and total + size > most:
            yield start, i
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)


def encode_texts(docs: DataFrame, coder: BytePairCoder, id_col: str = "doc_id", text_col: str = "text",
                 decoded_col: str | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """``id_col``, the columns in ``keep`` and ``ids``, the token ids of each whole text, for every row of ``docs``.

    With ``decoded_col``, the text that the ids decode to follows, made by the same worker.
    Null and empty texts give an empty list. Other columns are not read.
    """
    shared = _share(docs.sparkSession, coder)

    def run(batches):
        coder = shared.value
        for batch in batches:
            texts = batch.column(1)
            for a, b in _runs([len(t.as_buffer() or b"") if t.is_valid else 0 for t in texts], BATCH_CHARS):
                ids = [coder.encode(t or "") for t in texts.slice(a, b - a).to_pylist()]
                ends = np.cumsum([0, *map(len, ids)]) // 4
                flat = pa.array(np.frombuffer(b"".join(ids), "<i4"))
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)
                made = [lists]
                if decoded_col:
                    made.append(pa.array((coder.decode(x.tolist()) for x in _lists(lists)), pa.string()))
                kept = [batch.column(c).slice(a, b - a) for c in (0, *range(2, batch.num_columns))]
                yield pa.RecordBatch.from_arrays(kept + made, names)

    rows = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("text"), *keep)
    fields = [rows.schema.fields[c] for c in (0, *range(2, len(rows.schema.fields)))]
    schema = StructType([*fields, StructField("ids", ArrayType(IntegerType()))]
                        + ([StructField(decoded_col, StringType())] if decoded_col else []))
    names = schema.names
    return rows.mapInArrow(run, schema)


def decode_ids(encoded: DataFrame, coder: BytePairCoder, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """Add ``text_col``, the text of the ids in ``ids_col``; a null list gives null."""
    shared = _share(encoded.sparkSession, coder)

    @F.arrow_udf("string")
    def decoded(ids: pa.Array) -> pa.Array:
        decode = shared.value.decode
        return pa.array((None if x is None else decode(x.tolist()) for x in _lists(ids)), pa.string())

    return encoded.withColumn(text_col, decoded(F.col(ids_col)))


def _lists(ids: pa.Array):
    """Each row of a list array as a numpy array, or None."""
    flat, ends = ids.values.to_numpy(zero_copy_only=False), ids.offsets.to_numpy()
    for valid, a, b in zip(ids.is_valid().to_pylist(), ends[:-1], ends[1:]):
        yield flat[a:b] if valid else None


def _share(spark: SparkSession, coder: BytePairCoder):
    """One copy of the vocabulary per Python worker; its file is a few megabytes at any corpus size."""
    return spark.sparkContext.broadcast(coder)
