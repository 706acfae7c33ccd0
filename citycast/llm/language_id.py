"""Language identification by averaged subword embeddings.

A text is the mean of the embeddings of its hashed character n-grams; a linear
softmax layer over that mean gives a score per language. Both are trained by
stochastic gradient descent on a bounded sample of labelled texts. A part of the
sample calibrates the scores and sets the score below which a prediction is
marked as not accepted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citycast.llm.store import drawn

UNKNOWN = "und"
BUCKETS = 1 << 16
SIZES = (2, 3, 4)
DIMENSIONS = 16
CHUNK_CHARS = 1 << 20
_LETTERS: list[np.ndarray] = []


def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    if not _LETTERS:
        _LETTERS.append(np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000))
    return _LETTERS[0]


def subwords(text: str) -> Iterator[np.ndarray]:
    """Bucket numbers of a text's character n-grams, a chunk of text at a time.

    Case is ignored. Characters that are not letters end a word; an n-gram may
    hold a word's start or end but never reaches into the next word.
    """
    text = text.lower()
    for start in range(0, len(text), CHUNK_CHARS):
        part = f" {text[max(0, start - max(SIZES) + 1):start + CHUNK_CHARS]} "
        codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32)
        letter = _letters()[codes]
        codes = np.where(letter, codes + np.uint32(1), np.uint32(0)) * np.uint32(0x9E3779B1)
        hashed, inside = codes, letter
        found = []
        for n in range(2, max(SIZES) + 1):
            m = len(codes) - n + 1
            if m < 1:
                break
            hashed = (hashed[:m] ^ (hashed[:m] >> np.uint32(15))) * np.uint32(0x85EBCA6B) + codes[n - 1:]
            # every character but the first and the last must be a letter
            whole = letter[:m] | letter[1:m + 1] if n == 2 else inside[1:m + 1]
            inside = inside[:m] & letter[n - 1:] if n == 2 else inside[:m] & letter[n - 1:]
            if n in SIZES:
                picked = hashed[whole[:m]]
                found.append((picked ^ (picked >> np.uint32(13))) * np.uint32(0xC2B2AE35) >> np.uint32(16))
        if found:
            yield np.concatenate(found)


@dataclass(frozen=True)
class LanguageModel:
    """Scores per n-gram bucket and language, calibrated; ``least`` is the lowest accepted score."""

    languages: tuple[str, ...]
    weights: np.ndarray
    bias: np.ndarray
    sharpness: float
    least: float

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score and whether the score is accepted; ``und`` without any letter."""
        total, n = np.zeros(len(self.languages)), 0
        for part in subwords(text or ""):
            total += self.weights[part].sum(0, dtype=np.float64)
            n += len(part)
        if not n or not self.languages:
            return UNKNOWN, 0.0, False
        scores = softmax((total / n + self.bias) * self.sharpness)
        best = int(scores.argmax())
        return self.languages[best], float(scores[best]), bool(scores[best] >= self.least)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def train(rows: list[tuple[str, np.ndarray, np.ndarray]], epochs: int = 12, rate: float = 2.0,
          wrong_accepted: float = 0.01) -> LanguageModel:
    """Fit a model to (language, bucket numbers, counts) of labelled texts.

    Every fifth text is held back. On those, the scores' sharpness is fitted by
    likelihood, and the lowest accepted score is set so that at most
    ``wrong_accepted`` of the accepted ones are wrong.
    """
    languages = tuple(sorted({r[0] for r in rows}))
    k = len(languages)
    random = np.random.default_rng(7)
    embed = random.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    layer, bias = np.zeros((DIMENSIONS, k), np.float32), np.zeros(k, np.float32)
    order = random.permutation(len(rows))
    held, fit = order[::5], np.delete(order, np.s_[::5])
    texts = [(languages.index(lang), at, (n / n.sum()).astype(np.float32)[:, None]) for lang, at, n in rows]
    steps, done = max(1, epochs * len(fit)), 0
    for _ in range(epochs):
        for i in random.permutation(fit):
            lang, at, share = texts[i]
            step = rate * (1 - done / steps)
            done += 1
            mean = (embed[at] * share).sum(0)
            error = softmax(mean @ layer + bias)
            error[lang] -= 1
            back = layer @ error
            layer -= step * np.outer(mean, error)
            bias -= step * 0.1 * error
            embed[at] -= step * len(at) ** 0.5 * share * back
    weights = embed @ layer
    if not len(held):
        return LanguageModel(languages, weights, bias, 1.0, 0.0)
    truth = np.array([texts[i][0] for i in held])
    raw = np.array([(weights[texts[i][1]] * texts[i][2]).sum(0) + bias for i in held])
    likelihood = lambda s: np.log(softmax(raw * s)[range(len(held)), truth] + 1e-9).mean()
    sharpness = max((2.0 ** e for e in np.arange(-3, 3.25, 0.25)), key=likelihood)
    scores = softmax(raw * sharpness)
    best, right = scores.max(1), scores.argmax(1) == truth
    down = np.argsort(-best)
    wrong = np.cumsum(~right[down]) / np.arange(1, len(down) + 1)
    good = np.flatnonzero(wrong <= wrong_accepted)
    least = float(best[down[good[-1]]]) if len(good) and good[-1] < len(down) - 1 else 0.0 if len(good) else 1.0
    return LanguageModel(languages, weights, bias, float(sharpness), least)


def learn_languages(docs: DataFrame, max_texts: int = 2000, id_col: str = "doc_id", text_col: str = "text",
                    lang_col: str = "lang") -> LanguageModel:
    """Train on about ``max_texts`` rows of ``docs``, as many of each language as there are, evenly.

    Rows without a language or without a letter are not used. The sample is
    drawn by a hash of the id, so it is the same on every run. Whole texts are
    counted in tasks; the driver receives n-gram counts only.
    """
    known = docs.filter(F.col(lang_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.xxhash64(F.col(id_col).cast("string")).alias("draw"), F.col(text_col).alias("text"))
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel((), np.zeros((BUCKETS, 0)), np.zeros(0), 1.0, 0.0)
    each = max_texts / len(sizes)
    sample = known.filter(F.coalesce(*[F.when(F.col("lang") == lang, drawn(F.col("draw"), min(1.0, each / n)))
                                       for lang, n in sizes.items()]))

    def count(batches):
        for batch in batches:
            out = {"lang": [], "draw": [], "at": [], "n": []}
            for lang, draw, text in zip(*(c.to_pylist() for c in batch.columns)):
                total = np.zeros(BUCKETS, np.int64)
                for part in subwords(text or ""):
                    total += np.bincount(part, minlength=BUCKETS)
                if len(at := np.flatnonzero(total)):
                    for name, x in zip(out, (lang, draw, at.astype(np.int32), total[at])):
                        out[name].append(x)
            yield pa.RecordBatch.from_arrays([
                pa.array(out["lang"], pa.string()), pa.array(out["draw"], pa.int64()),
                pa.array(out["at"], pa.list_(pa.int32())), pa.array(out["n"], pa.list_(pa.int64()))], list(out))

    counted = sample.mapInArrow(count, "lang string, draw long, at array<int>, n array<long>").toArrow().sort_by(
        [("draw", "ascending"), ("lang", "ascending")])
    rows = [(lang.as_py(), np.array(at.values), np.array(n.values))
            for lang, at, n in zip(counted["lang"], counted["at"], counted["n"])]
    return train(rows)


def predict_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``lang_pred``, ``score`` and ``accepted`` for every row; only id and text are read.

    Texts that are null or without a letter, and all texts when the model knows
    no language, get ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            found = [shared.value.predict(t.as_py()) for t in batch.column(1)]
            lang, score, accepted = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(accepted, pa.bool_())],
                ["id", "lang_pred", "score", "accepted"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, lang_pred string, score double, accepted boolean").withColumnRenamed("id", id_col)
