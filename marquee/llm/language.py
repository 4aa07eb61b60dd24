"""Language identification from character n-grams.

A sparse multinomial logistic regression over TF-IDF weights of hashed character 1- to
3-grams. It is trained with follow-the-regularised-leader steps under an elastic-net
penalty, which leaves most weights exactly zero, and its scores are calibrated with one
temperature fitted on sampled documents that the training steps did not see.

The model is fitted on a bounded sample of the labelled documents of each language
(``per_language``); every document is then scored whole. Term frequency is the share of a document's n-grams, so a
document's score is the mean of its n-grams' weights: one table lookup for each n-gram,
summed in pieces of bounded size however long the text is.
"""

from __future__ import annotations

import functools
import sys
import unicodedata
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.common import id_and_text, is_held_out, labelled_sample, slices

BUCKETS = 1 << 17
ORDERS = 3
PIECE = 1 << 20
UNDETERMINED = "und"


@functools.cache
def letter_table() -> np.ndarray:
    """Code point -> its lower-case letter, and a space for all that is no letter."""
    table = np.full(sys.maxunicode + 1, 32, np.uint32)
    for c in range(sys.maxunicode + 1):
        if unicodedata.category(chr(c))[0] == "L":
            low = chr(c).lower()
            table[c] = ord(low) if len(low) == 1 else c
    return table


def grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all n-grams, the text each belongs to, and the letters per text.

    Every text stands between spaces, so neighbours in the list never mix.
    """
    gap = " " * ORDERS
    lengths = np.array([len(t) + ORDERS for t in texts])
    codes = letter_table()[np.frombuffer((gap.join(texts) + gap).encode("utf-32-le", "replace"), np.uint32)]
    owner = np.repeat(np.arange(len(texts)), lengths)
    letter = codes != 32
    h, found, owners = np.zeros(len(codes), np.uint32), [], []
    for n in range(ORDERS):
        h = h * np.uint32(0x01000193) + np.uint32(1)
        h[:len(codes) - n] ^= codes[n:] * np.uint32(0x9E3779B1)
        # n-grams begin with a letter, or with one space before a letter
        keep = letter.copy()
        if n:
            keep[:-1] |= letter[1:]
        keep[len(codes) - n:] = False
        found.append(((h[keep] * np.uint32(0x85EBCA6B)) >> np.uint32(15)) % BUCKETS)
        owners.append(owner[keep])
    return np.concatenate(found), np.concatenate(owners), np.bincount(owner[letter], minlength=len(texts))


@dataclass
class LanguageModel:
    labels: list[str]
    weights: np.ndarray  # (bucket, language), inverse document frequency included
    bias: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Scores per text and language, and the letters per text."""
        total, count, letters = np.zeros((len(texts), len(self.labels))), np.zeros(len(texts)), np.zeros(len(texts), np.int64)
        pieces, of = [], []
        for i, t in enumerate(texts):
            for at in range(0, max(len(t), 1), PIECE):
                pieces.append(t[at:at + PIECE])
                of.append(i)
        of = np.array(of, np.int64)
        for lo, hi in slices(pieces, PIECE):
            bucket, owner, found = grams(pieces[lo:hi])
            owner = of[lo:hi][owner]
            for k in range(len(self.labels)):
                total[:, k] += np.bincount(owner, self.weights[k][bucket], minlength=len(texts))
            count += np.bincount(owner, minlength=len(texts))
            letters += np.bincount(of[lo:hi], found, minlength=len(texts)).astype(np.int64)
        return total / np.maximum(count, 1)[:, None] + self.bias, letters

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Best language and its calibrated probability; ``und`` and 0 without letters."""
        if not self.labels:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        z, letters = self.logits([t or "" for t in texts])
        p = softmax(z / self.temperature)
        best = p.argmax(1)
        return ([self.labels[b] if n else UNDETERMINED for b, n in zip(best, letters, strict=True)],
                np.where(letters > 0, p.max(1), 0.0))


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def fit(samples: list[tuple[np.ndarray, np.ndarray, str]], epochs: int = 3, rate: float = 1.0, l1: float = 1e-3,
        l2: float = 1e-3) -> LanguageModel:
    """Fit on (buckets, counts, language) samples; every fifth of a language only sets the
    temperature."""
    samples = [s for s in samples if len(s[0])]
    labels = sorted({s[2] for s in samples})
    if not labels:
        return LanguageModel([], np.zeros((0, BUCKETS)), np.zeros(0))
    df = np.zeros(BUCKETS)
    for b, _, _ in samples:
        df[b] += 1
    idf = np.log((1 + len(samples)) / (1 + df)) + 1
    scale = 100.0  # shares are small numbers; this keeps the steps' sizes usual
    train, held, seen = [], [], Counter()
    for s in samples:
        seen[s[2]] += 1
        (train if seen[s[2]] % 5 else held).append(s)
    z, n = np.zeros((BUCKETS + 1, len(labels))), np.zeros((BUCKETS + 1, len(labels)))  # the last row is the bias

    def weights(rows):
        w = -(z[rows] - np.sign(z[rows]) * l1) / ((1 + np.sqrt(n[rows])) / rate + l2)
        return np.where(np.abs(z[rows]) <= l1, 0.0, w)

    def features(b, c):
        return np.append(b, BUCKETS), np.append(scale * idf[b] * c / c.sum(), 1.0)

    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(train)):
            b, x = features(*train[i][:2])
            w = weights(b)
            error = softmax(x @ w)
            error[labels.index(train[i][2])] -= 1
            g = x[:, None] * error
            step = (np.sqrt(n[b] + g * g) - np.sqrt(n[b])) / rate
            z[b] += g - step * w
            n[b] += g * g
    w = weights(np.arange(BUCKETS + 1))
    model = LanguageModel(labels, np.ascontiguousarray((w[:-1] * (scale * idf)[:, None]).T, np.float32), w[-1])
    if held:
        scores = np.array([features(b, c)[1] @ w[np.append(b, BUCKETS)] for b, c, _ in held])
        truth = np.array([labels.index(s[2]) for s in held])
        loss = lambda t: -np.log(np.maximum(softmax(scores / t)[np.arange(len(truth)), truth], 1e-12)).mean()
        model.temperature = float(min(np.geomspace(0.5, 20, 60), key=loss))
    return model


def fit_on(docs: DataFrame, labels: DataFrame, per_language: int = 1600) -> LanguageModel:
    """Fit on at most ``per_language`` documents of each language; ``labels`` has ``id`` and ``lang``.

    Tasks reduce each sampled text to its n-gram counts, and only those reach the driver.
    """
    sample = labelled_sample(docs, labels, "lang", per_language, per_label=True).select("id", "text", "label")

    def run(batches):
        for b in batches:
            rows = [np.unique(grams([t or ""])[0], return_counts=True) for t in b.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [b.column(0).cast(pa.string()), pa.array([r[0].astype("<i4").tobytes() for r in rows], pa.binary()),
                 pa.array([r[1].astype("<i4").tobytes() for r in rows], pa.binary()), b.column(2).cast(pa.string())],
                ["id", "bucket", "n", "lang"])

    rows = sample.mapInArrow(run, "id string, bucket binary, n binary, lang string").toArrow().to_pylist()
    rows.sort(key=lambda r: r["id"])
    return fit([(np.frombuffer(r["bucket"], "<i4"), np.frombuffer(r["n"], "<i4"), r["lang"]) for r in rows])


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, lang_pred, score) for every row of ``docs``.

    ``und`` with score 0 for null texts and texts without a letter, and for all texts when
    the model had nothing to learn from.
    """
    rows = id_and_text(docs, id_col, text_col)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # its size is set by BUCKETS

    def run(batches):
        for b in batches:
            lang, score = shared.value.predict(b.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(lang, pa.string()), pa.array(score)],
                                             ["id", "lang_pred", "score"])

    out = rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, lang_pred string, score double")
    return out.withColumnRenamed("id", id_col)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, learned from those that are not held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = docs.where(~is_held_out()).select(F.col("doc_id").alias("id"), "lang")
    model = fit_on(id_and_text(docs, "doc_id", "text"), labels)
    return identify(docs, model).select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")
