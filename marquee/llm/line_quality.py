"""Document quality from a conditional random field over lines.

Every line is good or bad. A linear-chain conditional random field sees features of the
line itself and of the lines before and after it, and learns how labels follow each
other. The forward-backward algorithm gives each line's probability of being good, and a
document's quality is their mean, weighted by line length.

The field is fitted on a bounded sample of labelled documents (``max_rows``), each line
taking its document's label. Some are also joined, good ones to bad ones, so that the field
sees labels change within a text. All documents are then scored whole.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.common import as_bytes, id_and_text, is_held_out, labelled_sample, slices

SYMBOLS = b"#*$%&|<>{}[]\\^~_=+@"
UPPER, DIGITS, MARKS, STOPS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"!?", b".,;:"
N_FEATURES = 11
#: Texts that each bad document is joined into for fitting.
JOINED = 4


def line_features(text: bytes) -> list[tuple[float, ...]]:
    """Features of every line: length, shares of character kinds, repetition."""
    seen: set[bytes] = set()
    out = []
    for line in text.split(b"\n"):
        n, words = len(line), line.split()
        if not words:
            out.append((1.0,) + (0.0,) * (N_FEATURES - 1))
            continue
        share = lambda kinds, line=line, n=n: (n - len(line.translate(None, kinds))) / n
        k = len(words)
        out.append((0.0, math.log(n) / 8, share(SYMBOLS), share(UPPER), share(DIGITS), share(MARKS), share(STOPS),
                    len(set(words)) / k, sum(map(eq, words, words[1:])) / k, float(line in seen), min(n / k, 40) / 10))
        seen.add(line)
    return out


def with_neighbours(x: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each line's features with those of the lines before and after it, and a constant."""
    starts = np.cumsum(lengths) - lengths
    before, after = np.zeros_like(x), np.zeros_like(x)
    before[1:], after[:-1] = x[:-1], x[1:]
    before[starts] = 0
    after[starts + lengths - 1] = 0
    return np.hstack([x, before, after, np.ones((len(x), 1))])


@dataclass
class LineField:
    """Weights of good against bad, and the score of each step (from, to) of labels."""

    weights: np.ndarray
    steps: np.ndarray

    def marginals(self, x: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of good per line, and the expected number of steps of each kind.

        All documents advance together, one line at a time, the longest kept to the end.
        """
        order = np.argsort(-lengths, kind="stable")
        starts, sizes = (np.cumsum(lengths) - lengths)[order], lengths[order]
        active = len(sizes) - np.searchsorted(sizes[::-1], np.arange(sizes[0]), side="right")  # longer than t lines
        own = np.zeros((len(x), 2))
        own[:, 1] = x @ self.weights
        ahead, back = own.copy(), np.zeros_like(own)
        for t in range(1, sizes[0]):
            at = starts[:active[t]] + t
            s = ahead[at - 1][:, :, None] + self.steps
            ahead[at] += np.logaddexp(s[:, 0], s[:, 1])
        for t in range(sizes[0] - 1, 0, -1):
            at = starts[:active[t]] + t
            s = self.steps + (own[at] + back[at])[:, None, :]
            back[at - 1] = np.logaddexp(s[:, :, 0], s[:, :, 1])
        both = ahead + back
        total = np.logaddexp(both[:, 0], both[:, 1])
        inner = np.ones(len(x), bool)
        inner[np.cumsum(lengths) - lengths] = False
        at = np.flatnonzero(inner)
        pairs = ahead[at - 1][:, :, None] + self.steps + (own[at] + back[at])[:, None, :] - total[at][:, None, None]
        return np.exp(both[:, 1] - total), np.exp(pairs).sum(0)


def fit(x: np.ndarray, lengths: np.ndarray, good: np.ndarray, rounds: int = 120, rate: float = 0.2, penalty: float = 1e-3) -> LineField:
    """Fit on stacked line features; ``good`` is the label of every line."""
    field = LineField(np.zeros(x.shape[1]), np.zeros((2, 2)))
    y, seen = good.astype(float), np.zeros((2, 2))
    inner = np.ones(len(x), bool)
    inner[np.cumsum(lengths) - lengths] = False
    np.add.at(seen, (good[np.flatnonzero(inner) - 1], good[inner]), 1)
    theta, m, v = np.zeros(len(field.weights) + 4), 0.0, 0.0
    for k in range(1, rounds + 1):
        p, pairs = field.marginals(x, lengths)
        g = np.concatenate([x.T @ (p - y), (pairs - seen).ravel()]) / len(x) + penalty * theta
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        theta = theta - rate * (m / (1 - 0.9**k)) / (np.sqrt(v / (1 - 0.99**k)) + 1e-8)
        field = LineField(theta[:-4], theta[-4:].reshape(2, 2))
    return field


def with_joined(each: list[np.ndarray], good: list[int], per_bad: int = JOINED) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Line features and line labels of every document, and of texts joined from a bad document and
    a good one, in either order."""
    kinds = [[e for e, g in zip(each, good, strict=True) if g == label] for label in (0, 1)]
    labels = [np.full(len(e), g) for e, g in zip(each, good, strict=True)]
    texts = list(each)
    for k in range(per_bad * len(kinds[0]) if kinds[1] else 0):
        order = [(0, kinds[0][k // per_bad]), (1, kinds[1][k % len(kinds[1])])][::1 if k % 2 else -1]
        texts.append(np.vstack([e for _, e in order]))
        labels.append(np.concatenate([np.full(len(e), label) for label, e in order]))
    return texts, labels


def fit_on(docs: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = 2000) -> LineField | None:
    """Fit on at most ``max_rows`` labelled documents; None when none is labelled.

    Tasks reduce the sampled texts to line features, and only those reach the driver.
    """

    def run(batches):
        for b in batches:
            rows = [np.array(line_features(t or b""), np.float32) for t in as_bytes(b.column(1))]
            yield pa.RecordBatch.from_arrays([b.column(0).cast(pa.string()), pa.array([r.tobytes() for r in rows], pa.binary()),
                                              b.column(2).cast(pa.int32())], ["id", "x", "good"])

    sample = labelled_sample(docs, labels, label, max_rows).select("id", "text", "label")
    rows = sample.mapInArrow(run, "id string, x binary, good int").toArrow().to_pylist()
    if not rows:
        return None
    rows.sort(key=lambda r: r["id"])
    each = [np.frombuffer(r["x"], np.float32).reshape(-1, N_FEATURES).astype(float) for r in rows]
    texts, labels = with_joined(each, [r["good"] for r in rows])
    lengths = np.array([len(t) for t in texts])
    return fit(with_neighbours(np.vstack(texts), lengths), lengths, np.concatenate(labels))


def scores(texts: list[bytes | None], field: LineField) -> np.ndarray:
    """Quality of each text: its lines' probabilities of being good, weighted by length."""
    texts = [t or b"" for t in texts]
    features = [line_features(t) for t in texts]
    lengths = np.array([len(f) for f in features])
    x = with_neighbours(np.array([line for f in features for line in f]), lengths)
    p, _ = field.marginals(x, lengths)
    weight = np.array([len(line) + 1 for t in texts for line in t.split(b"\n")], float)
    starts = np.cumsum(lengths) - lengths
    return np.clip(np.add.reduceat(p * weight, starts) / np.add.reduceat(weight, starts), 0, 1)


def score_quality(docs: DataFrame, field: LineField | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) for every row of ``docs``, from 0 to 1, higher for better text.

    Null and empty texts are one empty line. Without a fitted field every score is 0.5.
    """
    rows = id_and_text(docs, id_col, text_col)

    def run(batches):
        for b in batches:
            texts = as_bytes(b.column(1))
            parts = [scores(texts[lo:hi], field) if field else np.full(hi - lo, 0.5) for lo, hi in slices(texts, 1 << 22)]
            if parts:
                yield pa.RecordBatch.from_arrays([b.column(0), pa.array(np.concatenate(parts))], ["id", "score"])

    out = rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, score double")
    return out.withColumnRenamed("id", id_col)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, learned from labelled ones that are not held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~is_held_out()).select(F.col("doc_id").alias("id"), "quality")
    field = fit_on(id_and_text(docs, "doc_id", "text"), labels)
    return score_quality(docs, field).select("doc_id", is_held_out().alias("held_out"), "score",
                                             (F.col("score") >= 0.5).cast("int").alias("predicted"))
