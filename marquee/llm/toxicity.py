"""Toxicity by the nearest labelled examples.

Documents and labelled examples are TF-IDF vectors over whole words that occur clearly
more often in one class than in the other. A document's score is the vote of its ``k``
examples of the highest cosine, weighted by cosine, next to a weak prior: the share of
toxic examples without any such word. The nearest examples are returned as evidence.

The search is exact. Examples are numbered so that similar ones are neighbours, and each
word's list of examples is cut into blocks with the largest weight in each. Adding these up
bounds the cosine of every example in a block, and blocks are opened from the highest
bound down until none can reach the current ``k`` best.

Examples are a bounded sample of the labelled documents (``max_rows``); every document is
scored, over its whole text.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.common import id_and_text, is_held_out, labelled_sample
from marquee.session import land

MAX_WORDS = 20_000
#: Chi-squared and odds ratio that a word needs at least to tell the classes apart.
LEAST_CHI, LEAST_ODDS = 20, 30
BLOCK = 64
WORD = re.compile(r"[^\W\d_]+")


def words(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def telling_words(sample: DataFrame) -> dict[str, int]:
    """Words with a clear class, numbered. ``sample`` has text and label."""

    def run(batches):
        for b in batches:
            seen = Counter()
            for text, label in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), strict=True):
                seen.update((w, int(label)) for w in set(words(text)))
                seen[None, int(label)] += 1
            if seen:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([k[0] for k in seen], pa.string()), pa.array([k[1] for k in seen], pa.int32()),
                     pa.array(list(seen.values()), pa.int64())], ["word", "label", "n"])

    counts = (sample.select("text", "label").mapInArrow(run, "word string, label int, n long").groupBy("word")
              .agg(F.sum(F.col("n") * F.col("label")).cast("double").alias("a"),
                   F.sum(F.col("n") * (1 - F.col("label"))).cast("double").alias("b")))
    counts = land(counts, "words")
    total = counts.where("word IS NULL").first()
    if total is None or not total.a or not total.b:
        return {}
    pos, neg = total.a, total.b
    a, b = F.col("a"), F.col("b")
    chi = (pos + neg) * F.pow(a * (F.lit(neg) - b) - b * (F.lit(pos) - a), 2) / ((a + b) * (F.lit(pos + neg) - a - b + 0.5) * pos * neg)
    odds = F.abs(F.log((a + 0.5) * (F.lit(neg) - b + 0.5) / ((b + 0.5) * (F.lit(pos) - a + 0.5))))
    best = (counts.where(F.col("word").isNotNull()).withColumn("chi", chi).where((F.col("chi") >= LEAST_CHI) & (odds >= np.log(LEAST_ODDS)))
            .orderBy(F.desc("chi"), "word").limit(MAX_WORDS).select("word").collect())
    return {r.word: i for i, r in enumerate(best)}


@dataclass
class Examples:
    """Labelled examples in an inverted index with block maxima."""

    vocabulary: dict[str, int]
    idf: np.ndarray
    ids: list
    labels: np.ndarray
    prior: float
    postings: dict[int, tuple[np.ndarray, ...]] = field(default_factory=dict)

    def vector(self, counts: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers and unit-length TF-IDF weights."""
        terms = np.array(sorted(counts), np.int64)
        w = (1 + np.log([counts[t] for t in terms.tolist()])) * self.idf[terms] if len(terms) else np.zeros(0)
        return terms, w / max(np.linalg.norm(w), 1e-12)

    def count(self, text: str | None) -> dict[int, int]:
        found: dict[int, int] = {}
        known = self.vocabulary
        for w in words(text):
            t = known.get(w)
            if t is not None:
                found[t] = found.get(t, 0) + 1
        return found

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int) -> list[tuple[float, int]]:
        """The ``k`` examples of the highest cosine above zero, ties to the lower number."""
        bound = np.zeros(-(-len(self.ids) // BLOCK))
        lists = [(w, *self.postings[t]) for t, w in zip(terms.tolist(), weights.tolist(), strict=True) if t in self.postings]
        for w, _, _, blocks, _, most in lists:
            bound[blocks] += w * most
        best: list[tuple[float, int]] = []
        for block in np.argsort(-bound, kind="stable").tolist():
            if bound[block] <= 0 or len(best) == k and bound[block] < -best[-1][0] - 1e-9:
                break
            score = np.zeros(BLOCK)
            for w, number, weight, blocks, cuts, _ in lists:
                i = int(np.searchsorted(blocks, block))
                if i < len(blocks) and blocks[i] == block:
                    part = slice(cuts[i], cuts[i + 1])
                    score[number[part] - block * BLOCK] += w * weight[part]
            hits = np.flatnonzero(score > 0)
            best = sorted(best + [(-round(float(score[h]), 9), block * BLOCK + h) for h in hits.tolist()])[:k]
        return [(-s, n) for s, n in best]

    def score(self, text: str | None, k: int) -> tuple[float, list]:
        """Share of toxic votes, and the ids of the nearest examples."""
        found = self.count(text)
        near = self.nearest(*self.vector(found), k) if found else []
        votes = sum(s for s, _ in near)
        toxic = sum(s for s, n in near if self.labels[n])
        return (self.prior + toxic) / (1 + votes), [self.ids[n] for _, n in near]


def build_index(vocabulary: dict[str, int], rows: list[tuple[object, int, dict[int, int]]]) -> Examples:
    """Index (id, label, word counts) examples."""
    df = np.zeros(len(vocabulary))
    for _, _, counts in rows:
        df[list(counts)] += 1
    idf = np.log((1 + len(rows)) / (1 + df)) + 1
    silent = [label for _, label, counts in rows if not counts]
    prior = (sum(silent) + 0.5) / (len(silent) + 1) if rows else 0.5
    # neighbours share their strongest word
    rows = sorted((r for r in rows if r[2]), key=lambda r: (max(r[2], key=lambda t: (r[2][t] * idf[t], t)), str(r[0])))
    index = Examples(vocabulary, idf, [r[0] for r in rows], np.array([r[1] for r in rows], bool), prior)
    lists: dict[int, list[tuple[int, float]]] = {}
    for number, (_, _, counts) in enumerate(rows):
        for t, w in zip(*(v.tolist() for v in index.vector(counts)), strict=True):
            lists.setdefault(t, []).append((number, w))
    for t, entries in lists.items():
        number, weight = np.array([e[0] for e in entries]), np.array([e[1] for e in entries])
        blocks, cuts = np.unique(number // BLOCK, return_index=True)
        index.postings[t] = number, weight, blocks, np.append(cuts, len(number)), np.maximum.reduceat(weight, cuts)
    return index


def fit_on(docs: DataFrame, labels: DataFrame, label: str = "toxic", max_rows: int = 20_000) -> Examples:
    """Index at most ``max_rows`` labelled documents. Tasks reduce each to the counts of its
    telling words, and only those reach the driver."""
    sample = land(labelled_sample(docs, labels, label, max_rows).select("id", "text", "label"), "examples")
    vocabulary = telling_words(sample)
    counter = Examples(vocabulary, np.zeros(0), [], np.zeros(0), 0)

    def run(batches):
        for b in batches:
            found = [counter.count(t) for t in b.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [b.column(0), b.column(2).cast(pa.int32()), pa.array([list(f) for f in found], pa.list_(pa.int32())),
                 pa.array([list(f.values()) for f in found], pa.list_(pa.int32()))], ["id", "label", "word", "n"])

    kind = sample.schema["id"].dataType.simpleString()
    rows = sample.mapInArrow(run, f"id {kind}, label int, word array<int>, n array<int>").toArrow().to_pylist()
    return build_index(vocabulary, sorted(((r["id"], r["label"], dict(zip(r["word"], r["n"], strict=True))) for r in rows),
                                          key=lambda r: str(r[0])))


def score_toxicity(docs: DataFrame, index: Examples, id_col: str = "doc_id", text_col: str = "text", k: int = 15) -> DataFrame:
    """(id, score, evidence) for every row of ``docs``; evidence lists example ids, nearest first.

    Texts without a telling word, null and empty ones among them, get the prior and no
    evidence. Without labelled examples of both classes all scores are the prior.
    """
    rows = id_and_text(docs, id_col, text_col)
    shared = docs.sparkSession.sparkContext.broadcast(index)  # bounded by max_rows and MAX_WORDS

    def run(batches):
        for b in batches:
            found = [shared.value.score(t, k) for t in b.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array([f[0] for f in found], pa.float64()),
                 pa.array([[str(i) for i in f[1]] for f in found], pa.list_(pa.string()))], ["id", "score", "evidence"])

    out = rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, score double, evidence array<string>")
    return out.withColumnRenamed("id", id_col)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, from labelled examples that are not held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~is_held_out()).select(F.col("doc_id").alias("id"), "toxic")
    index = fit_on(id_and_text(docs, "doc_id", "text"), labels)
    return score_toxicity(docs, index).select("doc_id", is_held_out().alias("held_out"), "score",
                                              (F.col("score") >= 0.7).cast("int").alias("predicted"), "evidence")
