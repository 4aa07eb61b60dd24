"""Benchmark items that occur in documents, also with small edits.

An item of n characters may differ in ``error_rate * n`` edits. Cut into one piece more
than that, at least one piece of it must occur unchanged in any such copy. One automaton
finds the pieces of all items in a single pass over a text; where a piece is found, the
edit distance of the whole item to the text around it is computed bit-parallel (Myers).

Case, punctuation and white space don't count. The items are sent to the tasks in blocks of
bounded size, each with its own pass over the documents; the usual benchmarks are one
block.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.common import id_and_text, keep_rows

WORD = re.compile(r"\w+")
#: Characters of benchmark text that one pass handles.
BLOCK_CHARS = 1 << 24


def plain(text: str | None) -> str:
    return " ".join(WORD.findall((text or "").lower()))


def cut(text: str, budget: int) -> list[tuple[int, str]]:
    """``budget + 1`` pieces of nearly equal length, with their positions."""
    edges = [len(text) * i // (budget + 1) for i in range(budget + 2)]
    return [(a, text[a:b]) for a, b in zip(edges, edges[1:], strict=False)]


def closest(pattern: str, text: str, budget: int, where: dict[str, int] | None = None) -> tuple[int, int] | None:
    """(distance, end) of the best match of ``pattern`` within ``text``, the first of equal
    ones, if it is within ``budget`` edits. A column of the distance table is two integers,
    and a character of text takes a few operations on them. ``where``: bits of the places of
    each character in the pattern."""
    m = len(pattern)
    full, top = (1 << m) - 1, 1 << (m - 1)
    where = where or _where(pattern)
    plus, minus, score, best = full, 0, m, None
    for j, c in enumerate(text):
        eq = where.get(c, 0)
        xv = eq | minus
        xh = (((eq & plus) + plus) ^ plus) | eq
        up, down = minus | (full & ~(xh | plus)), plus & xh
        if up & top:
            score += 1
        elif down & top:
            score -= 1
        up, down = up << 1 & full, down << 1 & full
        plus, minus = down | (full & ~(xv | up)), up & xv
        if score <= budget and (best is None or score < best[0]):
            best = score, j + 1
    return best


def _where(pattern: str) -> dict[str, int]:
    where: dict[str, int] = {}
    for i, c in enumerate(pattern):
        where[c] = where.get(c, 0) | 1 << i
    return where


class ItemFinder:
    """Finds (number, distance, end) of every item in a plain text.

    The pieces of an item are leaves of a tree of ever longer parts. A part of p pieces may
    have p - 1 edits, and if it fits, so does one of its two halves. So from a piece found
    unchanged the part around it is compared, then the next longer one, up to the item;
    most chance hits end at the first.
    """

    def __init__(self, items: list[str], error_rate: float):
        self.sizes = [len(t) for t in items]
        found: dict[str, list[tuple]] = {}
        for i, t in enumerate(items):
            pieces = cut(t, int(error_rate * len(t)))
            edges = [at for at, _ in pieces] + [len(t)]
            for at, piece, parts, beside in self._leaves(t, edges, 0, len(pieces), []):
                found.setdefault(piece, []).append((i, at, parts, beside))
        self.pieces = ahocorasick.Automaton()
        for piece, uses in found.items():
            self.pieces.add_word(piece, (len(piece), uses))
        self.pieces.make_automaton()

    def _leaves(self, t: str, edges: list[int], a: int, b: int, above: list) -> Iterator[tuple]:
        """Each piece with the parts around it, shortest first, and what must be beside it:
        of the rest of the shortest part, cut once more than it may have edits, one bit."""
        if b - a == 1:
            beside = None
            if above:
                lo, hi, budget = above[-1][:3]
                rest = (edges[b], hi) if lo == edges[a] else (lo, edges[a])
                beside = rest[0] - budget, rest[1] + budget, [x for _, x in cut(t[rest[0]:rest[1]], budget)]
            yield edges[a], t[edges[a]:edges[b]], above[::-1], beside
            return
        part = t[edges[a]:edges[b]]
        above = [*above, (edges[a], edges[b], b - a - 1, part, _where(part))]
        middle = (a + b) // 2
        yield from self._leaves(t, edges, a, middle, above)
        yield from self._leaves(t, edges, middle, b, above)

    def find(self, text: str) -> Iterator[tuple[int, int, int]]:
        best: dict[int, tuple[int, int]] = {}
        seen: dict[int, int] = {}
        for end, (length, uses) in self.pieces.iter(text):
            for i, at, parts, beside in uses:
                start = end + 1 - length - at
                if beside:
                    near = text[max(start + beside[0], 0):max(start + beside[1], 0)]
                    if not any(x in near for x in beside[2]):
                        continue
                if seen.get(i) == start:
                    continue  # another piece of the same copy
                got = 0, end + 1  # an item of one piece
                for lo, hi, budget, part, where in parts:
                    from_ = max(start + lo - budget, 0)
                    got = closest(part, text[from_:max(start + hi + budget, 0)], budget, where)
                    if not got:
                        break
                    got = got[0], from_ + got[1]
                if got:
                    seen[i] = start
                    best[i] = min(best.get(i, got), got)
        for i, hit in best.items():
            yield i, *hit


def item_blocks(items: DataFrame) -> Iterator[tuple[list, list[str]]]:
    """Ids and plain texts of (item, text) rows, about ``BLOCK_CHARS`` characters at a time."""
    names, texts, held = [], [], 0
    for r in items.toLocalIterator():
        if text := plain(r.text):
            names.append(r["item"])
            texts.append(text)
            held += len(text)
        if held >= BLOCK_CHARS:
            yield names, texts
            names, texts, held = [], [], 0
    if names:
        yield names, texts


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_text_col: str = "text",
                      error_rate: float = 0.1) -> DataFrame:
    """Rows of ``docs`` in which no benchmark item occurs, all columns unchanged."""
    items = benchmark.select(F.lit(0).alias("item"), benchmark[item_text_col].cast("string").alias("text"))
    for _, texts in item_blocks(items):
        shared = docs.sparkSession.sparkContext.broadcast(texts)
        finder: list[ItemFinder] = []

        def judge(found, shared=shared, finder=finder):
            if not finder:
                finder.append(ItemFinder(shared.value, error_rate))
            return [next(finder[0].find(plain(t)), None) is None for t in found]

        docs = keep_rows(docs, text_col, judge)
    return docs


def find_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
               item_text_col: str = "text", error_rate: float = 0.1) -> DataFrame:
    """One row per document and item found in it: both ids, the edit distance of the best
    match, and where it ends in the document's plain text.

    Items without a word match nothing. Repeated items, and rows that repeat an id, are
    reported each. Documents without a match have no row.
    """
    rows = id_and_text(docs, id_col, text_col)
    items = benchmark.select(benchmark[item_col].alias("item"), benchmark[item_text_col].cast("string").alias("text"))
    kinds = rows.schema["id"].dataType.simpleString(), items.schema["item"].dataType.simpleString()
    item_type = items.limit(0).toArrow().schema.field("item").type
    schema = f"id {kinds[0]}, item {kinds[1]}, distance int, end long"

    def search(names: list, texts: list[str]) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(texts)  # at most about BLOCK_CHARS

        def run(batches):
            finder = ItemFinder(shared.value, error_rate)
            for b in batches:
                hits = [(k, *h) for k, t in enumerate(b.column(1).to_pylist()) for h in finder.find(plain(t))]
                yield pa.RecordBatch.from_arrays(
                    [b.column(0).take(pa.array([h[0] for h in hits], pa.int64())), pa.array([names[h[1]] for h in hits], item_type),
                     pa.array([h[2] for h in hits], pa.int32()), pa.array([h[3] for h in hits], pa.int64())], ["id", "item", "distance", "end"])

        return rows.mapInArrow(run, schema)

    out = docs.sparkSession.createDataFrame([], schema)
    for names, texts in item_blocks(items):
        out = out.unionByName(search(names, texts))
    return out.select(F.col("id").alias(id_col), F.col("item").alias(item_col), "distance", "end")


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item found in every document."""
    return find_items(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
