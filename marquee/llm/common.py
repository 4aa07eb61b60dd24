"""Helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import land

#: Parts in which a label's ids are ranked, so that no task ranks all ids of a common label.
SHARES = 16


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The two columns an operator reads, under fixed names, so that other columns of
    the input, whatever they are called, never clash with the operator's own."""
    return docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))


def is_held_out(id_col: str = "doc_id"):
    """Fixed third of the documents that no model learns from, by a checksum of the id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1


def numbered(rows: DataFrame, *order: str, name: str = "number") -> DataFrame:
    """``rows`` with consecutive numbers from 0 in the order of the columns ``order``. Ranges are
    numbered apart and put behind each other, so no task sorts all rows, however many are equal."""
    tie = F.monotonically_increasing_id()
    own = (rows.withColumn("_tie", tie).repartitionByRange(*order, "_tie").sortWithinPartitions(*order, "_tie").drop("_tie")
           .withColumn("_row", F.monotonically_increasing_id()))  # partition << 33 | place in it
    own = land(own.withColumn("_part", F.shiftright("_row", 33)), "numbered")
    sizes = own.groupBy("_part").agg(F.count(F.lit(1)).alias("n"))  # a row per partition
    before = F.coalesce(F.sum("n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    place = F.col("_row").bitwiseAND(F.lit((1 << 33) - 1))
    return (own.join(F.broadcast(sizes.select("_part", before.alias("_before"))), "_part")
            .withColumn(name, F.col("_before") + place).drop("_row", "_part", "_before"))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int, per_label: bool = False) -> DataFrame:
    """(id, text, label) of at most ``max_rows`` labelled documents, one row for each id.
    With ``per_label`` that many of each label, so that rare ones are not missed: all of a
    label with up to ``max_rows / SHARES`` documents.

    ``docs`` has (id, text), ``labels`` an ``id`` and the label column. The choice is by
    hash of the id, so it is the same in any layout, and only ids, never texts, are
    ranked. Of rows that repeat an id, the one with the smallest text hash counts.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("id").isNotNull()).groupBy("id").agg(F.max(label).alias("label"))
    by_hash = [F.xxhash64("id"), F.col("id")]
    if per_label:
        share = Window.partitionBy("label", F.pmod(by_hash[0], F.lit(SHARES))).orderBy(*by_hash)
        chosen = known.withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= max_rows // SHARES).drop("rank")
    else:
        chosen = known.orderBy(*by_hash).limit(max_rows)
    rows = docs.join(F.broadcast(chosen), "id")  # small rows, bounded by max_rows
    return (rows.groupBy("id", "label").agg(F.min(F.struct(F.xxhash64("text").alias("hash"), "text")).alias("least"))
            .select("id", "least.text", "label"))


def slices(texts: list, most_chars: int) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts with about ``most_chars`` characters each."""
    start = size = 0
    for i, t in enumerate(texts):
        size += len(t or "")
        if size >= most_chars:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def as_bytes(column: pa.Array) -> list[bytes | None]:
    """UTF-8 bytes of an Arrow text column, without decoding them."""
    return column.cast(pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()).to_pylist()


def keep_rows(docs: DataFrame, text_col: str, judge: Callable[[list[str | None]], list[bool]]) -> DataFrame:
    """Rows of ``docs`` whose text ``judge`` accepts, all columns unchanged.

    Rows are judged where they are read: nothing is shuffled or joined, and rows with null
    or repeated ids are judged like others.
    """
    at = docs.columns.index(text_col)

    def run(batches):
        for b in batches:
            yield b.filter(pa.array([bool(k) for k in judge(b.column(at).to_pylist())], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
