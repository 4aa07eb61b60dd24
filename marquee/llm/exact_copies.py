"""Exact copies, found in compressed radix (Patricia) tries.

Equal texts end at the same node of a trie, so equality is decided on whole texts and never
by a hash alone. Two rounds of tries keep hot texts from piling up in one task:

1. Every task puts the texts it reads into a trie of its own. Copies among them become one
   group, of which one text goes on.
2. These texts are dealt out by length and content hash, and each partition puts them into
   another trie. A node stores the identifier that stays and the number of rows.

Texts reach the second tries in order of length and hash, so all copies of a text follow each
other. Whenever a trie has grown to ``HELD`` bytes, it is emptied as soon as the next text
has another length or hash: nothing that follows can be equal to what it holds. Spark's sort
does the spilling, and memory stays bounded.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.common import as_bytes, id_and_text
from marquee.session import land

#: Bytes of text that a trie holds before it is emptied.
HELD = 24 << 20


class Node:
    """The bytes that lead to it from the node above, the nodes below by their first byte,
    and what is known about the text that ends here (None where none does)."""

    __slots__ = ("below", "label", "value")

    def __init__(self, label: bytes):
        self.label, self.below, self.value = label, {}, None


def shared_length(a: bytes, b: bytes) -> int:
    """Length of the common beginning of two texts."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def end_of(node: Node, text: bytes) -> Node:
    """The node under ``node`` where ``text`` ends, made if the trie lacks it."""
    at = 0
    while at < len(text):
        below = node.below.get(text[at])
        if below is None:
            below = node.below[text[at]] = Node(text[at:])
            return below
        if not text.startswith(below.label, at):  # they part within the label: cut it there
            same = shared_length(below.label, text[at:at + len(below.label)])
            upper = node.below[text[at]] = Node(below.label[:same])
            upper.below[below.label[same]] = below
            below.label = below.label[same:]
            below = upper
        node, at = below, at + len(below.label)
    return node


def _better(a: tuple, b: tuple, largest: bool) -> bool:
    """Whether (id, row) ``a`` stays rather than ``b``; any id stays rather than none."""
    if a[0] is None or b[0] is None or a[0] == b[0]:
        return (a[0] is None, a[1]) < (b[0] is None, b[1])
    return (a[0] > b[0]) == largest


def _grouped(rows: DataFrame, largest: bool, held: int) -> DataFrame:
    """Every row of ``rows`` (id, text) with its number and the group of equal texts it is in,
    a group being numbered like its first row; and a row for each group, with ``n`` and text."""
    kind = rows.schema["id"].dataType.simpleString()

    def run(batches):
        row, root, size, ends = TaskContext.get().partitionId() << 33, Node(b""), 0, []

        def groups():
            found = [(*node.value, text) for node, text in ends]
            return pa.RecordBatch.from_arrays(
                [pa.array([f[0][0] for f in found], id_type), pa.array([f[0][1] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.int64()),
                 pa.array([f[2] for f in found], pa.int64()), pa.array([f[3] for f in found], pa.binary())], names)

        id_type = None
        for b in batches:
            id_type, numbers, group = b.column(0).type, [], []
            texts = as_bytes(b.column(1))
            for i, text in zip(b.column(0).to_pylist(), texts, strict=True):
                text = text or b""
                node = end_of(root, text)
                if node.value is None:
                    node.value = [(i, row), row, 0]
                    ends.append((node, text))
                    size += len(text)
                value = node.value
                value[2] += 1
                if _better((i, row), value[0], largest):
                    value[0] = (i, row)
                numbers.append(row)
                group.append(value[1])
                row += 1
            none = pa.nulls(b.num_rows)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(numbers, pa.int64()), pa.array(group, pa.int64()),
                                              none.cast(pa.int64()), none.cast(pa.binary())], names)
            if size > held:
                yield groups()
                root, size, ends = Node(b""), 0, []
        if ends:
            yield groups()

    names = ["id", "row", "group", "n", "text"]
    return rows.mapInArrow(run, f"id {kind}, row long, group long, n long, text binary")


def _owners(groups: DataFrame, largest: bool, held: int) -> DataFrame:
    """For every group the row that stays of all equal texts, their number and SHA-256."""
    kind = groups.schema["id"].dataType.simpleString()

    def run(batches):
        root, size, ends, last = Node(b""), 0, [], None

        def found():
            rows = [(group, *node.value[:4]) for node in ends for group in node.value[4]]
            return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(
                (pa.int64(), id_type, pa.int64(), pa.int64(), pa.string()))], ["group", "keep_id", "keep_row", "group_size", "text_sha256"])

        id_type = None
        for b in batches:
            id_type = b.column(0).type
            columns = [b.column(i).to_pylist() for i in range(6)]
            for i, row, group, n, text, key in zip(*columns, strict=True):
                key = (len(text), key)
                if size > held and key != last:
                    yield found()
                    root, size, ends = Node(b""), 0, []
                last, node = key, end_of(root, text)
                value = node.value
                if value is None:
                    value = node.value = [i, row, 0, hashlib.sha256(text).hexdigest(), []]
                    ends.append(node)
                    size += len(text)
                elif _better((i, row), (value[0], value[1]), largest):
                    value[0], value[1] = i, row
                value[2] += n
                value[4].append(group)
        if ends:
            yield found()

    keyed = groups.withColumn("hash", F.xxhash64("text"))
    return (keyed.repartition(F.length("text"), "hash").sortWithinPartitions(F.length("text"), "hash")
            .mapInArrow(run, f"group long, keep_id {kind}, keep_row long, group_size long, text_sha256 string"))


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest", held: int = HELD) -> DataFrame:
    """One row per row of ``docs``: its id, keep_id, group_size, kept and text_sha256.

    Of rows with equal texts exactly one is kept: the one with the smallest id, or the largest
    with ``keep="largest"``. Where ids repeat, one of the rows with that id is kept; a row
    without an id is kept only if its group has no id. A null text is an empty one. An empty
    table gives an empty result.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep is 'smallest' or 'largest'")
    rows = land(_grouped(id_and_text(docs, id_col, text_col), keep == "largest", held), "text-groups")
    owners = _owners(rows.where("n IS NOT NULL"), keep == "largest", held)
    return rows.where("n IS NULL").select("id", "row", "group").join(owners, "group").select(
        F.col("id").alias(id_col), "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Copies among all documents; the one with the largest id, the latest crawl, stays."""
    return exact_copies(spark.read.parquet(f"{sf_dir}/documents.parquet"), keep="largest")
