"""Near-duplicate documents by 64-bit SimHash fingerprints.

A fingerprint bit is set when more than half of a document's word shingles have it set
in their hash. Documents whose fingerprints differ in at most ``max_bits`` bits are
linked; a component is everything reachable over links.

Links are found with the generalised pigeonhole principle. The 64 bits are split into
parts, bits that agree with each other in the corpus going to the same part. Two
fingerprints within ``max_bits`` must lie within a threshold ``t_i`` of each other in at
least one part i whenever the thresholds add up to ``max_bits - parts + 1``; a threshold
of -1 leaves a part out. A dynamic programme picks the thresholds with the fewest
expected candidates. Fingerprints that share a signature of a part (the part's bits with
``t_i`` of them masked) are candidates, and the bit distance decides.

Copies are one fingerprint, so a group of any size is a single row here. A signature
that very many different fingerprints share is not compared pair by pair: its members
are put into balls of radius one, of which each holds at most 65 fingerprints.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.common import as_bytes, id_and_text
from marquee.session import land

BITS = 64
PARTS = 3
#: Signatures shared by more fingerprints than this are resolved with balls.
DENSE = 64


def fingerprint(text: bytes | None, shingle: int) -> int:
    """Signed 64-bit fingerprint of one text; zero when it has no word."""
    words = (text or b"").lower().split()  # on bytes: A-Z and ASCII white space only
    if not words:
        return 0
    digest, join = xxhash.xxh64_intdigest, b" ".join
    if len(words) <= shingle:
        hashes = [digest(join(words), 42)]
    else:
        hashes = [digest(join(s), 42) for s in zip(*(words[i:] for i in range(shingle)), strict=False)]
    h = np.array(hashes, np.uint64)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(h), 1 << 16):  # bounded memory for very long texts
        part = h[at:at + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(h), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """(id, fp) for every row; a null text counts as empty."""
    rows = id_and_text(docs, id_col, text_col)

    def run(batches):
        for b in batches:
            fps = [fingerprint(t, shingle) for t in as_bytes(b.column(1))]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(fps, pa.int64())], ["id", "fp"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, fp long")


def bit_agreement(fps: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Share of ones per bit, and how strongly each two bits are correlated."""

    def partial(batches):
        total = np.zeros((BITS + 1, BITS + 1))
        for b in batches:
            v = b.column(0).to_numpy()
            x = np.unpackbits(v.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            x = np.hstack([x, np.ones((len(x), 1), np.float32)])
            total += x.T @ x
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel())], ["cell", "n"])

    cells = fps.select("fp").mapInArrow(partial, "cell int, n double").groupBy("cell").agg(F.sum("n").alias("n"))
    both = np.zeros((BITS + 1) ** 2)
    for r in cells.collect():  # 65 x 65 sums, whatever the corpus
        both[r.cell] = r.n
    both = both.reshape(BITS + 1, BITS + 1)
    n = max(both[-1, -1], 1)
    p = both[:-1, -1] / n
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    return p, np.abs(both[:-1, :-1] / n - np.outer(p, p)) / np.outer(spread, spread)


def group_bits(correlation: np.ndarray, parts: int) -> list[list[int]]:
    """Bits in ``parts`` groups of nearly equal size, correlated ones together."""
    left, groups = set(range(len(correlation))), []
    for k in range(parts, 0, -1):
        size = -(-len(left) // k)
        rest = sorted(left)
        first = max(rest, key=lambda b: (correlation[b, rest].sum(), -b))
        group = [first]
        left.remove(first)
        while len(group) < size:
            nxt = max(sorted(left), key=lambda b: correlation[b, group].sum())
            group.append(nxt)
            left.remove(nxt)
        groups.append(group)
    return groups


def allocate(cost: list[dict[int, float]], total: int) -> list[int]:
    """One threshold per part, adding up to ``total``, of the least summed cost."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for options in cost:
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (c, picks) in best.items():
            for t, extra in options.items():
                if used + t not in step or c + extra < step[used + t][0]:
                    step[used + t] = (c + extra, [*picks, t])
        best = step
    return best[total][1]


def _mask(bits) -> int:
    value = sum(1 << int(b) for b in bits)
    return value - (1 << 64) if value >> 63 else value


def _signatures(fps: DataFrame, masks: list[int]) -> DataFrame:
    keep = F.array(*[F.lit(m).cast("long") for m in masks])
    return fps.select("fp", F.posexplode(F.transform(keep, lambda m: m.bitwiseAND(F.col("fp")))).alias("part", "sig"))


def _shared(fps: DataFrame, masks: list[int]) -> DataFrame:
    """Signatures that more than one fingerprint has, with how many."""
    return _signatures(fps, masks).groupBy("part", "sig").agg(F.count("*").alias("n")).where("n > 1")


def links(fps: DataFrame, max_bits: int = 2, parts: int = PARTS) -> DataFrame:
    """Links (a, b) between distinct fingerprints that connect every two within ``max_bits``.

    Every link returned is within ``max_bits``, or joins two members of a ball of
    radius one, whose members are within two bits of each other. Not every pair of a dense
    group is listed, but all of it is connected.
    """
    if max_bits == 0:
        return fps.select(F.col("fp").alias("a"), F.col("fp").alias("b")).where("false")
    ones, correlation = bit_agreement(fps)
    groups = group_bits(correlation, parts)
    n = [0.0] * parts
    for r in (_shared(fps, [_mask(g) for g in groups]).groupBy("part")
              .agg(F.sum(F.col("n").cast("double") * (F.col("n") - 1) / 2).alias("pairs")).collect()):
        n[r.part] = r.pairs
    rows = float(fps.count())
    agree = ones**2 + (1 - ones) ** 2
    cost = []
    for g, pairs in zip(groups, n, strict=True):
        options, spread = {-1: 0.0}, [1.0] + [0.0] * max_bits
        for b in g:  # expected pairs that differ in exactly t bits of the part
            ratio = (1 - agree[b]) / max(agree[b], 1e-9)
            for t in range(max_bits, 0, -1):
                spread[t] += spread[t - 1] * ratio
        for t in range(max_bits + 1):
            signatures = len(list(combinations(g, t)))
            options[t] = (pairs + 1) * sum(spread[:t + 1]) + rows * signatures
        cost.append(options)
    thresholds = allocate(cost, max_bits - parts + 1)
    masks = [_mask(set(g) - set(out)) for g, t in zip(groups, thresholds, strict=True) if t >= 0
             for out in combinations(g, t)]
    shared = land(_signatures(fps, masks).join(_shared(fps, masks), ["part", "sig"]), "signatures")
    found = (shared.where(F.col("n") <= DENSE).groupBy("part", "sig").agg(F.collect_list("fp").alias("g"))
             .select("g", F.explode("g").alias("a"))
             .select("a", F.explode(F.filter("g", lambda b: (b > F.col("a")) & (
                 F.bit_count(b.bitwiseXOR(F.col("a"))) <= max_bits))).alias("b")))
    dense = shared.where(F.col("n") > DENSE).select("fp").distinct()
    return found.unionByName(_ball_links(dense, max_bits)).distinct()


def _ball_links(fps: DataFrame, max_bits: int) -> DataFrame:
    """Links among many close fingerprints. Each is put into the balls of radius
    ``max_bits // 2`` around it; for odd ``max_bits`` the other side of a link reaches one bit
    further, and the distance is checked. Members of a ball link to its smallest one."""
    reach = [0, *(_mask(c) for r in range(1, max_bits // 2 + 1) for c in combinations(range(BITS), r))]
    flips = F.array(*[F.lit(m).cast("long") for m in reach])
    near = fps.select("fp", F.explode(F.transform(flips, lambda m: m.bitwiseXOR(F.col("fp")))).alias("at"))
    if max_bits % 2 == 0:
        return (near.groupBy("at").agg(F.collect_list("fp").alias("g")).where(F.size("g") > 1)
                .select(F.array_min("g").alias("a"), F.explode("g").alias("b")).where("a <> b"))
    far = [0, *(_mask(c) for r in range(1, max_bits // 2 + 2) for c in combinations(range(BITS), r))]
    flips = F.array(*[F.lit(m).cast("long") for m in far])
    other = fps.select(F.col("fp").alias("b"), F.explode(F.transform(flips, lambda m: m.bitwiseXOR(F.col("fp")))).alias("at"))
    return near.withColumnRenamed("fp", "a").join(other, "at").where("a < b").select("a", "b")


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b): one root per connected component.

    Every round moves each node to the neighbour of the lowest hash and keeps the edges
    between the nodes that are left, which about halves them even on long chains. Each
    round's tables are written to the shared folder.
    """
    steps = []
    edges = land(edges, "edges")
    while not edges.isEmpty():
        seed = len(steps)
        rank = lambda c, s=seed: F.struct(F.xxhash64(F.col(c), F.lit(s)).alias("h"), F.col(c).alias("to"))
        both = edges.union(edges.select("b", "a"))
        step = land(both.groupBy("a").agg(F.min(rank("b")).alias("m"))
                    .select(F.col("a").alias("node"), F.least("m", rank("a"))["to"].alias("to")), "hooks")
        steps.append(step)
        left, right = step.toDF("a", "ra"), step.toDF("b", "rb")
        edges = land(edges.join(left, "a").join(right, "b").where("ra <> rb")
                     .select(F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b")).distinct(), "edges")
    if not steps:
        return edges.toDF("node", "root")
    out = steps[0].toDF("node", "root")
    for s in steps[1:]:
        out = (out.join(s.toDF("root", "next"), "root", "left")
               .select("node", F.coalesce("next", "root").alias("root")))
    return out


def _rooted(rows: DataFrame, max_bits: int) -> DataFrame:
    """(fp, first, root) for every different fingerprint of ``rows`` (id, fp): its smallest id
    and the root of its component."""
    distinct = land(rows.groupBy("fp").agg(F.min("id").alias("first")), "distinct-fingerprints")
    roots = components(links(distinct.select("fp"), max_bits)).withColumnRenamed("node", "fp")
    return distinct.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """One row (id, fingerprint, component_id) per row of ``docs``.

    ``fingerprint`` is 16 hex digits and ``component_id`` the smallest id reachable over
    links. Null and empty texts have the fingerprint zero and are linked like any other.
    Rows that repeat an id stay separate rows; a null id never becomes a component's id
    while another exists. An empty table gives an empty result.
    """
    rows = land(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    rooted = _rooted(rows, max_bits)
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = land(rooted.join(least, "root").select("fp", "component_id"), "components")
    return (rows.join(named, "fp")
            .select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with exactly one row of each component: one with the smallest id.

    Rows are told apart by a number stored with them, so repeated and null ids are no
    exception. A row without an id is kept only where its component has no id at all. The rows
    that stay are listed with a bit each, which is small enough to be sent to the texts.
    """
    stored = land(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "documents", "zstd")
    doc = F.col("doc")
    key = F.struct(doc[id_col].isNull().alias("unnamed"), doc[id_col].alias("id"), "row")
    rows = land(fingerprints(stored.select(key.alias("key"), doc[text_col].alias("text")), "key", "text", shingle), "fingerprints")
    kept = _rooted(rows, max_bits).groupBy("root").agg(F.min("first").alias("first")).select("first.row")
    return _rows_listed(stored, land(_bitmaps(kept), "kept")).select("doc.*")


def _bitmaps(rows: DataFrame) -> DataFrame:
    """(bucket, bits): a bit for each ``row`` number, set for those in ``rows``."""
    dealt = rows.select(F.bitmap_bucket_number("row").alias("bucket"), F.bitmap_bit_position("row").alias("at")).repartition("bucket")
    return dealt.groupBy("bucket").agg(F.bitmap_construct_agg("at").alias("bits"))


def _rows_listed(stored: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Rows of ``stored`` whose ``row`` number has its bit set in ``bitmaps``."""
    at = F.bitmap_bit_position("row")
    byte = F.conv(F.hex(F.substring("bits", F.shiftright(at, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = stored.withColumn("bucket", F.bitmap_bucket_number("row")).join(bitmaps, "bucket")
    return found.where(F.getbit(byte, at.bitwiseAND(F.lit(7)).cast("int")) == 1)


def document_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
