"""Phrases whose words occur together more often than chance would give.

Every contiguous phrase of 2 to ``longest`` words is counted exactly, language by language:

1. Texts become blocks of word numbers. Words used too rarely to be in a phrase break it.
2. A phrase's word numbers are packed into 64-bit integers and permuted, which loses nothing:
   the permutation can be undone. The high bits of the result (the quotient) pick a shard and a
   slot in it; a counting quotient filter stores only the other bits (the full remainder) and a
   count. Filters are sorted, so those of all blocks merge shard by shard.
3. Longer phrases are counted only where both phrases of one word less are frequent. A bit table
   of fixed size tells which may be; where it errs, a phrase is counted in vain, never missed.

A phrase is cut in two at every place, and the cut that chance explains best gives its score:
how many times more often it occurs than its two parts would meet by chance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.common import as_bytes, numbered, slices
from marquee.session import land

#: Words per block, and about how many phrases a shard's filter holds.
BLOCK_WORDS = 1 << 21
SHARD_PHRASES = 1 << 21
#: Frequent words that are sent to every task at most.
SHARED_WORDS = 1 << 20
#: Bits of the table of phrases that may be frequent, as a power of two.
TABLE_BITS = 27
#: A-Z in lower case, a tab as a space, and whatever ends a piece as a line break.
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz \n\n\n\n\n\n\n\n\n")

FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
INVERSES = tuple(pow(f, -1, 1 << 64) for f in FACTORS)


class Numbers(dict):
    """Numbers words in the order they are met."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self) - 1
        return number


def _blocks(docs: DataFrame) -> DataFrame:
    """``docs`` (lang, text) as blocks of one language: its different words, how often each
    occurs, and the text as their positions from 1 up, 0 for the end of a piece."""

    def run(batches):
        number, held, total = TaskContext.get().partitionId() << 33, {}, 0

        def blocks():
            nonlocal number
            for lang, (words, parts) in held.items():
                codes = np.concatenate(parts)
                n = np.bincount(codes, minlength=len(words) - 1)[1:]
                found = pa.array(list(words)[2:], pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([lang]), pa.ListArray.from_arrays([0, len(found)], found),
                                                  pa.ListArray.from_arrays([0, len(n)], pa.array(n)), pa.array([codes.tobytes()], pa.binary())], names)
                number += 1

        for b in batches:
            texts, langs = as_bytes(b.column(1)), b.column(0).to_pylist()
            for lo, hi in slices(texts, 1 << 21):
                by_lang = {}
                for lang, text in zip(langs[lo:hi], texts[lo:hi], strict=True):
                    by_lang.setdefault(lang, []).append(text or b"")
                for lang, some in by_lang.items():
                    words, parts = held.setdefault(lang, (Numbers({b"": -1, b"\n": 0}), []))
                    tokens = b"\n".join([*some, b""]).translate(PLAIN).replace(b"\n", b" \n ").split(b" ")
                    codes = np.fromiter(map(words.__getitem__, tokens), np.int32, len(tokens))
                    parts.append(codes[codes >= 0])
                    total += len(parts[-1])
                if total > BLOCK_WORDS:
                    yield from blocks()
                    held, total = {}, 0
        yield from blocks()

    names = ["block", "lang", "words", "n", "codes"]
    return docs.mapInArrow(run, "block long, lang string, words array<string>, n array<long>, codes binary")


def _renumbered(blocks: DataFrame, uses: DataFrame, vocabulary: DataFrame, known: int) -> DataFrame:
    """The text of every block in the numbers of ``vocabulary``, from 1 up; 0 for other words.

    Every task gets the whole vocabulary while that has at most ``SHARED_WORDS`` words. A larger
    one is joined to the words of each block instead.
    """

    def recoded(codes, table: np.ndarray) -> bytes:
        codes = table[np.frombuffer(codes.as_buffer(), np.int32)]
        return codes[(codes > 0) | np.append(False, codes[:-1] > 0)].tobytes()  # one break in a row is enough

    def look_up(batches):
        for b in batches:
            out = []
            for codes, lang, words in zip(*b.columns, strict=True):
                get = numbers.value.get(lang.as_py(), {}).get
                out.append(recoded(codes, np.array([0, *(get(w, 0) for w in words.as_py())], np.uint32)))
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["codes"])

    def put_in(batches):
        for b in batches:
            out = []
            for codes, at, number, most in zip(*b.columns, strict=True):
                table = np.zeros(most.as_py() + 1, np.uint32)
                if at.is_valid:
                    table[at.values.to_numpy()] = number.values.to_numpy()
                out.append(recoded(codes, table))
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["codes"])

    if known <= SHARED_WORDS:
        by_lang: dict[str, dict[str, int]] = {}
        for lang, word, number in zip(*(c.to_pylist() for c in vocabulary.toArrow().columns), strict=True):
            by_lang.setdefault(lang, {})[word] = number
        numbers = blocks.sparkSession.sparkContext.broadcast(by_lang)
        return blocks.select("codes", "lang", "words").mapInArrow(look_up, "codes binary")
    found = (uses.join(vocabulary, ["lang", "word"]).groupBy("block")
             .agg(F.sort_array(F.collect_list(F.struct("at", "number"))).alias("found")))  # bounded by a block's words
    return (blocks.select("block", "codes", F.size("words").alias("most")).join(found, "block", "left")
            .select("codes", "found.at", "found.number", "most").mapInArrow(put_in, "codes binary"))


def mix(x: np.ndarray, factors: tuple[int, int] = FACTORS) -> np.ndarray:
    """A permutation of the 64-bit integers; with ``INVERSES`` backwards, it is undone."""
    half = np.uint64(32)
    for f in factors:
        x = (x ^ (x >> half)) * np.uint64(f)
    return x ^ (x >> half)


def pack(ids: np.ndarray, bits: int) -> list[np.ndarray]:
    """Word numbers (phrase, place) as permuted 64-bit integers: the first one mixes in all
    others, which stay as they are."""
    per, parts = 64 // bits, []
    for at in range(0, ids.shape[1], per):
        part = np.zeros(len(ids), np.uint64)
        for k in range(at, min(at + per, ids.shape[1])):
            part = (part << np.uint64(bits)) | ids[:, k].astype(np.uint64)
        parts.append(part)
    for other in parts[1:]:
        parts[0] = parts[0] ^ mix(other)
    return [mix(parts[0]), *parts[1:]]


def unpack(parts: list[np.ndarray], bits: int, size: int) -> np.ndarray:
    """The word numbers that ``pack`` has made into ``parts``."""
    first = mix(parts[0], INVERSES[::-1])
    for other in parts[1:]:
        first = first ^ mix(other)
    per, ids = 64 // bits, np.zeros((len(first), size), np.int64)
    for at, part in zip(range(0, size, per), [first, *parts[1:]], strict=True):
        for k in range(min(at + per, size) - 1, at - 1, -1):
            ids[:, k] = part & np.uint64((1 << bits) - 1)
            part = part >> np.uint64(bits)
    return ids


def tally(parts: list[np.ndarray], counts: np.ndarray | None = None) -> tuple[list[np.ndarray], np.ndarray]:
    """Different phrases in ascending order, with their summed counts (of one each by default)."""
    if counts is None and len(parts) == 1:
        parts = [np.sort(parts[0])]
    else:
        order = np.lexsort(parts[::-1])
        parts, counts = [p[order] for p in parts], None if counts is None else counts[order]
    new = np.ones(len(parts[0]), bool)
    new[1:] = np.any([p[1:] != p[:-1] for p in parts], axis=0)
    starts = np.flatnonzero(new)
    sums = np.diff(np.append(starts, len(new))) if counts is None else np.add.reduceat(counts, starts) if len(starts) else counts
    return [p[starts] for p in parts], sums


def to_filters(parts: list[np.ndarray], counts: np.ndarray, shard_bits: int) -> list[dict]:
    """Sorted phrases as one counting quotient filter for each shard: how many phrases each slot
    has, and their remainders and counts in as few bytes as they need."""
    shard = (parts[0] >> np.uint64(64 - shard_bits)).astype(np.int64) if shard_bits else np.zeros(len(counts), np.int64)
    cuts = np.append(np.flatnonzero(np.diff(shard, prepend=-1)), len(shard)).tolist()
    out = []
    for lo, hi in zip(cuts, cuts[1:], strict=False):
        slot_bits = max(1, (hi - lo).bit_length() - 1)
        left = 64 - shard_bits - slot_bits
        slot = (parts[0][lo:hi] >> np.uint64(left)) & np.uint64((1 << slot_bits) - 1)
        width, wide = (left + 7) // 8, next(w for w in (1, 2, 4, 8) if int(counts[lo:hi].max()) < 1 << 8 * w)
        rest = (parts[0][lo:hi] & np.uint64((1 << left) - 1)).astype("<u8")
        out.append({"shard": int(shard[lo]), "slot_bits": slot_bits,
                    "used": np.bincount(slot.astype(np.int64), minlength=1 << slot_bits).astype("<u4").tobytes(),
                    "remainders": rest.view(np.uint8).reshape(-1, 8)[:, :width].tobytes(),
                    "others": b"".join(p[lo:hi].astype("<u8").tobytes() for p in parts[1:]),
                    "width": wide, "counts": counts[lo:hi].astype(f"<u{wide}").tobytes()})
    return out


def from_filter(row: dict, shard_bits: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The phrases and counts of a filter."""
    left = 64 - shard_bits - row["slot_bits"]
    counts = np.frombuffer(row["counts"], f"<u{row['width']}").astype(np.int64)
    rest = np.zeros((len(counts), 8), np.uint8)
    rest[:, :(left + 7) // 8] = np.frombuffer(row["remainders"], np.uint8).reshape(len(counts), -1)
    slot = np.repeat(np.arange(1 << row["slot_bits"], dtype=np.uint64), np.frombuffer(row["used"], "<u4"))
    high = (row["shard"] << row["slot_bits"]) if shard_bits else 0
    first = ((slot | np.uint64(high)) << np.uint64(left)) | rest.view("<u8")[:, 0]
    others = np.frombuffer(row["others"], "<u8").reshape(-1, len(counts)) if row["others"] else []
    return [first, *others], counts


def _phrases(texts: DataFrame, size: int, bits: int, least: int, shard_bits: int, likely: np.ndarray | None) -> DataFrame:
    """(ids, a, bit) of all phrases of ``size`` words that occur ``least`` times or more."""
    shared = texts.sparkSession.sparkContext.broadcast(likely)  # 2 ** TABLE_BITS bits at most

    def count(batches):
        held, waiting = [], 0

        def merged():
            return tally([np.concatenate(p) for p in zip(*(h[0] for h in held), strict=True)], np.concatenate([h[1] for h in held]))

        for b in batches:
            for i in range(b.num_rows):
                codes = np.frombuffer(b.column(0)[i].as_buffer(), np.uint32)
                if len(codes) < size:
                    continue
                whole = codes > 0
                table, k = shared.value, size
                if table is not None:  # a place begins a phrase if it and the next one begin shorter ones
                    shorter = np.lib.stride_tricks.sliding_window_view(codes, size - 1)
                    whole = np.all([whole[j:len(codes) - size + 2 + j] for j in range(size - 1)], axis=0)
                    at = np.flatnonzero(whole)
                    place = pack(shorter[at], bits)[0] >> np.uint64(64 - TABLE_BITS)
                    whole[at] = (table[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0
                    k = 2
                at = np.flatnonzero(np.all([whole[j:len(whole) - k + 1 + j] for j in range(k)], axis=0))
                if len(at):
                    held.append(tally(pack(np.lib.stride_tricks.sliding_window_view(codes, size)[at], bits)))
                    waiting += len(held[-1][1])
                if waiting > 2 * SHARD_PHRASES and len(held) > 1:
                    held, waiting = [merged()], 0
        if held:
            for row in to_filters(*merged(), shard_bits):
                yield pa.RecordBatch.from_pylist([row], pa.schema([(n, kinds[t]) for n, t in columns]))

    def merge(batches):
        shard, held, fresh = None, None, []

        def add():
            both = [*([held] if held else []), *fresh]
            return tally([np.concatenate(p) for p in zip(*(h[0] for h in both), strict=True)], np.concatenate([h[1] for h in both]))

        def frequent():
            parts, n = add()
            often = n >= least
            parts, n = [p[often] for p in parts], n[often]
            ids = unpack(parts, bits, size)
            place = (parts[0] >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
            return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(np.arange(len(n) + 1) * size, pa.int32()), pa.array(ids.ravel())),
                                               pa.array(n), pa.array(place)], ["ids", "a", "place"])

        for b in batches:
            for i in range(b.num_rows):  # filters are opened one by one
                row = {n: b.column(k)[i].as_py() for k, n in enumerate(b.schema.names)}
                if row["shard"] != shard and fresh:
                    yield frequent()
                    held, fresh = None, []
                shard = row["shard"]
                fresh.append(from_filter(row, shard_bits))
                if sum(len(f[1]) for f in fresh) > SHARD_PHRASES:
                    held, fresh = add(), [([p[:0] for p in fresh[0][0]], fresh[0][1][:0])]
        if fresh:
            yield frequent()

    columns = [("shard", "long"), ("slot_bits", "int"), ("used", "binary"), ("remainders", "binary"), ("others", "binary"), ("width", "int"), ("counts", "binary")]
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    return (texts.mapInArrow(count, ", ".join(f"{n} {t}" for n, t in columns)).repartition("shard").sortWithinPartitions("shard")
            .mapInArrow(merge, "ids array<long>, a long, place long"))


def _bit_table(phrases: DataFrame) -> np.ndarray:
    """Bits of the places that frequent phrases have."""
    bytes_ = (phrases.groupBy(F.shiftright("place", 6).cast("int").alias("at"))
              .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("place").bitwiseAND(F.lit(63)).cast("int"))).alias("bits"))).toArrow()
    table = np.zeros(1 << (TABLE_BITS - 6), "<i8")  # 16 MB, whatever the corpus
    table[bytes_.column("at").to_numpy()] = bytes_.column("bits").to_numpy()
    return table.view(np.uint8)


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = 5, least: int = 100,
                 covered: int = 100, top: int = 2000) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of each language.

    A phrase lies within a piece of text without ``.,;:!?`` or line breaks and is compared in
    lower case (A-Z). ``a`` counts its occurrences, at least ``least``; ``l`` and ``r`` those of
    the two parts of its weakest cut, ``n`` all words; ``score`` is ``1000 * a * n / (l * r)``,
    rounded down. Phrases inside a longer one that has ``covered`` percent of their occurrences are
    left out. Ties go to the more frequent phrase, then to the first in byte order. A null text is
    empty and a null language ``und``; repeated rows count again; no rows give no phrases.
    """
    rows = docs.select(F.coalesce(docs[lang_col].cast("string"), F.lit("und")).alias("lang"), docs[text_col].cast("string").alias("text"))
    blocks = land(_blocks(rows), "phrase-blocks")
    uses = blocks.select("block", "lang", F.posexplode(F.arrays_zip("words", "n")).alias("at", "use")).select(
        "block", "lang", (F.col("at") + 1).alias("at"), F.col("use.words").alias("word"), F.col("use.n").alias("n"))
    words = uses.groupBy("lang", "word").agg(F.sum("n").alias("a")).where(F.col("a") >= least)
    vocabulary = land(numbered(words, "lang", "word").withColumn("number", F.col("number") + 1), "phrase-words")
    sizes = blocks.groupBy("lang").agg(F.sum(F.aggregate("n", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    known, total = vocabulary.count(), blocks.agg(F.sum(F.length("codes"))).first()[0] or 0
    bits = max(1, int(known).bit_length())
    shard_bits = max(0, (total // 4 // SHARD_PHRASES).bit_length())
    texts = land(_renumbered(blocks, uses, vocabulary.select("lang", "word", "number"), known), "phrase-texts")

    counted, table = [], None
    for size in range(2, longest + 1):
        counted.append(land(_phrases(texts, size, bits, least, shard_bits, table), "phrases"))
        table = _bit_table(counted[-1])
        if not table.any():
            break
    phrases = counted[0].select("ids", "a")
    for more in counted[1:]:
        phrases = phrases.union(more.select("ids", "a"))

    every = phrases.union(vocabulary.select(F.array("number"), "a"))
    size = F.size("ids")
    cuts = phrases.select("ids", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "ids", "a", "k", F.slice("ids", F.lit(1), F.col("k")).alias("left"), F.slice("ids", F.col("k") + 1, size - F.col("k")).alias("right"))
    cuts = cuts.join(every.toDF("left", "l"), "left").join(every.toDF("right", "r"), "right")
    cuts = cuts.join(vocabulary.select(F.col("number").alias("first"), "lang"), F.element_at("ids", 1) == F.col("first")).join(sizes, "lang")
    whole = lambda c: F.col(c).cast("decimal(19,0)")
    cuts = cuts.withColumn("score", F.call_function("div", whole("a") * whole("n") * F.lit(1000).cast("decimal(4,0)"), whole("l") * whole("r")))
    weakest = F.min(F.struct("score", "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "ids", "a", "n").agg(weakest).select("lang", "ids", "a", "cut.l", "cut.r", "n", "cut.score")

    # a longer phrase occurs no more often than the ones inside it, so one word more is enough to look at
    inside = phrases.where(size > 2).select(F.explode(F.array(F.slice("ids", F.lit(1), size - 1), F.slice("ids", F.lit(2), size - 1))).alias("ids"), "a")
    inside = inside.groupBy("ids").agg(F.max("a").alias("longer"))
    kept = scored.join(inside, "ids", "left").where(F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a")))

    spelled = (kept.select("ids", F.posexplode("ids").alias("at", "number")).join(vocabulary.select("number", "word"), "number").groupBy("ids")
               .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ").alias("phrase")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return (kept.join(spelled, "ids").withColumn("rank", place).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The strongest collocations of every language among all documents."""
    return collocations(spark.read.parquet(f"{sf_dir}/documents.parquet"))
