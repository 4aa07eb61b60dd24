"""SentencePiece encoding and decoding over tables.

A text's words are looked up as a lattice: every substring of a word, up to the longest
piece, is joined to the table of pieces, and the hits of a word are its edges. One fold
over a word's edges then picks its pieces:

- for a unigram model, the path with the highest summed score (Viterbi);
- for a byte-pair model, edges are taken from the best score down, and one is merged when
  it spans exactly two of the pieces so far. That gives the model's own ids; its scores are
  merge ranks, and the path with the best sum of ranks is another one.

Characters without a piece become their UTF-8 bytes' pieces. Words repeat, so each different
word of the corpus is encoded once. Documents are put into blocks, and the ids of a block's
words are sent to it. Common words, which nearly every block would ask for, are encoded first
and sent to all tasks together. Texts are moved once, compressed, and read both for the words
in them and to put the ids together.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.common import id_and_text

SPACE = "▁"
#: Blocks of documents per shuffle partition. A task holds the words of one block.
BLOCKS = 1
#: Partitions of the lattice per shuffle partition: a word has many more edges than letters.
LATTICE = 4
#: Letters of the longest word that gets a lattice. The library needs less memory for longer ones.
LONG = 10_000
#: Most words whose ids every task holds. They save traffic only: ids are the same with any number.
COMMON = 1 << 17
#: Ids of a text that are decoded at a time.
DECODED = 1 << 20
#: Bytes of rows that are compressed together, over all blocks.
PACK = 8 << 20


@dataclass
class PieceModel:
    """Texts, scores and ids of a model's pieces; ``byte_ids`` holds the 256 byte pieces."""

    pieces: list[tuple[str, float, int]]
    byte_ids: list[int]
    unigram: bool
    unknown: int
    data: bytes = b""  # the model file

    @cached_property
    def parts(self) -> re.Pattern:
        """How to cut texts into parts that no piece spans: between letters and other
        characters too, or only at spaces and line breaks if pieces mix those. A letter-like
        character that a piece joins to others, as in "².", is one of the others."""
        letter = re.compile(r"[^\W\d_]").match
        mixed = {c for p, _, _ in self.pieces for pair in zip(p, p[1:], strict=False) if SPACE not in pair
                 for c in pair if letter(c) and not all(map(letter, pair))}
        own = re.escape("".join(sorted(mixed)))
        for body in (rf"[^\W\d_{own}]+|(?:[^\w{SPACE}\n]|[\d_{own}])+", f"[^{SPACE}\n]+"):
            way = re.compile(f"\n|{SPACE}*(?:{body})|{SPACE}+")
            if all(way.findall(p) == [p] for p, _, _ in self.pieces):
                return way
        raise ValueError("pieces that span words or lines are not supported")

    @classmethod
    def parse(cls, data: bytes) -> PieceModel:
        from sentencepiece import sentencepiece_model_pb2 as proto

        m = proto.ModelProto()
        m.ParseFromString(data)
        kind = proto.ModelProto.SentencePiece
        rows = [(p.piece, p.score, i) for i, p in enumerate(m.pieces) if p.type in (kind.NORMAL, kind.USER_DEFINED)]
        if m.normalizer_spec.name != "identity" or m.normalizer_spec.remove_extra_whitespaces or not m.normalizer_spec.add_dummy_prefix:
            raise ValueError("only models that keep texts as they are, after one space, are supported")
        return cls(rows, [i for i, p in enumerate(m.pieces) if p.type == kind.BYTE],
                   m.trainer_spec.model_type == proto.TrainerSpec.UNIGRAM, m.trainer_spec.unk_id, data)


def _pack(rank: Column, at: Column, size: Column, id_: Column) -> Column:
    """An edge as one number, which sorts by rank and then by position."""
    put = lambda c, bits: F.shiftleft(c.cast("long"), bits)
    return put(rank, 45) + put(at, 24) + put(size, 18) + id_


def _at(e: Column) -> Column:
    return F.shiftright(e, 24).bitwiseAND(F.lit((1 << 21) - 1)).cast("int")


def _size(e: Column) -> Column:
    return F.shiftright(e, 18).bitwiseAND(F.lit(63)).cast("int")


def _id(e: Column) -> Column:
    return e.bitwiseAND(F.lit((1 << 18) - 1)).cast("int")


def _merged(edges: Column, size: Column) -> Column:
    """Edges left after merging from the best score down. The state has a bit per position,
    1 where a piece begins or ends; words too long for that have a character per position."""

    def bits(e: Column) -> Column:
        left = lambda value: F.call_function("shiftleft", value, _at(e))
        end = F.call_function("shiftleft", F.lit(1).cast("long"), _size(e))
        return F.struct(left(end - 2).alias("inner"), left(end + 1).alias("ends"))

    def join(cuts: Column, e: Column) -> Column:
        within = cuts.bitwiseAND(e["inner"])
        two = (F.bit_count(within) == 1) & (cuts.bitwiseAND(e["ends"]) == e["ends"])
        return F.when(two, cuts.bitwiseXOR(within)).otherwise(cuts)

    def whole(cuts: Column, e: Column) -> Column:
        b = bits(e)
        return cuts.bitwiseAND(b["inner"] + b["ends"]) == b["ends"]

    def merge(cuts: Column, e: Column) -> Column:
        span = F.substring(cuts, _at(e) + 1, _size(e) + 1)
        two = (F.length(F.replace(span, F.lit("0"), F.lit(""))) == 3) & F.startswith(span, F.lit("1")) & F.endswith(span, F.lit("1"))
        return F.when(two, F.overlay(cuts, F.repeat(F.lit("0"), _size(e) - 1), _at(e) + 2)).otherwise(cuts)

    alive = lambda cuts, e: F.substring(cuts, _at(e) + 1, _size(e) + 1) == F.concat(F.lit("1"), F.repeat(F.lit("0"), _size(e) - 1), F.lit("1"))
    order = F.sort_array(F.filter(edges, lambda e: _size(e) > 1))
    long = F.aggregate(order, F.repeat(F.lit("1"), size + 1), merge, lambda cuts: F.filter(edges, lambda e: alive(cuts, e)))
    every = F.call_function("shiftleft", F.lit(2).cast("long"), size) - 1
    short = F.aggregate(F.transform(order, bits), every, join, lambda cuts: F.filter(edges, lambda e: whole(cuts, e)))
    return F.when(size <= 61, short).otherwise(long)


def _best_path(edges: Column, size: Column, scores: Column) -> Column:
    """Edges of the path with the highest summed score. The state holds, for every position
    so far, the best score there and the edge that led to it. ``edges`` are sorted by end."""
    start = F.struct(F.lit(0.0).alias("score"), F.lit(0).cast("long").alias("edge"))

    def extend(state: Column, e: Column) -> Column:
        end, best = _at(e) + _size(e), state["best"]
        new = F.struct((F.element_at(best, _at(e) + 1)["score"] + F.element_at(scores, F.shiftright(e, 45).cast("int") + 1)).alias("score"), e.alias("edge"))
        last = F.size(best) - 1
        return F.struct(F.when(end > last, F.concat(best, F.array(new)))
                        .when(new["score"] > F.element_at(best, -1)["score"], F.concat(F.slice(best, F.lit(1), last), F.array(new)))
                        .otherwise(best).alias("best"))

    by_end = F.array_sort(edges, lambda a, b: (_at(a) + _size(a)) - (_at(b) + _size(b)))
    best = F.aggregate(by_end, F.struct(F.array(start).alias("best")), extend, lambda s: s["best"])

    def back(state: Column, _: Column) -> Column:
        edge = F.element_at(state["best"], state["end"] + 1)["edge"]
        return F.when(state["end"] == 0, state).otherwise(F.struct(
            _at(edge).alias("end"), F.concat(state["taken"], F.array(edge)).alias("taken"), state["best"].alias("best")))

    first = F.struct(size.alias("end"), F.array().cast("array<long>").alias("taken"), best.alias("best"))
    return F.aggregate(F.sequence(F.lit(1), size), first, back, lambda state: state["taken"])


_RUNS = re.compile(" *[^ ]+| +")


def _units(text: str) -> list[str]:
    """Texts cut before every run of spaces, where no piece goes on, each without its first space."""
    text = text.replace(SPACE, " ")  # the model takes them for the same
    if "  " in text or text.startswith(" "):
        return [u[1:] for u in _RUNS.findall(" " + text)]
    return text.split(" ")


def _word_ids(encoded: pa.Table) -> Iterator[tuple[str, bytes]]:
    """Words of ``encoded`` with their ids as 32-bit integers."""
    for part in encoded.to_batches():
        ids = part.column("ids")
        cuts, flat = (4 * ids.offsets.to_numpy()).tolist(), ids.values.to_numpy().astype("<i4").tobytes()
        yield from ((w, flat[a:b]) for w, a, b in zip(part.column("word").to_pylist(), cuts, cuts[1:], strict=False))


class _Ids(dict):
    """Units with their ids as 32-bit integers, put together from words when first asked for.

    A word after one space is kept as the unit it makes, others under names that no unit has.
    ``common`` has the ids of words that were not sent. Words too long for a lattice are encoded
    here, by the library.
    """

    def __init__(self, model: bytes, split, common: dict[str, bytes]):
        self.model, self.split, self.common, self.library = model, split, common, None

    @staticmethod
    def _name(word: str) -> str:
        return word[1:] if word[0] == SPACE else f"{SPACE}\n{word}"

    def __missing__(self, unit: str) -> bytes:
        ids = b"".join(map(self._of_word, self.split(SPACE + unit.replace(" ", SPACE))))
        if len(unit) <= LONG:
            self[unit] = ids
        return ids

    def _of_word(self, word: str) -> bytes:
        ids = self.common.get(word)
        if ids is None:
            ids = self.get(self._name(word))
        return self._of_long(word) if ids is None else ids

    def _of_long(self, word: str) -> bytes:
        if len(word) <= LONG:
            raise KeyError(word)
        if self.library is None:
            from sentencepiece import SentencePieceProcessor
            from sentencepiece import sentencepiece_model_pb2 as proto

            m = proto.ModelProto()
            m.ParseFromString(self.model)
            m.normalizer_spec.add_dummy_prefix = False  # a word brings its own space
            self.library = SentencePieceProcessor(model_proto=m.SerializeToString())
        return np.array(self.library.encode(word.replace(SPACE, " ")), "<i4").tobytes()

    def add(self, found: pa.Table) -> None:
        self.update((self._name(word), ids) for word, ids in _word_ids(found))


def _packed(rows: DataFrame) -> DataFrame:
    """``rows`` as (block, packed): many rows for a block in one compressed Arrow stream, so that
    they take less room on the way to it. A row goes to each of its ``blocks``."""
    columns = [c for c in rows.columns if c != "blocks"]

    def pack(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        lists = table.column("blocks").combine_chunks()
        block, row = lists.flatten().to_numpy(), np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
        order = np.argsort(block, kind="stable")
        numbers, starts = np.unique(block[order], return_index=True)
        table, streams = table.select(columns).take(row[order]), []
        for a, b in zip(starts, [*starts[1:], len(block)], strict=True):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3))) as out:
                out.write_table(table.slice(a, b - a))
            streams.append(sink.getvalue().to_pybytes())
        return pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), pa.array(streams, pa.binary())], ["block", "packed"])

    def run(batches):
        held, size = [], 0
        for b in batches:
            step = max(1, b.num_rows * PACK // max(b.nbytes, 1))
            for part in (b.slice(at, step) for at in range(0, b.num_rows, step)):
                if held and size + part.nbytes > PACK:
                    yield pack(held)
                    held, size = [], 0
                held.append(part)
                size += part.nbytes
        if held:
            yield pack(held)

    return rows.mapInArrow(run, "block int, packed binary")


def _unpacked(rows: pa.Table) -> Iterator[pa.Table]:
    for stream in rows.column("packed"):
        yield pa.ipc.open_stream(stream.as_buffer()).read_all()


def encode_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """``words`` (word, blocks), each word once -> (word, blocks, ids)."""
    spark = words.sparkSession
    longest = max((len(p[0]) for p in model.pieces), default=1)
    scores = sorted({s for _, s, _ in model.pieces}, reverse=True)
    rank = {s: r for r, s in enumerate(scores)}
    if longest > 63 or len(scores) >= 1 << 18 or any(i >= 1 << 18 for _, _, i in model.pieces):
        raise ValueError("too large a model for packed edges")
    table = spark.createDataFrame([(p, rank[s], i) for p, s, i in model.pieces], "piece string, rank int, id int")
    spots = (words.select("word", "blocks", F.explode(F.sequence(F.lit(0), F.length("word") - 1)).alias("at"))
             .select("word", "blocks", "at", F.explode(F.sequence(F.lit(1), F.least(F.lit(longest), F.length("word") - F.col("at")))).alias("size"))
             .select("word", "at", "size", F.substring("word", F.col("at") + 1, F.col("size")).alias("piece"),
                     F.when((F.col("at") == 0) & (F.col("size") == 1), F.col("blocks")).alias("blocks")))  # with one edge only
    none = (1 << 18) - 1  # the id of a character without a piece
    edges = (spots.join(F.broadcast(table), "piece", "left").where("id IS NOT NULL OR size = 1")  # one model's pieces
             .select("word", "blocks", _pack(F.coalesce("rank", F.lit(len(scores))), F.col("at"), F.col("size"), F.coalesce("id", F.lit(none))).alias("edge"))
             .groupBy("word").agg(F.collect_list("edge").alias("edges"), F.first("blocks", ignorenulls=True).alias("blocks")))
    if model.unigram:  # a character without a piece scores ten less than the worst piece
        listed = F.split(F.lit(",".join(map(repr, [*scores, min(scores, default=0.0) - 10]))), ",").cast("array<double>")
        taken = _best_path(F.col("edges"), F.length("word"), listed)
    else:
        taken = _merged(F.col("edges"), F.length("word"))
    in_order = F.sort_array(F.transform(taken, lambda e: e.bitwiseAND(F.lit((1 << 45) - 1))))
    if model.byte_ids:
        ids = F.array(*[F.lit(i) for i in model.byte_ids])
        raw = lambda at: F.hex(F.substring("word", at + 1, F.lit(1)).cast("binary"))
        spelled = lambda at: F.transform(F.sequence(F.lit(1), F.length(raw(at)), F.lit(2)), lambda k: F.element_at(
            ids, F.conv(F.substring(raw(at), k, F.lit(2)), 16, 10).cast("int") + 1))
    else:
        spelled = lambda at: F.array(F.lit(model.unknown))
    taken = edges.select("word", "blocks", in_order.alias("taken"))
    unknown = F.flatten(F.transform("taken", lambda e: F.when(_id(e) == none, spelled(_at(e))).otherwise(F.array(_id(e)))))
    return taken.select("word", "blocks", F.when(F.exists("taken", lambda e: _id(e) == none), unknown)
                        .otherwise(F.transform("taken", _id)).alias("ids"))


def common_words(rows: DataFrame, model: PieceModel, most: int) -> dict[str, bytes]:
    """Up to ``most`` words with their ids: the commonest ones of the first documents, so that few
    files are read for them."""
    spark, split = rows.sparkSession, model.parts.findall

    def count(batches):
        for b in batches:
            units, words = Counter(), Counter()
            for t in b.column(0):
                units.update(_units(t.as_py() or ""))
            for u, n in units.items():
                for w in split(SPACE + u.replace(" ", SPACE)):
                    words[w] += n
            yield pa.RecordBatch.from_pydict({"word": pa.array([w for w, _ in words.most_common(most) if len(w) <= LONG], pa.string())})

    first = sorted({r.word for r in rows.select("text").mapInArrow(count, "word string").limit(most).collect()})
    if not first:
        return {}
    words = spark.createDataFrame(pa.table({"word": first})).repartition("word").withColumn("blocks", F.array().cast("array<int>"))
    return dict(_word_ids(encode_words(words, model).select("word", "ids").toArrow()))


def encode(docs: DataFrame, model: PieceModel, id_col: str = "doc_id", text_col: str = "text", common: int = COMMON) -> DataFrame:
    """(id, piece_ids) for every row of ``docs``; null and empty texts have no piece. Rows that
    repeat an id or a text stay separate rows; an empty table gives an empty result. Every task
    holds the ids of up to ``common`` words."""
    spark = docs.sparkSession
    rows = id_and_text(docs, id_col, text_col)
    kind = rows.schema["id"].dataType.simpleString()
    blocks = BLOCKS * int(spark.conf.get("spark.sql.shuffle.partitions"))
    split = model.parts.findall
    shared = spark.sparkContext.broadcast(common_words(rows, model, common) if common else {})

    # a number, not a plan's choice: both sides of the cogroup below are dealt alike
    rows = _packed(rows.withColumn("blocks", F.array(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)).cast("int")))).repartition(blocks, "block")
    data, longest = model.data, LONG if model.data else float("inf")

    def vocabulary(texts: pa.Table) -> pa.Table:
        """The different words of a block."""
        units: set[str] = set()
        for part in _unpacked(texts):
            for t in part.column("text"):  # one at a time, to save memory
                units.update(_units(t.as_py() or ""))
        found = sorted({w for u in units for w in split(SPACE + u.replace(" ", SPACE)) if len(w) <= longest and w not in shared.value})
        return pa.table({"block": pa.array(texts.column("block").to_pylist()[:1] * len(found), pa.int32()), "word": pa.array(found, pa.string())})

    def assemble(texts: pa.Table, found: pa.Table) -> pa.Table:
        """Put the ids of a block's words together again, text by text."""
        known, done = _Ids(data, split, shared.value), []
        for part in _unpacked(found):
            known.add(part)
        for part in _unpacked(texts):
            texts_here = (t.as_py() for t in part.column("text"))
            out = [b"".join(map(known.__getitem__, _units(t))) if t else b"" for t in texts_here]
            offsets = np.append(0, np.cumsum([len(o) // 4 for o in out]))
            done.append(pa.table({"id": part.column("id"), "piece_ids": pa.ListArray.from_arrays(
                pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(out), "<i4")))}))
        return pa.concat_tables(done)

    # each word once, with the blocks that want it, and dealt so that its edges are grouped where they are made
    words = (rows.groupBy("block").applyInArrow(vocabulary, "block int, word string")
             .repartition(LATTICE * int(spark.conf.get("spark.sql.shuffle.partitions")), "word")
             .groupBy("word").agg(F.collect_list("block").alias("blocks")))
    encoded = _packed(encode_words(words, model))
    both = rows.groupBy("block").cogroup(encoded.groupBy("block"))
    return both.applyInArrow(assemble, f"id {kind}, piece_ids array<int>").withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, model: PieceModel, ids_col: str = "piece_ids", text_col: str = "text") -> DataFrame:
    """``encoded`` with ``text_col`` set to the text that the ids stand for; null for null."""
    spelled = {i: p.replace(SPACE, " ").encode() for p, _, i in model.pieces}
    spelled |= {i: bytes([b]) for b, i in enumerate(model.byte_ids)}
    unknown = " \u2047 ".encode()  # what the unknown piece is shown as
    # a piece can be part of a character, so pieces are joined as bytes, each written as the Latin-1 letter of its number
    latin = [spelled.get(i, unknown).decode("latin-1") for i in range(max(spelled, default=-1) + 1)]
    table = F.split(F.lit("\u0100".join(latin)), "\u0100")
    ids, most = F.col(ids_col), F.lit(DECODED)
    spell = lambda part: F.array_join(F.transform(part, lambda i: F.get(table, i)), "", unknown.decode("latin-1"))
    parts = F.transform(F.sequence(F.lit(1), F.size(ids), most), lambda start: spell(F.slice(ids, start, most)))
    joined = F.encode(F.when(F.size(ids) <= most, spell(ids)).otherwise(F.array_join(parts, "")), "ISO-8859-1")
    text = F.substring(joined, 2, (1 << 31) - 1).cast("string")  # without the space put before every text
    return encoded.withColumn(text_col, F.make_valid_utf8(text))


def document_pieces(spark: SparkSession, sf_dir: str, model: str | None = None) -> DataFrame:
    """Piece ids of every document, and the checksum of the text decoded from them.

    ``model`` is a SentencePiece model file, by default the one in the folder named by
    TOKENIZER_DIR.
    """
    pieces = PieceModel.parse(Path(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).read_bytes())
    encoded = encode(spark.read.parquet(f"{sf_dir}/documents.parquet"), pieces)
    return decode(encoded, pieces).select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids",
                                          F.crc32(F.col("text").cast("binary")).alias("text_crc32"))
