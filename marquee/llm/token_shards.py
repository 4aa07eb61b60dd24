"""Token ids in compact shards with random access.

Documents are tokenized in ascending id order and packed into shards. Each shard is
compressed on its own with Re-Pair: frequent pairs of neighbouring ids are replaced by
new symbols, again and again, and the shard stores the pairs (its grammar), how many ids
each symbol expands to, and the remaining symbols. Pairs never span two documents, so one
document, or a part of it, is decoded without its neighbours.

On disk a shard is a row of a Parquet table, its arrays little-endian binary columns. A
second small table, the index, holds the number of ids before each shard.
"""

from __future__ import annotations

import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.common import as_bytes, id_and_text, slices
from marquee.session import scratch_path

#: Ids per shard (a longer document makes a longer shard), rounds of replacement, least
#: number of uses of a new symbol.
SHARD_IDS = 1 << 20
ROUNDS = 5
LEAST_USES = 24
#: Words whose ids a task remembers.
REMEMBERED = 1_500_000
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Stands for the end of a text; no byte of any UTF-8 text.
END = b"\xff"


def stops_apart(text: bytes) -> bytes:
    """``text`` with a space before every full stop or comma between an ASCII letter and a space:
    it is a token of its own there."""
    data = np.frombuffer(text, np.uint8)
    at = np.flatnonzero((data[1:-1] == ord(".")) | (data[1:-1] == ord(","))) + 1
    at = at[(data[at + 1] == ord(" ")) & ((data[at - 1] | 32) - ord("a") < 26)]  # unsigned, so what is below a letter wraps
    return np.insert(data, at, ord(" ")).tobytes()


class Encoder:
    """Ids of whole texts, an end id after each.

    Where the tokenizer drops white space, words are independent of each other: a batch of texts
    is cut into words, each different word is tokenized once, and its ids are remembered.
    """

    def __init__(self, definition: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        from tokenizers import Tokenizer

        self.tokenizer, self.end_id = Tokenizer.from_str(definition), end_id
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        same = lambda text, parts: self._ids([text])[0] == sum(self._ids(parts), [])
        self.by_word = same("a b. c, d", ["a", "b", ".", "c", ",", "d"]) and not any(b" " in t for t in self.special)
        self.lowers = same(LETTERS, [LETTERS.lower()])
        self.vocabulary = self.tokenizer.get_vocab_size()
        self.ends = np.zeros(self.vocabulary, bool)
        for token, i in self.tokenizer.get_vocab().items():
            self.ends[i] = token.endswith("</w>")
        self._forget()

    def _forget(self) -> None:
        """Word -> its place; the ids of all words in a row, and where those of each place begin."""
        self.known, self.ids, self.starts = {b"": 0, END: 1}, np.array([self.end_id], np.uint32), np.array([0, 0, 1])

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        if not self.by_word:
            found = [np.array([*ids, self.end_id], np.uint32) for ids in self._ids([t.decode() for t in texts])]
            return np.concatenate(found), np.array([len(f) for f in found])
        data = (b" " + END + b" ").join([*texts, b""]).replace(b"\n", b" ")
        lower = data.lower() if self.lowers else data  # of bytes: A-Z only
        if all(lower.count(t) == data.count(t) for t in self.special):
            data = lower
        words = pc.split_pattern(pa.array([stops_apart(data)], pa.large_binary()), b" ").values.dictionary_encode()
        different, codes = words.dictionary.to_pylist(), words.indices.to_numpy()
        if len(self.known) > REMEMBERED:
            self._forget()
        new = [w for w in different if w not in self.known]
        if new:
            self._learn(new)
        place = np.fromiter(map(self.known.__getitem__, different), np.int64, len(different))
        first, size = self.starts[place], np.diff(self.starts)[place][codes]
        after = np.cumsum(size)
        ids = self.ids[np.repeat(first[codes] - after + size, size) + np.arange(after[-1])]
        return ids, np.diff(after[place[codes] == 1], prepend=0)

    def _learn(self, words: list[bytes]) -> None:
        """Tokenize new words, plain ones together: each of them ends with one mark."""
        texts = [w.decode() for w in words]
        plain = [k for k, t in enumerate(texts) if t.isalpha()]
        found: list[np.ndarray | None] = [None] * len(words)
        parts = [plain[at:at + 256] for at in range(0, len(plain), 256)]
        for some, ids in zip(parts, self._ids([" ".join([texts[k] for k in part]) for part in parts]), strict=True):
            ids = np.array(ids, np.uint32)
            cuts = np.flatnonzero(self.ends[ids]) + 1
            if len(cuts) == len(some):
                for k, i, j in zip(some, [0, *cuts.tolist()], cuts.tolist(), strict=False):
                    found[k] = ids[i:j]
        rest = [k for k, f in enumerate(found) if f is None]
        for k, ids in zip(rest, self._ids([texts[k] for k in rest]), strict=True):
            found[k] = np.array(ids, np.uint32)
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words)), strict=True))
        self.starts = np.append(self.starts, self.starts[-1] + np.cumsum([len(f) for f in found]))
        self.ids = np.concatenate([self.ids, *found])


def compress(ids: np.ndarray, vocabulary: int, end: int) -> tuple[np.ndarray, np.ndarray]:
    """(pairs, symbols): symbol ``vocabulary + k`` stands for the two symbols ``pairs[k]``."""
    room = 65536 - vocabulary
    small = room >= 1024  # 16-bit symbols and 32-bit pairs while the vocabulary leaves room
    symbol, code, shift = (np.uint16, np.uint32, 16) if small else (np.uint32, np.uint64, 32)
    seq, rules = ids.astype(symbol), []
    per_round = (room if small else 1 << 16) // ROUNDS
    for _ in range(ROUNDS):
        left, right = seq[:-1], seq[1:]
        pair = (left.astype(code) << code(shift)) | right
        ordered = np.sort(pair)
        starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(ordered) else np.zeros(0, np.int64)
        uses = np.diff(np.append(starts, len(ordered)))
        often = uses >= LEAST_USES
        pairs, uses = ordered[starts[often]], uses[often]
        free = ((pairs >> code(shift)) != end) & ((pairs & code((1 << shift) - 1)) != end)
        pairs, uses = pairs[free], uses[free]
        if len(pairs) > per_round:
            pairs = np.sort(pairs[np.argsort(-uses, kind="stable")[:per_round]])
        if not len(pairs):
            break
        first = vocabulary + sum(map(len, rules))
        rules.append(np.stack([pairs >> code(shift), pairs & code((1 << shift) - 1)], 1).astype("<u4"))
        # a hash table of the pairs; of two in one slot, the other waits for the next round
        slot = lambda p: (p * code(0x9E3779B1 if small else 0x9E3779B97F4A7C15)) >> code((32 if small else 64) - 20)
        table = np.zeros(1 << 20, np.uint32)
        table[slot(pairs)] = np.arange(len(pairs))
        found = table[slot(pair)]
        at = np.flatnonzero(pairs[found] == pair)
        found = found[at]
        # of overlapping pairs take every other one, from the left
        run = np.flatnonzero(np.concatenate([[True], np.diff(at) != 1]))
        offset = np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))
        at, found = at[offset % 2 == 0], found[offset % 2 == 0]
        seq[at] = (first + found).astype(symbol)
        keep = np.ones(len(seq), bool)
        keep[at + 1] = False
        seq = seq[keep]
    return (np.concatenate(rules) if rules else np.zeros((0, 2), "<u4")), seq


def expansion_lengths(pairs: np.ndarray, vocabulary: int) -> np.ndarray:
    """How many ids each new symbol stands for."""
    lengths = np.ones(vocabulary + len(pairs), np.int64)
    for k, (a, b) in enumerate(pairs.tolist()):
        lengths[vocabulary + k] = lengths[a] + lengths[b]
    return lengths[vocabulary:].astype("<u4")


def document_cuts(symbols: np.ndarray, lengths: np.ndarray, vocabulary: int, sizes: np.ndarray) -> np.ndarray:
    """Where each document begins among the symbols, and where the last ends. The end id may also
    occur within a text, so cuts follow from how many ids a document has."""
    full = np.concatenate([np.ones(vocabulary, np.int64), lengths])
    return np.append(0, np.searchsorted(np.cumsum(full[symbols]), np.cumsum(sizes)) + 1)


def expand(symbols: np.ndarray, pairs: np.ndarray, lengths: np.ndarray, vocabulary: int) -> np.ndarray:
    """The ids that ``symbols`` stand for."""
    full = np.concatenate([np.ones(vocabulary, np.int64), lengths])
    starts = np.concatenate([np.arange(vocabulary), vocabulary + np.cumsum(lengths.astype(np.int64)) - lengths])
    flat = np.empty(vocabulary + int(lengths.sum()), "<u4")
    flat[:vocabulary] = np.arange(vocabulary)
    for k, (a, b) in enumerate(pairs.tolist()):
        at, half = starts[vocabulary + k], full[a]
        flat[at:at + half] = flat[starts[a]:starts[a] + half]
        flat[at + half:at + half + full[b]] = flat[starts[b]:starts[b] + full[b]]
    size = full[symbols]
    before = np.cumsum(size) - size
    return flat[np.repeat(starts[symbols] - before, size) + np.arange(size.sum())]


def write_shards(docs: DataFrame, path: str, definition: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Tokenize every whole text, append ``end_id``, and write shards in ascending id order.

    A null text is an empty one, so it is only the end id. Rows with a null id come first,
    rows that repeat an id follow each other. An empty table writes no shard.
    """
    rows = id_and_text(docs, id_col, text_col)
    shared = docs.sparkSession.sparkContext.broadcast(definition)  # one tokenizer file
    kind = rows.schema["id"].dataType.simpleString()

    def run(batches):
        encoder, part, number = _encoder(shared.value, end_id), TaskContext.get().partitionId(), 0
        ids, sizes, tokens = [], np.zeros(0, np.int64), np.zeros(0, np.uint32)

        def shard(n: int):
            """The first ``n`` documents held."""
            total = int(sizes[:n].sum())
            pairs, symbols = compress(tokens[:total], encoder.vocabulary, end_id)
            lengths = expansion_lengths(pairs, encoder.vocabulary)
            row = [part, number, encoder.vocabulary, ids[:n], pairs.tobytes(), lengths.tobytes(), symbols.dtype.itemsize, symbols.tobytes(),
                   document_cuts(symbols, lengths, encoder.vocabulary, sizes[:n]), sizes[:n], total]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types, strict=True)], names), total

        for b in batches:
            if not b.num_rows:
                continue
            types = [pa.int32(), pa.int32(), pa.int32(), pa.list_(b.column(0).type), pa.binary(), pa.binary(), pa.int32(), pa.binary(),
                     pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64()]
            texts, own = as_bytes(b.column(1)), b.column(0).to_pylist()
            for lo, hi in slices(texts, 1 << 23):
                found, n = encoder.encode([t or b"" for t in texts[lo:hi]])
                ids, sizes, tokens = ids + own[lo:hi], np.append(sizes, n), np.append(tokens, found)
                while len(tokens) >= SHARD_IDS:
                    n = int(np.searchsorted(np.cumsum(sizes), SHARD_IDS)) + 1
                    out, total = shard(n)
                    yield out
                    ids, sizes, tokens, number = ids[n:], sizes[n:], tokens[total:], number + 1
        if ids:
            yield shard(len(ids))[0]

    names = ["part", "number", "vocabulary", "ids", "pairs", "lengths", "width", "symbols", "cuts", "n_ids", "total"]
    (rows.repartitionByRange("id").sortWithinPartitions("id")
     .mapInArrow(run, f"part int, number int, vocabulary int, ids array<{kind}>, pairs binary, lengths binary, width int, "
                      "symbols binary, cuts array<long>, n_ids array<long>, total long")
     .write.option("compression", "zstd").parquet(f"{path}/shards"))
    spark = docs.sparkSession
    sizes = spark.read.parquet(f"{path}/shards").select("part", "number", "total")
    parts = sizes.groupBy("part").agg(F.sum("total").alias("in_part"))
    before = lambda w, c: F.coalesce(F.sum(c).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("part", before(Window.orderBy("part"), "in_part").alias("earlier"))  # a row per partition
    (sizes.join(parts, "part").select("part", "number", (F.col("earlier") + before(
        Window.partitionBy("part").orderBy("number"), "total")).alias("base")).write.parquet(f"{path}/index"))


_ENCODERS: dict[tuple[int, int], Encoder] = {}


def _encoder(definition: str, end_id: int) -> Encoder:
    """One encoder per worker process, so that later tasks find known words."""
    key = zlib.crc32(definition.encode()), end_id
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = Encoder(definition, end_id)
    return _ENCODERS[key]


def decode_document(row: dict, k: int) -> np.ndarray:
    """Ids of document number ``k`` of a shard row, its end id included."""
    symbols = np.frombuffer(row["symbols"], f"<u{row['width']}")[row["cuts"][k]:row["cuts"][k + 1]]
    return expand(symbols, np.frombuffer(row["pairs"], "<u4").reshape(-1, 2), np.frombuffer(row["lengths"], "<u4"), row["vocabulary"])


def read_shards(spark: SparkSession, path: str, id_col: str = "doc_id", with_ids: bool = True) -> DataFrame:
    """One row per document: id, start (ids of all documents before it), n_tokens,
    ids_crc32 (of the ids as little-endian 32-bit integers) and, if asked for, the ids."""
    shards = spark.read.parquet(f"{path}/shards").drop("total")
    kind = shards.schema["ids"].dataType.elementType.simpleString()
    names = ["part", "number", "id", "offset", "n_tokens", "ids_crc32", *["token_ids"] * with_ids]

    def run(batches):
        for b in batches:
            for k in range(b.num_rows):
                row = {n: b.column(i)[k].as_py() for i, n in enumerate(b.schema.names)}
                ids = expand(np.frombuffer(row["symbols"], f"<u{row['width']}"), np.frombuffer(row["pairs"], "<u4").reshape(-1, 2),
                             np.frombuffer(row["lengths"], "<u4"), row["vocabulary"])
                sizes = np.array(row["n_ids"], np.int64)
                starts, raw = np.cumsum(sizes) - sizes, memoryview(ids.tobytes())
                sums = [zlib.crc32(raw[4 * s:4 * (s + n)]) for s, n in zip(starts.tolist(), sizes.tolist(), strict=True)]
                columns = [pa.array([row["part"]] * len(sizes), pa.int32()), pa.array([row["number"]] * len(sizes), pa.int32()),
                           pa.array(row["ids"], b.schema.field("ids").type.value_type), pa.array(starts), pa.array(sizes), pa.array(sums, pa.int64())]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(np.append(starts, len(ids)), pa.int32()), pa.array(ids.astype(np.int32))))
                yield pa.RecordBatch.from_arrays(columns, names)

    rows = shards.mapInArrow(run, f"part int, number int, id {kind}, offset long, n_tokens long, ids_crc32 long"
                             + ", token_ids array<int>" * with_ids)
    return (rows.join(spark.read.parquet(f"{path}/index"), ["part", "number"])
            .select(F.col("id").alias(id_col), (F.col("base") + F.col("offset")).alias("start"), *names[4:]))


def document_token_shards(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write every document's ids as shards, read them back, and list position and checksum.

    ``tokenizer`` is a tokenizer file, by default the lower-case word tokenizer in the
    folder named by TOKENIZER_DIR.
    """
    file = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = scratch_path(spark, "token-shards")
    write_shards(spark.read.parquet(f"{sf_dir}/documents.parquet"), path, Path(file).read_text(encoding="utf-8"), end_id=1)
    return read_shards(spark, path, with_ids=False)
