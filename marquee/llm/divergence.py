"""Quality rules by divergence from how a language is usually written.

Each language has two reference histograms, counted over all documents in it: kinds of
characters, and its most common words. A document's own histograms are compared
with every language's by Jensen-Shannon distance (0 for equal, 1 for disjoint); its
divergence is that to the nearest language. A histogram of too few characters or words
says nothing and is not compared.

Base counts of words, symbols, repeated lines and repeated three-word windows are
returned too, and two plain rules on them come before the comparison.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.common import as_bytes

RULE_SYMBOLS = b"#*$%&|<>"
KINDS = {
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "space": b" \t\n\r\x0b\x0c",
    "stop": b".,;:'\"-()",
    "mark": b"!?",
}
#: Byte -> kind of character; further bytes of a multi-byte character count for nothing.
KIND_OF = np.zeros((256, len(KINDS) + 2))
KIND_OF[:0x80, -1] = 1
KIND_OF[0xC0:, -2] = 1
for _k, _bytes in enumerate(KINDS.values()):
    KIND_OF[list(_bytes)] = np.eye(len(KINDS) + 2)[_k]

TOP_WORDS = 40
MIN_CHARS, MIN_WORDS = 200, 50
MAX_KIND_DISTANCE, MAX_WORD_DISTANCE = 0.3, 0.45


def kind_histogram(text: bytes) -> np.ndarray:
    total = np.zeros(256)
    for at in range(0, len(text), 1 << 22):
        total += np.bincount(np.frombuffer(text[at:at + (1 << 22)], np.uint8), minlength=256)
    return total @ KIND_OF


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found at least twice in the text."""
    if len(words) < 4:
        return 0
    number = {w: i for i, w in enumerate(dict.fromkeys(words))}
    code = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    if len(number) < 1 << 20:
        window = (code[:-2] * len(number) + code[1:-1]) * len(number) + code[2:]
    else:  # number the pairs first, so that the codes fit
        pair = np.unique(code[:-1] * len(number) + code[1:], return_inverse=True)[1]
        window = pair[:-1] * len(number) + code[2:]
    order = np.argsort(window)
    same = np.diff(window[order]) == 0
    often = np.zeros(len(window), bool)
    often[order[:-1][same]] = True
    often[order[1:][same]] = True
    inside = np.zeros(len(words), bool)
    for shift in range(3):
        inside[shift:shift + len(window)] |= often
    return int(inside.sum())


def base_counts(text: bytes, words: list[bytes]) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words of one text."""
    joined = b"".join(words)
    chars = len(joined) - len(joined.translate(None, CONTINUATION)) if not joined.isascii() else 0
    seen: set[bytes] = set()
    again = 0
    for line in text.split(b"\n"):
        if line in seen:
            again += 1
        elif line and not line.isspace():
            seen.add(line)
    return len(words), len(joined) - chars, len(text) - len(text.translate(None, RULE_SYMBOLS)), again, repeated_words(words)


CONTINUATION = bytes(range(0x80, 0xC0))


def distances(histogram: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance of one histogram to each row of ``references``."""
    p = histogram / max(histogram.sum(), 1e-12)
    q = references / np.maximum(references.sum(1, keepdims=True), 1e-12)
    m = (p + q) / 2
    part = lambda a: np.where(a > 0, a * np.log2(np.maximum(a, 1e-300) / np.maximum(m, 1e-300)), 0).sum(1)
    return np.sqrt(np.clip((part(np.broadcast_to(p, q.shape)) + part(q)) / 2, 0, 1))


@dataclass
class References:
    languages: list[str]
    kinds: np.ndarray  # (language, kind of character)
    words: list[bytes]
    word_counts: np.ndarray  # (language, word), the last column for all other words

    def divergence(self, text: bytes, words: list[bytes]) -> tuple[float | None, float | None]:
        """Distances of characters and of words to the language nearest in both together."""
        if not self.languages:
            return None, None
        kinds = distances(kind_histogram(text), self.kinds) if len(text) >= MIN_CHARS else None
        common = None
        if len(words) >= MIN_WORDS:
            counts = Counter(words)
            found = np.array([counts.get(w, 0) for w in self.words], float)
            common = distances(np.append(found, len(words) - found.sum()), self.word_counts)
        best = int(np.argmin((0 if kinds is None else kinds) + (0 if common is None else common) + np.zeros(len(self.languages))))
        return tuple(None if d is None else float(d[best]) for d in (kinds, common))


def references(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> References:
    """Count both histograms of each language over all documents with a language.

    Tasks count before anything is shuffled, and the driver gets ``TOP_WORDS`` words and a
    few kinds of characters per language.
    """
    rows = docs.select(docs[lang_col].cast("string").alias("lang"), docs[text_col].cast("string").alias("text")).where("lang IS NOT NULL")

    def run(batches):
        for b in batches:
            kinds, words = {}, {}
            for lang, text in zip(b.column(0).to_pylist(), as_bytes(b.column(1)), strict=True):
                kinds[lang] = kinds.get(lang, 0) + kind_histogram(text or b"")
                words.setdefault(lang, Counter()).update((text or b"").split())
            out = [(lang, None, k, int(n)) for lang, h in kinds.items() for k, n in enumerate(h)]
            for lang, c in words.items():
                out.append((lang, None, -1, sum(c.values())))
                out += [(lang, w, 0, n) for w, n in c.items()]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(
                    zip(*out, strict=True), (pa.string(), pa.binary(), pa.int32(), pa.int64()), strict=True)], ["lang", "word", "kind", "n"])

    counts = rows.mapInArrow(run, "lang string, word binary, kind int, n long").groupBy("lang", "word", "kind").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang", F.col("word").isNull()).orderBy(F.desc("n"), "word", "kind"))
    top = [r for r in counts.withColumn("rank", rank).where(F.col("rank") <= TOP_WORDS).collect()]
    languages = sorted({r.lang for r in top})
    words = sorted({bytes(r.word) for r in top if r.word is not None})
    kinds, common = np.zeros((len(languages), KIND_OF.shape[1])), np.zeros((len(languages), len(words) + 1))
    for r in top:
        at = languages.index(r.lang)
        if r.word is not None:
            common[at, words.index(bytes(r.word))] = r.n
        elif r.kind >= 0:
            kinds[at, r.kind] = r.n
        else:
            common[at, -1] += r.n
    common[:, -1] -= common[:, :-1].sum(1)
    return References(languages, kinds, words, common)


def apply_rules(docs: DataFrame, refs: References, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Base counts, both distances and the verdict for every row of ``docs``.

    ``base_failed``: under 50 words, or over half of them in repeated windows. ``kept``: not
    base_failed, and neither distance above its limit. A distance is null when the text is
    too short for it or no language is known, and then rejects nothing. Null texts have no word.
    """
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(refs)  # a few hundred numbers per language
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "kind_distance", "word_distance"]

    def run(batches):
        for b in batches:
            found = []
            for text in as_bytes(b.column(1)):
                text = text or b""
                words = text.split()
                found.append((*base_counts(text, words), *shared.value.divergence(text, words)))
            columns = zip(*found, strict=True) if found else [[]] * 7
            yield pa.RecordBatch.from_arrays([b.column(0), *(pa.array(list(c), t) for c, t in zip(
                columns, [pa.int64()] * 5 + [pa.float64()] * 2, strict=True))], ["id", *names])

    out = rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, "
                          + ", ".join(f"{n} {'double' if 'distance' in n else 'long'}" for n in names))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    usual = ((F.coalesce("kind_distance", F.lit(0.0)) <= MAX_KIND_DISTANCE)
             & (F.coalesce("word_distance", F.lit(0.0)) <= MAX_WORD_DISTANCE))
    return out.select(F.col("id").alias(id_col), *names[:5], failed.alias("base_failed"), (~failed & usual).alias("kept"), *names[5:])


def document_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts, divergence and verdict of every document, against all documents' languages."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return apply_rules(docs, references(docs))
