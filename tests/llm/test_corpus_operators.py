"""Corpus operators against brute-force versions, exact round trips and held-out rows.

All texts are made up for the tests.
"""

import base64
import hashlib
import json
import os
import random
import re
import zlib
from pathlib import Path

import numpy as np
import pytest

from marquee.llm import archives, decontaminate, divergence, language, line_quality, pieces, simhash, token_shards, toxicity, url_rules
from marquee.llm.common import labelled_sample

ODD = [None, "", " \n\t", "a", "!!! ###", "the cat sat on the mat\n" * 3, "x" * 3000, "é日本😀 <|endoftext|> A.B, don't\r\n"]


def words(rng, n, stock="red green blue stone river cloud house tree bird glass".split()):
    return " ".join(rng.choice(stock) for _ in range(n))


@pytest.fixture(scope="module")
def tokenizers():
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts, repeated rows, and columns named like the operators' own."""
    rows = [(i, t, "en", -1, "w") for i, t in enumerate(ODD)] + [(5, ODD[5], None, -1, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, id long, word string").repartition(3)


OPERATORS = {
    "toxicity": lambda d: toxicity.score_toxicity(d, toxicity.build_index({}, [])),
    "quality": lambda d: line_quality.score_quality(d, line_quality.LineField(np.ones(3 * line_quality.N_FEATURES + 1), np.zeros((2, 2)))),
    "quality without a model": lambda d: line_quality.score_quality(d, None),
    "language": lambda d: language.identify(d, language.fit([])),
    "simhash": simhash.near_duplicates,
    "rules": lambda d: divergence.apply_rules(d, divergence.references(d)),
    "archives": lambda d: archives.archive_pages(d, archives.scratch_path(d.sparkSession, "test"), "doc_id", "word", "text"),
    "urls": lambda d: url_rules.judge_urls(d, d.sparkSession.createDataFrame(url_rules.PAGE_RULES, "host string, path string, verdict string"), "doc_id", "text"),
    "pieces": lambda d: pieces.encode(d, pieces.PieceModel([("▁", -1.0, 1), ("a", -2.0, 2), ("▁a", -3.0, 3)], [], False, 0)),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_row_per_odd_row_and_none_for_none(odd, name):
    run = OPERATORS[name]
    assert sorted(r.doc_id for r in run(odd).collect()) == [0, 1, 2, 3, 4, 5, 5, 6, 7]
    assert run(odd.where("doc_id < 0")).count() == 0


QUOTES = ['he said "hi".) then', 'a quote " alone', '"', "Plain Words, here. AND CAPITALS... 3.14 <|ENDOFTEXT|> end. ", "naïve. É, ok."]


@pytest.mark.parametrize("lower", [True, False])
def test_token_shards_hold_the_tokenizers_ids(spark, odd, tokenizers, tmp, monkeypatch, lower):
    """Also for texts with the end id in them, and for a tokenizer that keeps capitals."""
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_shards, "SHARD_IDS", 60)
    definition = json.loads((tokenizers / "word_bpe_49k.json").read_text(encoding="utf-8"))
    if not lower:
        definition["normalizer"] = None
    definition = json.dumps(definition)
    more = spark.createDataFrame([(20 + i, t) for i, t in enumerate(QUOTES)], "doc_id long, text string")
    token_shards.write_shards(odd.select("doc_id", "text").union(more), tmp + "/shards", definition, end_id=1)
    got = sorted(token_shards.read_shards(spark, tmp + "/shards").collect(), key=lambda r: r.start)
    plain, start = Tokenizer.from_str(definition), 0
    texts = dict(enumerate(ODD)) | {20 + i: t for i, t in enumerate(QUOTES)}
    for r, i in zip(got, [0, 1, 2, 3, 4, 5, 5, 6, 7, *range(20, 20 + len(QUOTES))], strict=True):
        ids = [*plain.encode(texts[i] or "", add_special_tokens=False).ids, 1]
        assert (r.doc_id, r.start, r.n_tokens, r.token_ids) == (i, start, len(ids), ids)
        assert r.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    for shard in spark.read.parquet(tmp + "/shards/shards").collect():
        for k, i in enumerate(shard.ids):
            assert token_shards.decode_document(shard.asDict(), k).tolist() == [*plain.encode(texts[i] or "", add_special_tokens=False).ids, 1]


def test_an_empty_table_writes_no_shard(spark, odd, tokenizers, tmp):
    token_shards.write_shards(odd.where("false"), tmp + "/shards", (tokenizers / "word_bpe_49k.json").read_text(encoding="utf-8"), end_id=1)
    assert token_shards.read_shards(spark, tmp + "/shards").count() == 0


@pytest.mark.parametrize("vocabulary", [50, 70_000])
def test_grammar_round_trip_and_access_to_one_document(vocabulary):
    rng = np.random.default_rng(0)
    ids = rng.integers(1, 9, 5000).astype("<u4")  # the end id is within documents too
    sizes = np.full(10, 500)
    ids[499::500] = 1
    pairs, symbols = token_shards.compress(ids, vocabulary, 1)
    lengths = token_shards.expansion_lengths(pairs, vocabulary)
    assert len(pairs) and len(symbols) < len(ids)
    assert (token_shards.expand(symbols, pairs, lengths, vocabulary) == ids).all()
    row = {"symbols": symbols.tobytes(), "width": symbols.dtype.itemsize, "pairs": pairs.tobytes(), "lengths": lengths.tobytes(),
           "vocabulary": vocabulary, "cuts": token_shards.document_cuts(symbols, lengths, vocabulary, sizes).tolist()}
    for k in range(10):
        assert (token_shards.decode_document(row, k) == ids[500 * k:500 * (k + 1)]).all()


def test_nearest_examples_are_those_of_a_full_search():
    rng = random.Random(1)
    rows = [(i, i % 2, {rng.randrange(30): rng.randint(1, 4) for _ in range(rng.randint(0, 5))}) for i in range(700)]
    index = toxicity.build_index({str(t): t for t in range(30)}, rows)
    full = np.zeros((len(index.ids), 30))
    for t, (number, weight, *_) in index.postings.items():
        full[number, t] = weight
    for _, _, counts in rows[:60]:
        if counts:
            terms, weights = index.vector(counts)
            scores = np.round(full[:, terms] @ weights, 9)
            want = sorted((-s, n) for n, s in enumerate(scores.tolist()) if s > 0)[:15]
            assert [n for _, n in index.nearest(terms, weights, 15)] == [n for _, n in want]


def test_toxic_words_are_learned(spark):
    rng = random.Random(2)
    docs = [(i, words(rng, 40) + (" zorkface" if i % 4 == 0 else "") + " " + words(rng, 9)) for i in range(400)]
    df = spark.createDataFrame(docs, "id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "id long, toxic int")
    got = toxicity.score_toxicity(df, toxicity.fit_on(df, labels), "id").where("id >= 300").collect()
    assert all((r.score >= 0.7) == (r.id % 4 == 0) for r in got)


def test_toxic_words_that_begin_like_clean_ones_are_learned(spark):
    # invented words: "bomentera" is only in toxic texts, its look-alikes are in all
    rng = random.Random(5)
    docs = [(i, words(rng, 40) + " bomentes bomenteja " + ("bomentera" if i % 4 == 0 else "bomentega")) for i in range(400)]
    df = spark.createDataFrame(docs, "id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "id long, toxic int")
    got = toxicity.score_toxicity(df, toxicity.fit_on(df, labels), "id").where("id >= 300").collect()
    assert len(got) == 100 and all((r.score >= 0.7) == (r.id % 4 == 0) for r in got)


def test_samples_have_one_row_for_each_id(spark):
    df = spark.createDataFrame([(i % 7 if i < 70 else 7, f"text {i}") for i in range(200)], "id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(8)], "id long, good int")
    sample = labelled_sample(df, labels, "good", 5)
    assert sample.count() == sample.select("id").distinct().count() == 5
    assert {tuple(r) for r in sample.collect()} == {tuple(r) for r in labelled_sample(df.repartition(5), labels, "good", 5).collect()}


def test_line_field_marginals_are_those_of_all_labellings():
    rng = np.random.default_rng(3)
    field = line_quality.LineField(rng.normal(size=2), rng.normal(size=(2, 2)))
    x, lengths = rng.normal(size=(7, 2)), np.array([3, 4])
    p, pairs = field.marginals(x, lengths)
    total, start = np.zeros((2, 2)), 0
    for n in lengths:
        mass, good, steps = 0.0, np.zeros(n), np.zeros((2, 2))
        for code in range(2**n):
            y = [code >> i & 1 for i in range(n)]
            w = np.exp(sum(x[start + i] @ field.weights * y[i] for i in range(n)) + sum(field.steps[a, b] for a, b in zip(y, y[1:], strict=False)))
            mass, good = mass + w, good + w * np.array(y)
            for a, b in zip(y, y[1:], strict=False):
                steps[a, b] += w
        assert p[start:start + n] == pytest.approx(good / mass)
        total, start = total + steps / mass, start + n
    assert pairs == pytest.approx(total)


def test_lines_of_mixed_texts_get_labels_of_their_own(spark):
    rng = random.Random(10)
    good = lambda: "\n".join(words(rng, 9) + "." for _ in range(rng.randint(2, 6)))
    bad = lambda: "\n".join("CLICK $$$ ### !!! 100% " * rng.randint(1, 3) for _ in range(rng.randint(2, 6)))
    df = spark.createDataFrame([(i, bad() if i % 5 == 0 else good()) for i in range(200)], "id long, text string")
    field = line_quality.fit_on(df, spark.range(200).selectExpr("id", "CAST(id % 5 > 0 AS INT) AS quality"))
    for _ in range(20):
        parts = [(good(), 1), (bad(), 0)][::rng.choice([1, -1])]
        x = np.array(line_quality.line_features("\n".join(p for p, _ in parts).encode()))
        p, _ = field.marginals(line_quality.with_neighbours(x, np.array([len(x)])), np.array([len(x)]))
        assert ((p > 0.5) == np.concatenate([np.full(t.count("\n") + 1, label) for t, label in parts])).mean() > 0.8


def test_edited_items_are_found_and_others_are_not():
    rng = random.Random(4)
    items = [words(rng, 40) for _ in range(8)]
    finder = decontaminate.ItemFinder(items, 0.1)
    for i, item in enumerate(items):
        text = list(item)
        for _ in range(len(item) // 10):
            at = rng.randrange(len(text))
            text[at:at + rng.randint(0, 1)] = "q" * rng.randint(0, 1)
        assert i in [hit[0] for hit in finder.find("some words before " + "".join(text) + " and after")]
    assert not list(finder.find(words(rng, 400, "amber copper velvet marble".split())))


def test_odd_rows_hold_no_item(spark, odd):
    items = spark.createDataFrame([(1, "the cat sat on the mat"), (2, None), (3, "")], "item_id long, text string")
    kept = decontaminate.drop_contaminated(odd, items)
    assert kept.columns == odd.columns and sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 3, 4, 6, 7]
    assert decontaminate.drop_contaminated(odd.where("false"), items).count() == 0
    assert decontaminate.drop_contaminated(odd, items.where("false")).count() == odd.count()


def test_longest_url_rule_decides(spark):
    rules = [("com", "/", "allow"), ("a.com", "/x/", "block"), ("a.com", "/x/y", "allow"), ("b.a.com", "", "block"), ("org", "/", "block")]
    urls = [f"http://{h}{p}" for h in ("com", "A.com", "b.a.com", "ca.com", "d.b.a.com", "z.org", "net") for p in ("", "/", "/x/", "/x/y?q", "/x/yz#f")]
    urls += [None, "nothing", "x://", "http://a.com/x/1"] * 3
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    for r in url_rules.judge_urls(df, spark.createDataFrame(rules, "host string, path string, verdict string")).collect():
        fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules if (r.host == h or r.host.endswith("." + h)) and r.path.startswith(p)]
        assert (r.rule, r.verdict) == (max(fits)[2:] if fits else (None, "allow")), r
    assert url_rules.judge_urls(df, spark.createDataFrame([], "host string, path string, verdict string")).where("rule IS NULL").count() == len(urls)


@pytest.mark.parametrize("common", [0, 3, pieces.COMMON])
def test_pieces_are_the_librarys(odd, tokenizers, common):
    import sentencepiece

    data = (tokenizers / "piece_bpe_32k.model").read_bytes()
    model, theirs = pieces.PieceModel.parse(data), sentencepiece.SentencePieceProcessor(model_proto=data)
    for r in pieces.decode(pieces.encode(odd, model, common=common), model).collect():
        assert r.piece_ids == theirs.encode(ODD[r.doc_id] or "")
        assert r.text == (ODD[r.doc_id] or "")


@pytest.mark.parametrize("common", [0, 40])
def test_runs_of_spaces_and_line_breaks_are_encoded_whole(spark, tokenizers, common, monkeypatch):
    import sentencepiece

    data = (tokenizers / "piece_bpe_32k.model").read_bytes()
    monkeypatch.setattr(pieces, "DECODED", 50)
    rng = random.Random(4)
    texts = ["".join(rng.choices(["a", "the", " ", "  ", "\n", ".", "▁", "7"], k=rng.randint(1, 12))) for _ in range(300)]
    model, theirs = pieces.PieceModel.parse(data), sentencepiece.SentencePieceProcessor(model_proto=data)
    for r in pieces.decode(pieces.encode(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), model, common=common), model).collect():
        assert r.piece_ids == theirs.encode(texts[r.doc_id])
        assert r.text == texts[r.doc_id].replace("▁", " ")


def test_decoding_unknown_ids_and_cut_characters(spark, tokenizers):
    model = pieces.PieceModel.parse((tokenizers / "piece_bpe_32k.model").read_bytes())
    half = model.byte_ids["é".encode()[0]]
    space = next(i for p, _, i in model.pieces if p == "▁")
    rows = [(0, None), (1, []), (2, [space, half]), (3, [space, 10**6]), (4, [space])]
    got = {r.n: r.text for r in pieces.decode(spark.createDataFrame(rows, "n int, piece_ids array<int>").coalesce(1), model).collect()}
    assert got == {0: None, 1: "", 2: "\ufffd", 3: " ⁇ ", 4: ""}


def test_decoding_starts_no_python_worker(spark, tokenizers):
    """Such a worker would hold the ids and texts of thousands of rows at a time."""
    model = pieces.PieceModel.parse((tokenizers / "piece_bpe_32k.model").read_bytes())
    rows = spark.sql("SELECT id, array(5) AS piece_ids FROM range(3)")
    plan = pieces.decode(rows, model)._jdf.queryExecution().executedPlan()
    names = [plan.nodeName()]
    while plan.children().size():
        plan = plan.children().apply(0)
        names.append(plan.nodeName())
    assert not [n for n in names if "Python" in n or "Arrow" in n]


def test_words_of_any_length_are_encoded_whole(spark, tokenizers):
    import sentencepiece

    data = (tokenizers / "piece_bpe_32k.model").read_bytes()
    rng = random.Random(9)
    texts = ["".join(rng.choices("etaoin shr", k=30_000)), "".join(rng.choices("etaoinshr", k=1_100_000)), "a " + "=" * 20_001 + "b", " " * 12_000, "é" * 10_001]
    model, theirs = pieces.PieceModel.parse(data), sentencepiece.SentencePieceProcessor(model_proto=data)
    for r in pieces.encode(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), model).collect():
        assert r.piece_ids == theirs.encode(texts[r.doc_id])


def test_unigram_pieces_have_the_best_summed_score(spark):
    rng = random.Random(8)
    stock = ["▁", "a", "b", "▁a", "ab", "ba", "aab", "bb", "▁ab", "abab"]
    scores = {p: -rng.random() * 5 for p in stock}
    model = pieces.PieceModel([(p, scores[p], i) for i, p in enumerate(stock)], [], True, 99)
    texts = ["".join(rng.choice("aab ") for _ in range(rng.randint(1, 14))) for _ in range(30)]
    rows = pieces.encode(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), model).collect()
    for r in rows:
        marked = "▁" + texts[r.doc_id].replace(" ", "▁")
        best = [0.0]
        for end in range(1, len(marked) + 1):
            best.append(max(best[at] + scores[marked[at:end]] for at in range(end) if marked[at:end] in scores))
        assert "".join(stock[i] for i in r.piece_ids) == marked
        assert sum(scores[stock[i]] for i in r.piece_ids) == pytest.approx(best[-1])


def test_archives_keep_one_payload_of_each(spark, tmp):
    pages = spark.createDataFrame([(3, "u\r\nx", "same é"), (1, None, "same é"), (2, "v", None), (4, "v", ""), (5, "w", "WARC/1.1\r\n\r\n")],
                                  "page_id long, url string, html string")
    archives.write_archives(archives.resolve_revisits(pages), tmp + "/a")
    got = {r.record: r for r in archives.read_archives(spark, tmp + "/a").collect()}
    assert {k: r.refers_to for k, r in got.items()} == {"1": None, "2": None, "3": "1", "4": "2", "5": None}
    assert bytes(got["1"].payload) == "same é".encode() and got["3"].payload is None and got["3"].payload_bytes == 7
    assert got["5"].payload_digest == base64.b32encode(hashlib.sha1(b"WARC/1.1\r\n\r\n").digest()).decode()


def test_a_rare_language_is_learned(spark):
    # invented languages: one document in 3,000 is in the rare one
    df = spark.range(12000).selectExpr("id", "if(id % 3000 = 7, 'zyx qwu zzyq wuxy qyz', concat('the red stone ', id)) AS text",
                                       "if(id % 3000 = 7, 'rare', 'common') AS lang")
    model = language.fit_on(df.select("id", "text"), df.select("id", "lang"))
    assert model.predict(["qwu zyx zzyq", "the stone"])[0] == ["rare", "common"]


def test_languages_of_held_out_rows(spark):
    rng = random.Random(5)
    stock = {"xx": "kolo mani tera supi".split(), "yy": "brzt flkk wrntz gkkl".split()}
    rows = [(i, words(rng, 12, stock[lang]), lang) for i in range(300) for lang in [rng.choice(["xx", "yy"])]]
    df = spark.createDataFrame(rows, "id long, text string, lang string")
    model = language.fit_on(df.select("id", "text"), df.where("id < 200").select("id", "lang"))
    assert language.identify(df, model, "id").join(df.drop("text"), "id").where("id >= 200 AND lang <> lang_pred").count() == 0


@pytest.mark.parametrize("dense", [2, 64])
@pytest.mark.parametrize("bits", [1, 2, 3])
def test_links_connect_what_a_full_comparison_does(spark, monkeypatch, dense, bits):
    monkeypatch.setattr(simhash, "DENSE", dense)
    rng = random.Random(6)
    values = {rng.getrandbits(64) for _ in range(30)} | {0}
    for _ in range(150):
        values.add(rng.choice(sorted(values)) ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4))))
    values = sorted(values)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    root = {r.node: r.root for r in simhash.components(simhash.links(spark.createDataFrame([(v,) for v in signed], "fp long"), bits)).collect()}
    label = list(range(len(values)))
    for _ in values:
        new = [min(label[j] for j in range(len(values)) if (values[i] ^ values[j]).bit_count() <= bits) for i in range(len(values))]
        if new == label:
            break
        label = new
    pairs = lambda names: {(i, j) for i in range(len(values)) for j in range(i) if names[i] == names[j]}
    assert pairs(label) == pairs([root.get(s, s) for s in signed])


def test_one_row_of_each_component_stays_whatever_its_id(spark):
    rng = random.Random(8)
    x, y, z, w = (words(rng, 60) for _ in range(4))
    rows = [(3, x), (5, x), (5, y), (7, z), (7, z), (None, w), (None, w), (None, x)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = simhash.drop_near_duplicates(df)
    assert kept.columns == df.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(3, x), (5, y), (7, z), (None, w)], key=str)


def test_base_counts_are_those_of_plain_counting():
    rng = random.Random(11)
    for _ in range(200):
        text = "".join(rng.choice(["a ", "b ", "é\t", "\n", "a b c ", "#$", "\x0b", "日 "]) for _ in range(rng.randint(0, 60)))
        found = re.findall("[^\x20\x09-\x0d]+", text)
        windows = [tuple(found[i:i + 3]) for i in range(len(found) - 2)]
        inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0d]", line)]
        want = (len(found), sum(map(len, found)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))
        assert divergence.base_counts(text.encode(), text.encode().split()) == want


def test_long_words_tell_languages_apart(spark):
    # two invented languages whose common words have more than six bytes each
    rng = random.Random(12)
    stock = {"xx": "который человек сегодня работать".split(), "yy": "видимость прекрасно однажды страница".split()}
    docs = spark.createDataFrame([(i, words(rng, 80, stock[lang]), lang) for i in range(60) for lang in ["xx" if i % 2 else "yy"]], "doc_id long, text string, lang string")
    refs = divergence.references(docs)
    assert {w.decode() for w in refs.words} == {w for ws in stock.values() for w in ws}
    text = words(rng, 80, stock["xx"]).encode()
    assert refs.divergence(text, text.split())[1] < 0.2 and divergence.distances(np.eye(9)[0], refs.word_counts).min() >= 0


def test_rules_count_repeats_and_measure_divergence(spark):
    rng = random.Random(7)
    rows = [(i, words(rng, 80) + "\nline\nline", "en") for i in range(40)] + [(90, " ".join("$$#%" for _ in range(80)), None), (91, "a b c " * 30, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in divergence.apply_rules(docs, divergence.references(docs)).collect()}
    assert got[0].n_dup_lines == 1 and got[0].n_words == 82
    assert got[90].kind_distance > 0.9 and not got[90].kept
    assert got[91].n_repeat_words == 90 and got[91].base_failed
