"""Corpus operators that look at each text alone. Texts written here are invented for the tests."""

from __future__ import annotations

import os
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from marketlens.llm import jobs, language_id, pieces, quality_classifier, quality_rules, toxicity, url_filter

EN = "the river runs past the old mill and the children play there after school every day "
DE = "der Fluss fließt an der alten Mühle vorbei und die Kinder spielen dort nach der Schule "
SCHEMA = "doc_id long, text string, score string, lang string"  # score clashes with a result column


def corpus(spark, rows):
    return spark.createDataFrame([(i, text, "x", lang) for i, (text, lang) in enumerate(rows)], SCHEMA)


def test_language_by_compression(spark):
    words = {"en": EN.split(), "de": DE.split()}
    rng = np.random.default_rng(0)
    known = [(" ".join(rng.permutation(words[lang] * 3)), lang) for lang in words for _ in range(20)]
    model = language_id.train(corpus(spark, known + [(None, "en"), ("no label here", None), known[0]]))
    odd = [(None, None), ("", None), ("12 34 !!", None), (EN, None), (DE * 500, None), (EN, None)]
    found = language_id.identify(corpus(spark, odd), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["und", "und", "und", "en", "de", "en"]
    assert all(0 <= r.score <= 1 for r in found) and found[3].score == found[5].score
    untaught = language_id.train(corpus(spark, []))
    assert {r.lang_pred for r in language_id.identify(corpus(spark, odd), untaught).collect()} == {"und"}


def test_quality_classifier_learns_and_keeps_columns(spark):
    rng = np.random.default_rng(1)
    good = [(" ".join(rng.permutation(EN.split() * 2)), None) for _ in range(60)]
    poor = [(" ".join(f"{w}!!" for w in rng.permutation(EN.split() * 2)), None) for _ in range(60)]
    docs = corpus(spark, good + poor + [(None, None), ("", None)])
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(0, 120, 2)] + [(1, None), (None, 1)], "doc_id long, quality int")
    model = quality_classifier.train(docs, labels)
    scores = {r.doc_id: r.score for r in quality_classifier.score(docs, model).collect()}
    held_out = range(1, 120, 2)
    assert np.mean([(scores[i] >= 0.5) == (i < 60) for i in held_out]) > 0.95
    kept = quality_classifier.keep_good(docs, model)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, s in scores.items() if s >= 0.5}
    blank = quality_classifier.train(docs.limit(0), labels.limit(0))
    assert {r.score for r in quality_classifier.score(docs, blank).collect()} == {0.5}


def test_models_take_little_memory_on_the_driver(spark):
    docs = corpus(spark, [(EN, None), (DE, None)])
    labels = spark.createDataFrame([(0, 1), (1, 0)], "doc_id long, quality int")
    tracemalloc.start()
    try:
        quality_classifier.train(docs, labels, buckets=1 << 20)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert most < 4 * 8 * (1 << 20)  # two arrays of doubles while training, then the weights
    model = pieces.build_model([b"", b"a", b" a"], [0.0, -1.0, -2.0], [0] * 256)
    assert all(array.base is None for array in (model.base, model.check, model.piece_at))


def test_pipeline_keeps_what_the_query_calls_good(spark, sf001):
    docs, labels = jobs.table(spark, sf001, "documents"), jobs.table(spark, sf001, "labels")
    scores = quality_classifier.score(docs, quality_classifier.train(docs, labels)).collect()
    kept = {r.doc_id for r in corpus_pipeline.drop_poor(spark, docs, sf001).select("doc_id").collect()}
    assert kept == {r.doc_id for r in scores if r.score >= 0.7}
    assert any(0.5 <= r.score < 0.7 for r in scores)


def test_url_rules_and_classifier(spark):
    rules = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/")]
    urls = {
        "http://Sub.EXAMPLE.com/en/1?x=/": ("sub.example.com", "/en/1", "example.com/en/", "block"),
        "http://a.www.example.com/en/": ("a.www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://notexample.com/en/1": ("notexample.com", "/en/1", "com/", "allow"),
        "http://example.com?q=/en/": ("example.com", "", None, "allow"),
        "https://m.casino-jackpot.example.org/slots#a": ("m.casino-jackpot.example.org", "/slots", None, "block"),
        "no-scheme.example/x": ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate([*urls, None])], "page_id long, url string, host string")
    model = url_filter.train(url_filter.seed_table(spark))
    judged = url_filter.judge(pages, rules, model).orderBy("page_id").collect()
    assert [tuple(r)[1:5] for r in judged] == [*urls.values(), ("", "", None, "allow")]


def test_toxicity_chain(spark):
    rng = np.random.default_rng(2)
    # The insults are there because the classifier must learn them.
    texts = [" ".join(rng.permutation(EN.split() + (["idiot"] if i % 4 == 0 else ["scum"] if i % 4 == 2 else []))) for i in range(160)]
    docs = corpus(spark, [(t, None) for t in texts] + [(None, None), ("", None)])
    labels = spark.createDataFrame([(i, int(i % 2 == 0)) for i in range(120)], "doc_id long, toxic int")
    toxic = F.col("label") == 1
    chain = toxicity.train(docs, labels, {"toxic": toxic, "insult": toxic & F.col("text").contains("idiot")})
    found = toxicity.classify(docs, chain).orderBy("doc_id").collect()
    assert [r.toxic >= 0.5 for r in found[120:160]] == [i % 2 == 0 for i in range(120, 160)]
    assert np.mean([(r.insult >= 0.5) == (i % 4 == 0) for i, r in enumerate(found[120:160])]) > 0.95
    assert len(found) == 162


def varint(n):
    out = b""
    while True:
        n, low = n >> 7, n & 127
        out += bytes([low | (128 if n else 0)])
        if not n:
            return out


def unigram_file(vocabulary):
    """A sentencepiece model file (unigram, byte fallback, no normalisation) of (piece, score, type)."""

    def field(number, value):
        return varint(number << 3 | 2) + varint(len(value)) + value

    body = b""
    for piece, score, kind in vocabulary:
        entry = field(1, piece.encode()) + varint(2 << 3 | 5) + np.float32(score).tobytes() + varint(3 << 3) + varint(kind)
        body += field(1, entry)
    trainer = varint(3 << 3) + varint(1) + varint(35 << 3) + varint(1)
    normalizer = field(1, b"identity") + varint(3 << 3) + varint(1) + varint(4 << 3) + varint(0) + varint(5 << 3) + varint(1)
    return body + field(2, trainer) + field(3, normalizer)


def test_pieces_equal_the_public_unigram_encoder():
    rng = np.random.default_rng(3)
    words = sorted({w[a:b] for w in (EN + DE).split() for a in range(len(w)) for b in range(a + 1, min(len(w), a + 5) + 1)} - {"ß"})
    own = [(p, float(s), 1) for p, s in zip(["▁", *words, *("▁" + w for w in words)], -rng.uniform(2, 12, 2 * len(words) + 1))]
    vocabulary = [("<unk>", 0.0, 2), *((f"<0x{b:02X}>", 0.0, 6) for b in range(256)), *own]
    theirs = sentencepiece.SentencePieceProcessor(model_proto=unigram_file(vocabulary))
    spelled = [p.replace("▁", " ").encode() if kind == 1 else b"" for p, _, kind in vocabulary]
    lowest = min(s for _, s, kind in vocabulary if kind == 1)
    scores = [s if kind == 1 else lowest for _, s, kind in vocabulary]
    model = pieces.build_model(spelled, scores, [theirs.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
    texts = [EN, DE, "the  mill\n\tand 梦 ß", "a", " x ", "", "Schule" * 300]
    ids, begins = pieces.encode_texts(model, pa.array(texts))
    for k, text in enumerate(texts):
        assert ids[begins[k] : begins[k + 1]].tolist() == theirs.encode(text), text
    assert pieces.decode_ids(model, ids, begins) == texts


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a public vocabulary")
def test_pieces_round_trip(spark):
    texts = [None, "", " ", "▁ marker", "tab\tand\r\nlines \n", EN, EN, "\u0000 ÿ 😀", "x" * 5000]
    docs = corpus(spark, [(t, None) for t in texts])
    model = pieces.load_model()
    encoded = pieces.encode(docs, model)
    assert [r.text for r in pieces.decode(encoded, model).orderBy("doc_id").collect()] == texts
    assert [r.n_pieces for r in encoded.orderBy("doc_id").take(2)] == [0, 0]
    at_once = pieces.with_pieces(docs.withColumn("lang", F.lit("xx")), model).orderBy("doc_id").collect()
    assert [(r.text, r.pieces, r.lang) for r in at_once] == [(t, r.pieces, "xx") for t, r in zip(texts, encoded.orderBy("doc_id").collect())]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a public vocabulary")
def test_quality_rules(spark):
    rng = np.random.default_rng(4)
    plain = [" ".join(rng.permutation((EN + EN.upper()).split() * 2)) for _ in range(40)]
    odd = ["a b c a b c d", "x# $\n\nline\n line\nline\nline \n", None, "", " ".join("ᚠᚢᚦ" + w for w in plain[0].split()), EN * 9]
    found = quality_rules.judge(corpus(spark, [(t, None) for t in odd + plain])).orderBy("doc_id").collect()
    assert (found[0].n_words, found[0].word_chars, found[0].n_repeat_words) == (7, 7, 6)
    assert (found[1].n_symbols, found[1].n_dup_lines) == (2, 1)
    assert all((r.n_words, r.word_chars, r.base_failed, r.kept) == (0, 0, True, False) for r in found[2:4])
    assert (found[4].base_failed, found[4].kept) == (False, False)  # spelled in bytes
    assert found[5].base_failed
    assert all(r.kept for r in found[6:])


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a public vocabulary")
def test_noise_lies_outside_the_bands(spark):
    rng = np.random.default_rng(6)
    vocabulary = {
        lang: [w + end for w in text.split() for end in ("", "s", "ing", "er", "ly", "ed")] for lang, text in (("en", EN), ("de", DE))
    }
    plain = [(" ".join(rng.choice(vocabulary[lang], int(n))), lang) for lang in vocabulary for n in rng.integers(60, 400, 150)]
    letters = list("abcdefghijklmnopqrstuvwxyz")
    # Made-up noise: words with symbols at their ends, words of random letters, symbols alone.
    symbols = [(" ".join(w + rng.choice(["###", "$$$", "%%%", "&&&"]) for w in text.split()), lang) for text, lang in plain[::30]]
    salad = [(" ".join("".join(rng.choice(letters, 6)) for _ in range(n)), lang) for n in (60, 200) for lang in vocabulary]
    bare = [(" ".join("".join(rng.choice(list("#$%&*"), 4)) for _ in range(80)), None)]
    noise = symbols + salad + bare
    found = quality_rules.judge(corpus(spark, noise + plain), language="lang").orderBy("doc_id").collect()
    assert not any(r.base_failed or r.kept for r in found[: len(noise)])
    assert np.mean([r.kept for r in found[len(noise) :]]) > 0.95


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a public vocabulary")
def test_quality_rules_on_labelled_documents(spark, sf001):
    labels = jobs.table(spark, sf001, "labels").select("doc_id", "quality").distinct()
    judged = jobs.document_quality_rules(spark, sf001).filter("not base_failed").join(labels, "doc_id")
    kept = {r.quality: r.kept for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[0] < 0.1 and kept[1] > 0.95
