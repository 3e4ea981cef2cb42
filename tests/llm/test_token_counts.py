"""Token counts against the tokeniser library, on rows made up for the tests."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from marketlens.llm import token_counts
from marketlens.llm.pretokens import Splitter

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a public vocabulary")


def definition() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def odd_texts(seed: int, n: int) -> list[str | None]:
    rng = np.random.default_rng(seed)
    letters = list("ab  \n\t''''slltrevmd19!,é½² 　x😀٣\x1c\x85漢​")
    made = ["".join(rng.choice(letters, rng.integers(0, 30))) for _ in range(n)]
    return [None, "", " ", "'", "''s", " 's", "it's we'll They'RE", *made]


def test_splits_as_the_tokeniser_does():
    texts = odd_texts(1, 5000)
    found = Splitter(definition()).split(pa.array(texts).slice(1))
    spelled = found.spelled(np.arange(len(found.starts))).to_pylist()
    rule = Tokenizer.from_str(definition()).pre_tokenizer
    for i, text in enumerate(texts[1:]):
        assert spelled[found.first[i] : found.first[i + 1]] == [text[a:b] for _, (a, b) in rule.pre_tokenize_str(text)]


@pytest.mark.parametrize("common", [1 << 18, 5, 0])
def test_counts_equal_whole_encodings(spark, common):
    texts = [*odd_texts(2, 300), "<|endoftext|>", "a<|endoftext|><|endoftext|> b", "<|endoftext| >", "x" * 30_000, "the cat " * 9000]
    rows = [(i, t, "other") for i, t in enumerate(texts)] + [(3, "another text", "z"), (3, "another text", "z"), (None, "no key", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").repartition(3)
    library = Tokenizer.from_str(definition())
    expected = [(i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t, _ in rows]
    found = [tuple(r) for r in token_counts.count_tokens(docs, common=common).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_counts.count_tokens(docs).collect() == []
