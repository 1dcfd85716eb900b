"""Token counts of all beginnings of texts against a tokenizer that encodes each of them."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stmtrecon.llm import tokens

PARTS = [*"ab T'srvedlm!1.\n\t\x1c ", "é", "日", "　", " ", "😀", "ԱԲ", "½", "the", "ing", "'re", "'ll", "  ", "<|endoftext|>", "<|end"]


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def made_up_texts() -> list[str | None]:
    rng = random.Random(5)
    drawn = ["".join(rng.choices(PARTS, k=rng.randint(1, 15))) for _ in range(300)]
    return [None, "", " ", "we're  here\n\n\n\nnow ", "x" * 300, "word " * 200, *drawn]


def test_each_beginning_counts_as_if_encoded_alone(spark, tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    rows = [(k, text, "own") for k, text in enumerate(made_up_texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, prefix_tokens string").repartition(3)
    counted = tokens.prefix_tokens(docs, tokenizer_file).select(
        "*",
        tokens.tokens_of("prefix_tokens").alias("all"),
        tokens.tokens_of("prefix_tokens", F.lit(4)).alias("four"),
        tokens.longest_within("prefix_tokens", 5).alias("kept"),
    )
    found = counted.collect()
    assert len(found) == len(rows)
    for r in found:
        text = r.text or ""
        sizes = [len(tokenizer.encode(text[: k + 1], add_special_tokens=False).ids) for k in range(len(text))]
        assert r.prefix_tokens == sizes, text
        assert r["all"] == (sizes or [0])[-1] and r.four == ([0] + sizes)[min(4, len(sizes))]
        assert r.kept == max([k + 1 for k, n in enumerate(sizes) if n <= 5], default=0)


def test_other_tokenizers_are_refused(tokenizer_file):
    words = os.path.join(os.path.dirname(tokenizer_file), "word_bpe_49k.json")
    with pytest.raises(ValueError, match="byte-level"):
        with open(words, encoding="utf-8") as file:
            tokens.PrefixCounter(file.read())


def test_full_tables_of_pieces_start_anew(tokenizer_file, monkeypatch):
    monkeypatch.setattr(tokens, "KEPT_PIECES", 3)
    monkeypatch.setattr(tokens, "KEPT_PAIRS", 3)
    with open(tokenizer_file, encoding="utf-8") as file:
        counter = tokens.PrefixCounter(file.read())
    text = "some words stand here and some words stand there"
    assert counter.counts(text)[-1] == len(Tokenizer.from_file(tokenizer_file).encode(text).ids)
    assert len(counter.pieces) <= 3


def test_new_words_of_many_texts_are_worked_out_together(tokenizer_file, monkeypatch):
    with open(tokenizer_file, encoding="utf-8") as file:
        counter = tokens.PrefixCounter(file.read())
    monkeypatch.setattr(tokens, "_SUMMED", 50)
    passes, find = [], counter.endings.find
    monkeypatch.setattr(counter.endings, "find", lambda data: passes.append(len(data)) or find(data))
    rng = random.Random(6)
    texts = ["", *(" ".join("".join(rng.choices("aeinrst日", k=7)) for _ in range(9)) for _ in range(200))]
    encode = Tokenizer.from_file(tokenizer_file).encode
    sizes = [len(encode(text[: k + 1], add_special_tokens=False).ids) for text in texts for k in range(len(text))]
    assert counter.counts_of(texts).tolist() == sizes
    assert len(passes) == 1
    assert counter.counts_of(texts).tolist() == sizes
    assert len(passes) == 1
