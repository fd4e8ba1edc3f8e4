from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from orderflow.llm.token_counts import TokenCounter, count_tokens

from .corpora import corpus, frame

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(PATH)


def lengths(tokenizer, texts):
    return [len(e.ids) for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_counts_are_the_tokenizers(spark, tokenizer):
    odd = ["a<|endoftext|><|endoftext|> b", "it's  we'LL \n\n x", "a" * 5000, " \x00\x85  ", "漢字 かな 🙂🙂", None, None]
    rows = [*corpus(3), *((-i, text) for i, text in enumerate(odd))]
    expected = [(i, len((text or "").encode()), n) for (i, text), n in zip(rows, lengths(tokenizer, [text or "" for _, text in rows]))]
    assert sorted(map(tuple, count_tokens(frame(spark, rows), PATH).collect())) == sorted(expected)
    assert count_tokens(frame(spark, []), PATH).count() == 0


def test_every_character_splits_as_in_the_tokenizer(tokenizer):
    texts = [f"a{x}b{x}{x} 1{x} {x} " for x in map(chr, range(0x30000)) if not "\ud800" <= x <= "\udfff"]
    assert TokenCounter(PATH).count(texts) == lengths(tokenizer, texts)


def test_long_texts_are_cut_only_between_tokens(spark, tokenizer, monkeypatch):
    rng = random.Random(2)
    text = "".join(rng.choice(["word", " ", "\n", "  ", "12", "!?", "é", "'s"]) for _ in range(3000))
    monkeypatch.setattr("orderflow.llm.token_counts.BATCH", 50)
    found = count_tokens(frame(spark, [(1, text), (2, "b"), (3, text + "x" * 200)]), PATH).collect()
    assert [r.n_tokens for r in sorted(found)] == lengths(tokenizer, [text, "b", text + "x" * 200])
