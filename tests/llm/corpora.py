"""Small made-up corpora for the tests, with copies, near copies, shared passages and odd texts."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession

SPACED = re.compile("[^\x20\x09-\x0d]+")
PLAIN = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
VOCABULARY = [a + b for a in ("ka", "lo", "mi", "né", "ou", "za", "ti") for b in ("r", "st", "Nd", "ß", "la")]


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def prose(rng: random.Random, n: int) -> str:
    return "".join(rng.choice(VOCABULARY) + rng.choice((" ", " ", " ", ", ", "\n", "  ")) for _ in range(n))


def corpus(seed: int = 1) -> list[tuple[int, str | None]]:
    rng = random.Random(seed)
    passage = prose(rng, 60)
    texts: list[str | None] = [prose(rng, rng.choice((3, 8, 12, 14, 40, 120, 300))) for _ in range(60)]
    for i in range(40):
        words = re.split("( )", texts[rng.randrange(60)] or "")
        for _ in range(rng.randrange(0, 4)):
            words[rng.randrange(len(words))] = rng.choice(VOCABULARY)
        texts.append("".join(words))
    texts += [f"{prose(rng, 30)}{passage}{prose(rng, rng.randrange(20))}" for _ in range(12)]
    texts += [None, "", " \n\t ", "ab", "ab", "x " * 400, "x " * 500, prose(rng, 9000), "　  \x00 \x7f", texts[5], texts[5]]
    ids = rng.sample(range(10_000), len(texts))
    return list(zip(ids, texts))


def frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """The rows as documents, with further columns whose names operators use too."""
    made = [(*row, "web", i, None) for i, row in enumerate(rows)]
    return spark.createDataFrame(made, "doc_id long, text string, source string, n_words int, key string").repartition(3)
