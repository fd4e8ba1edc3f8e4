from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from orderflow.llm.packing import pack, plan

from .corpora import corpus, frame

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_are_the_tokenizers_and_places_are_gapless(spark):
    rows = [*corpus(1), (-1, "it's <|endoftext|> don't!! İ Σας é, (x)'s 12.5.,"), (-2, "<|EndOfText|> A,b,"), (None, "a"), (-3, "b"), (-3, "b")]
    tokenizer = Tokenizer.from_file(PATH)
    expected = []
    for i, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        expected += [(i, n, at, len(ids[at : at + 2048]), zlib.crc32(ids[at : at + 2048].tobytes())) for n, at in enumerate(range(0, len(ids), 2048))]
    packed = pack(frame(spark, rows), PATH).collect()
    assert sorted(map(str, (tuple(r)[:5] for r in packed))) == sorted(map(str, expected))
    sequences = defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048


def test_plans_place_everything_in_few_sequences():
    rng = random.Random(1)
    for capacity in (2048, 2048, 2048, 60, 60, 10):
        counts = {rng.randrange(1, capacity + 1): rng.choice((1, 2, 3, 500)) for _ in range(rng.choice((1, 5, 400)))}
        placed, used = defaultdict(int), defaultdict(int)
        for length, first_rank, number, first, offset in plan(counts, capacity):
            assert first_rank == placed[length]
            placed[length] += number
            for s in range(first, first + number):
                assert used[s] == offset
                used[s] += length
                assert used[s] <= capacity
        assert placed == counts
        halves, thirds = (sum(n for length, n in counts.items() if k * length > capacity) for k in (2, 3))
        least = max(-(-sum(k * n for k, n in counts.items()) // capacity), halves, -(-thirds // 2))
        assert len(used) <= 1.25 * least + 1


def test_no_rows(spark):
    assert pack(frame(spark, []), PATH).count() == 0
