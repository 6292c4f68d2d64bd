import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from retail_lake.llm import packing
from tests.llm.corpus import documents, odd_texts, prose


@pytest.fixture(scope="module")
def tokenizer_json():
    return packing.read_tokenizer(os.environ["TOKENIZER_DIR"])


def check_round_trip(rows, texts, tokenizer_json, window):
    """Every id of every document lies in one piece, and sequences have no gaps."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r["ids"]) == 4 * r["length"]
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for doc_id, text in texts.items():
        own = sorted(pieces[doc_id], key=lambda r: r["start"])
        ids = np.frombuffer(b"".join(bytes(r["ids"]) for r in own), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert [r["start"] for r in own] == np.cumsum([0, *(r["length"] for r in own)])[:-1].tolist()
        assert {r["doc_tokens"] for r in own} == {len(ids)}
    for places in sequences.values():
        places.sort()
        assert [p for p, _ in places] == np.cumsum([0, *(n for _, n in places)])[:-1].tolist()
        assert sum(n for _, n in places) <= window
    return [sum(n for _, n in places) for places in sequences.values()]


@pytest.mark.parametrize("max_open", [4096, 20])
def test_every_token_is_packed_once_with_little_padding(spark, tokenizer_json, monkeypatch, max_open):
    monkeypatch.setattr(packing.Packer.__init__, "__defaults__", (max_open,))
    rng = random.Random(1)
    texts = {i: prose(rng, int(2 ** rng.uniform(0, 9))) for i in range(400)}
    docs = documents(spark, texts).coalesce(1)
    fills = check_round_trip(packing.pack(docs, tokenizer_json, window=256).collect(), texts, tokenizer_json, 256)
    assert sum(fills) > 0.97 * 256 * len(fills)


def test_levels_stay_even():
    """The chosen level gives the smallest sum of squares of all that fit."""
    rng, packer = random.Random(2), packing.Packer(16)
    for _ in range(500):
        size = rng.randint(1, 16)
        level = packer.level_for(size)

        def squares(at):
            counts = packer.counts.copy()
            counts[at] -= at > 0
            counts[at + size] += at + size < 16
            return int((counts ** 2).sum())

        fitting = [at for at in range(16 - size + 1) if at == 0 or packer.counts[at]]
        assert squares(level) == min(map(squares, fitting))
        list(packer.add(packing.Piece(0, size, 0, b"\0" * 4 * size)))


def test_odd_rows_and_empty_tables(spark, tokenizer_json):
    texts = [(i, t) for i, t in odd_texts() if i != 6]
    rows = packing.pack(documents(spark, texts), tokenizer_json).collect()
    check_round_trip(rows, dict(texts), tokenizer_json, 2048)
    twice = packing.pack(documents(spark, [(6, "a b"), (6, "a b")]), tokenizer_json).collect()
    assert sum(r["length"] for r in twice) == 6
    assert packing.pack(documents(spark, {}), tokenizer_json).count() == 0
