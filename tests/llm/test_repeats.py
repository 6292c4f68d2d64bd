import random

import numpy as np
import pytest

from retail_lake.llm import passage_dedup, repeats, suffix_dedup
from tests.llm.corpus import documents, odd_texts, prose


def without_repeats(texts, window, split):
    """Units of each text that stay, by remembering every window."""
    seen, kept = set(), {}
    for doc_id in sorted(texts):
        units = split((texts[doc_id] or "").encode())
        gone = np.zeros(len(units), bool)
        for i in range(len(units) - window + 1):
            key = units[i:i + window] if isinstance(units, bytes) else tuple(units[i:i + window])
            gone[i:i + window] |= key in seen
            seen.add(key)
        kept[doc_id] = [unit for unit, out in zip(units, gone) if not out]
    return kept


def corpus(seed):
    """Texts with shared passages in different surroundings, copies, edited copies and loops."""
    rng = random.Random(seed)
    passages = [prose(rng, n) for n in (15, 19, 20, 21, 30, 60)]
    texts = {i: " ".join(p for _ in range(6) for p in (prose(rng, rng.randint(0, 12), 9999), rng.choice(passages)))
             for i in rng.sample(range(10_000), 60)}
    some = list(texts)
    texts |= {20_000 + i: texts[i] for i in some[:5]}
    texts |= {30_000 + i: texts[i].replace("w1 ", "w2 ") for i in some[5:20]}
    return texts | {40_000: "loop " * 300, 40_001: "a b c " * 100}


@pytest.mark.parametrize("chunk", [1 << 19, 700])
def test_repeated_strings_go(spark, monkeypatch, chunk):
    monkeypatch.setattr(repeats, "CHUNK", chunk)
    texts = corpus(1)
    rows = suffix_dedup.remove_repeated_bytes(documents(spark, texts).repartition(5)).collect()
    want = without_repeats(texts, 100, bytes)
    assert {r["doc_id"]: bytes(r["kept"]) for r in rows} == {i: bytes(kept) for i, kept in want.items()}
    assert all(r["n_bytes"] - r["n_removed"] == len(r["kept"]) for r in rows)


@pytest.mark.parametrize("chunk", [1 << 19, 150])
def test_repeated_passages_go(spark, monkeypatch, chunk):
    monkeypatch.setattr(repeats, "CHUNK", chunk)
    texts = corpus(2)
    rows = passage_dedup.remove_repeated_passages(documents(spark, texts).repartition(5)).collect()
    want = without_repeats(texts, 20, bytes.split)
    assert {r["doc_id"]: r["kept"] for r in rows} == {i: b" ".join(kept).decode() for i, kept in want.items()}


def test_no_task_compares_all_texts_around_a_common_phrase(spark, monkeypatch):
    monkeypatch.setattr(repeats, "MANY", 20)
    rng = random.Random(6)
    footer = prose(rng, 25, 9999)
    texts = {i: " ".join([prose(rng, 40, 9999), footer, prose(rng, 40, 9999)]) for i in range(150)} | corpus(7)
    whole = repeats.with_repeats

    def checked(docs, units, deal, find):
        def few(pieces):
            assert max(map(pieces.gram.count, set(pieces.gram)), default=0) <= 20
            return find(pieces)
        return whole(docs, units, deal, few)

    monkeypatch.setattr(repeats, "with_repeats", checked)
    docs = documents(spark, texts).repartition(5)
    strings = {r["doc_id"]: bytes(r["kept"]) for r in suffix_dedup.remove_repeated_bytes(docs).collect()}
    assert strings == {i: bytes(kept) for i, kept in without_repeats(texts, 100, bytes).items()}
    passages = {r["doc_id"]: r["kept"].encode() for r in passage_dedup.remove_repeated_passages(docs).collect()}
    assert passages == {i: b" ".join(kept) for i, kept in without_repeats(texts, 20, bytes.split).items()}


def test_automaton_gives_matching_statistics():
    rng = random.Random(3)
    for _ in range(30):
        known = [[rng.choice(b"ab") for _ in range(rng.randint(0, 20))] for _ in range(4)]
        automaton = passage_dedup.SuffixAutomaton()
        for text in known:
            automaton.add(text)
        text = [rng.choice(b"abc") for _ in range(40)]
        inside = lambda part: any(bytes(part) in bytes(k) for k in known)
        want = [max(n for n in range(i + 1) if inside(text[i - n:i])) for i in range(1, 41)]
        assert list(automaton.matches(text)) == want


def test_rows_with_one_id_or_none_are_told_apart(spark):
    rng = random.Random(4)
    long, others = prose(rng, 80, 9999), [prose(rng, n, 9999) for n in (60, 200, 90)]
    looped = prose(rng, 40, 9999)
    rows = [(1, long), (1, long), *((None, text) for text in others), (None, f"{looped} {looped}")]
    for remove, size in ((suffix_dedup.remove_repeated_bytes, lambda text: len(text.encode())),
                         (passage_dedup.remove_repeated_passages, lambda text: len(text.split()))):
        got = [(r["text"], r["n_removed"]) for r in remove(documents(spark, rows).repartition(3)).collect()]
        assert sorted(n for text, n in got if text == long) == [0, size(long)]
        assert sorted(n for text, n in got if text in others) == [0, 0, 0]
        assert [n for text, n in got if text == rows[-1][1]] == [size(looped)]


def test_odd_rows_and_empty_tables(spark):
    for remove in (suffix_dedup.remove_repeated_bytes, passage_dedup.remove_repeated_passages):
        rows = remove(documents(spark, odd_texts())).collect()
        assert len(rows) == len(odd_texts())
        assert {r["doc_id"]: r["n_removed"] for r in rows if r["doc_id"] != 4} == dict.fromkeys([1, 2, 3, 5, 6, 7, None], 0)
        assert remove(documents(spark, {})).count() == 0
