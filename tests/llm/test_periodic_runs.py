import random

import pytest

from retail_lake.llm import periodic_runs
from retail_lake.llm.periodic_runs import collapse, word_runs
from tests.llm.corpus import documents, odd_texts


def plain_runs(words, least):
    """Every stretch with every period, tried one by one; of equal stretches the smallest period stays."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                if end - start >= max(least, 2 * period):
                    found.setdefault((start, end), period)
                start = end - period + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def periodic(rng, size, vocabulary):
    words = [b"%d" % rng.randrange(vocabulary) for _ in range(size)]
    for _ in range(rng.randrange(4) if size else 0):
        start, end, period = rng.randrange(size), rng.randrange(size), rng.randint(1, 1 + size // 3)
        for i in range(start, end):
            words[i] = words[start + (i - start) % period]
    return words


@pytest.mark.parametrize("least", [2, 12])
def test_runs_are_those_of_a_plain_search(least):
    rng = random.Random(least)
    for _ in range(1500):
        words = periodic(rng, rng.randrange(90), rng.randint(1, 4))
        assert word_runs(words, least) == plain_runs(words, least)


def test_long_texts_take_time_in_proportion():
    assert word_runs([b"a"] * 100_000) == [(0, 100_000, 1)]
    assert word_runs([b"%d" % (i % 30_000) for i in range(100_000)]) == [(0, 100_000, 30_000)]


def test_collapsing_keeps_one_period():
    words = b"x a b a b a b y y y z".split()
    assert collapse(words, [(1, 6, 2), (7, 3, 1)]) == b"x a b y z"
    assert collapse([], []) == b""


def test_summary_of_documents(spark):
    rng = random.Random(9)
    texts = {i: b" ".join(periodic(rng, 80, 3)).decode() for i in range(200)}
    for row in periodic_runs.longest_run(periodic_runs.with_runs(documents(spark, texts))).collect():
        runs = plain_runs(texts[row["doc_id"]].encode().split(), 12)
        assert [tuple(run) for run in row["runs"]] == runs
        longest = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=(None,) * 3)
        assert (row["start"], row["length"], row["period"]) == longest


def test_odd_rows_and_empty_tables(spark):
    rows = periodic_runs.run_summary(documents(spark, odd_texts())).collect()
    assert len(rows) == len(odd_texts())
    assert [r["n_runs"] for r in rows if r["doc_id"] in (1, 2, 3)] == [0, 0, 0]
    assert periodic_runs.run_summary(documents(spark, {})).count() == 0
