import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from retail_lake.llm import kernel_quality, quality_rules, statistics
from tests.llm.corpus import documents, odd_texts, prose


@given(st.lists(st.sampled_from(["a", "b", "éa", "#|", "\n", " \n", "\t", " ", "\x1c"]), max_size=60).map(" ".join))
def test_counts_match_their_definition(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    counts = dict(zip(statistics.COUNTS, statistics.count_text(text.encode())))
    assert counts["n_words"] == len(words)
    assert counts["word_chars"] == sum(map(len, words))
    assert counts["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
    assert counts["n_dup_lines"] == len(lines) - len(set(lines))
    assert counts["n_repeat_words"] == len({i + k for i, w in enumerate(windows) if w in often for k in range(3)})


def corpus(spark, n=600):
    """Prose, and the same with symbols or with lines repeated; one in three documents has no label."""
    rng, texts, labels = random.Random(3), {}, []
    for i in range(n):
        text, bad = prose(rng, rng.randint(60, 200)), i % 2
        if bad:
            text = text.replace(" ", "### ") if i % 4 == 1 else "\n".join([text[:200]] * 4)
        texts[i] = text
        if i % 3:
            labels.append((i, 1 - bad))
    return documents(spark, texts), spark.createDataFrame(labels, "doc_id long, quality int")


def test_both_models_tell_unlabelled_documents_apart(spark):
    docs, labels = corpus(spark)
    judged = quality_rules.apply_rules(docs, quality_rules.train(docs, labels)).collect()
    unseen = [r for r in judged if r["doc_id"] % 3 == 0]
    assert np.mean([r["kept"] == (r["doc_id"] % 2 == 0) for r in unseen]) > 0.95
    scored = kernel_quality.score_quality(docs, kernel_quality.train(docs, labels)).collect()
    unseen = [r for r in scored if r["doc_id"] % 3 == 0]
    assert np.mean([(r["score"] >= 0.5) == (r["doc_id"] % 2 == 0) for r in unseen]) > 0.95
    assert all(0 <= r["score"] <= 1 for r in scored)


def test_trees_keep_their_directions():
    rng = np.random.default_rng(4)
    x = rng.normal(size=(3000, 3))
    y = (np.sin(2 * x[:, 0]) + x[:, 1] + rng.normal(size=3000) > 0).astype(float)
    trees = quality_rules.fit_trees(x, y, np.array([1, 1, 0]))
    assert np.mean((trees.score(x) > 0) == y) > 0.7
    for feature in (0, 1):
        steps = np.repeat(x[:50], 40, axis=0)
        steps[:, feature] = np.tile(np.linspace(-3, 3, 40), 50)
        assert (np.diff(trees.score(steps).reshape(50, 40), axis=1) >= -1e-12).all()


def test_isotonic_curve_is_the_closest_one():
    raw, curve = kernel_quality.isotonic(np.array([1.0, 2, 3, 4, 5]), np.array([0.0, 1, 0, 1, 1]))
    assert (np.diff(curve) >= 0).all()
    assert np.interp([1, 2.5, 5], raw, curve) == pytest.approx([0, 0.5, 1])


@pytest.mark.parametrize("rows", [[], [(1, None)], [(5, 1)]])
def test_odd_rows_and_few_labels(spark, rows):
    docs, labels = documents(spark, odd_texts()), spark.createDataFrame(rows, "doc_id long, quality int")
    judged = quality_rules.apply_rules(docs, quality_rules.train(docs, labels)).collect()
    assert len(judged) == len(odd_texts())
    assert [r["kept"] for r in judged if r["doc_id"] in (1, 2, 3)] == [False] * 3
    classifier = kernel_quality.train(docs, labels)
    assert kernel_quality.score_quality(docs, classifier).filter("score between 0 and 1").count() == len(odd_texts())
    assert kernel_quality.score_quality(docs.limit(0), classifier).count() == 0
