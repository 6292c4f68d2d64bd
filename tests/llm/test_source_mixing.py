import pytest

from retail_lake.llm import mixing
from tests.llm.corpus import documents, odd_texts


def shares(sizes, weights, most):
    """Targets by handing out words round by round."""
    left, target, open_ = float(sum(sizes)), [0.0] * len(sizes), set(range(len(sizes)))
    while open_ and left > 1e-9:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if target[i] + unit * weights[i] >= most * sizes[i]}
        for i in full or open_:
            new = most * sizes[i] if full else target[i] + unit * weights[i]
            left -= new - target[i]
            target[i] = new
        if not full:
            break
        open_ -= full
        left, target = float(sum(sizes)) - sum(target[i] for i in range(len(sizes)) if i not in open_), \
            [0.0 if i in open_ else t for i, t in enumerate(target)]
    return target


def test_targets_follow_weights_and_limits(spark):
    sizes = {None: 50, "a": 3, "b": 900, "c": 40, "é": 7, "😀": 400, "Z": 0}
    rows = spark.createDataFrame([(s, n) for s, n in sizes.items()], "_source string, _size long")
    got = {r["_source"]: r["_target"] for r in mixing.source_targets(rows).collect()}
    order = ["Z", "a", "b", "c", "é", "😀", None]
    want = shares([sizes[s] for s in order], [5, 2, 1, 5, 2, 1, 5], 3)
    assert [got[s] for s in order] == pytest.approx(want)
    assert sum(got.values()) == pytest.approx(sum(sizes.values()))


def test_documents_are_taken_at_their_sources_rate(spark):
    texts = {i: "w " * (i % 7 + 1) for i in range(3000)}
    docs = documents(spark, texts, "big").union(documents(spark, {i + 9000: "x y" for i in range(300)}, "small"))
    mixed = mixing.mix_sources(docs).cache()
    rows = mixed.collect()
    assert sorted(rows) == sorted(mixing.mix_sources(docs.repartition(3)).collect())
    for source in ("big", "small"):
        own = [r for r in rows if r["source"] == source]
        assert sum(r["size"] * r["copies"] for r in own) == pytest.approx(own[0]["target"], rel=0.1)
        assert max(r["copies"] for r in own) <= 3
    assert mixing.repeated(mixed).count() == sum(r["copies"] for r in rows)


def test_sources_of_few_documents_come_near_their_targets(spark):
    # 12 sources of 15 documents each, some ten times as long as others.
    docs = documents(spark, {}, None)
    for source in range(12):
        docs = docs.union(documents(spark, {100 * source + i: "w " * (20 + 13 * i) for i in range(15)}, f"s{source:02}"))
    rows = mixing.mix_sources(docs).collect()
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        rate = own[0]["target"] / own[0]["source_size"]
        assert {r["copies"] for r in own} <= {int(rate), int(rate) + 1}
        assert sum(r["size"] * r["copies"] for r in own) == pytest.approx(own[0]["target"], rel=0.05)


def test_odd_rows_and_empty_tables(spark):
    docs = documents(spark, odd_texts(), None)
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == len(odd_texts())
    assert {r["doc_id"]: r["size"] for r in rows}[1] == 0
    assert mixing.mix_sources(docs.limit(0)).count() == 0
