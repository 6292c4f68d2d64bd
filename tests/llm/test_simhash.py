import random
import re

import numpy as np
import pytest
import xxhash

from retail_lake.llm import components, simhash
from tests.llm.corpus import documents, odd_texts, prose


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def smallest_reachable(links, nodes):
    """Smallest node reachable from each one, by walking all links."""
    label = dict.fromkeys(nodes)
    for start in sorted(nodes):
        stack = [start] if label[start] is None else []
        while stack:
            node = stack.pop()
            if label[node] is None:
                label[node] = start
                stack += links.get(node, ())
    return label


def test_fingerprints_follow_their_definition():
    rng = random.Random(1)
    for text in ["", " ", "One", "One TWO", "É Ä a b", *(prose(rng, n) for n in (3, 4, 50, 700))]:
        assert simhash.fingerprint(text.encode()) == plain_fingerprint(text)


@pytest.mark.parametrize("tile_rows", [4096, 7])
def test_all_close_fingerprints_are_connected(spark, monkeypatch, tile_rows):
    monkeypatch.setattr(simhash, "TILE_ROWS", tile_rows)
    rng = random.Random(2)
    prints = {rng.getrandbits(64) for _ in range(150)}
    for start in list(prints)[:30]:
        for _ in range(8):  # a walk away from the start, in steps of one to five bits
            start ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
            prints.add(start)
    signed = np.array(sorted(prints), np.uint64).view(np.int64).tolist()
    close = {a: [b for b in signed if a != b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 3] for a in signed}
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in signed], "print long"))
    got = dict.fromkeys(signed)
    got |= dict(components.connected_components(links).collect())
    want = smallest_reachable(close, signed)
    assert {p: c if c is not None else p for p, c in got.items()} == want


def test_components_of_long_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(500, i) for i in range(501, 700)] + [(7, 600), (None, 3), (4, 4)]
    links = spark.createDataFrame(chain + star, "a long, b long")
    got = dict(components.connected_components(links).collect())
    assert got == {i: 100 for i in range(101, 161)} | {i: 7 for i in range(500, 700)}


def test_copies_are_grouped_and_others_left_alone(spark):
    rng = random.Random(3)
    texts = {i: prose(rng, 300) for i in range(20)}
    copies = {100 + i: texts[i] + " end" for i in range(5)} | {200 + i: texts[i].replace("w", "W") for i in range(5)}
    rows = simhash.near_duplicates(documents(spark, texts | copies)).collect()
    groups = {r["doc_id"]: r["component_id"] for r in rows}
    assert all(groups[200 + i] == i for i in range(5))
    assert all(groups[i] == i for i in range(20))


def test_odd_rows_and_empty_tables(spark):
    rows = simhash.near_duplicates(documents(spark, odd_texts())).collect()
    groups = {r["doc_id"]: r["component_id"] for r in rows}
    assert len(rows) == len(odd_texts())
    assert (groups[2], groups[3], groups[6]) == (1, 1, 5)
    assert groups[None] is None
    assert simhash.near_duplicates(documents(spark, {})).count() == 0
