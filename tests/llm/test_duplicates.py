import random

import numpy as np
import pytest
from corpus_rows import docs

from msgtally.llm import golomb
from msgtally.llm.components import component_labels
from msgtally.llm.exact_duplicates import drop_exact_duplicates, exact_duplicate_groups
from msgtally.llm.near_duplicates import (close_fingerprints, covering_masks, drop_near_duplicates, near_duplicate_groups,
                                          simhash)

__all__ = ["docs"]
LONG = " ".join(f"word{i}" for i in range(20_000))


def rooted(nodes, edges):
    """Smallest member of each node's component, by plain union."""
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for a, b in edges:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("bits", [1, 8, 48, 64])
@pytest.mark.parametrize("n", [0, 1, 2, 3000])
def test_golomb_round_trip(bits, n):
    draw = np.random.default_rng(1)
    values = np.unique(draw.integers(0, 2 ** bits - 1, n, dtype=np.uint64, endpoint=True))
    assert np.array_equal(golomb.decode(golomb.encode(values)), values)


@pytest.mark.parametrize("fingerprint_bits", [4, 48])  # four bits: nearly every text is a suspect
def test_exact_groups_match_brute_force(docs, fingerprint_bits):
    pick = random.Random(2)
    texts = ["", None, "a", "A", "É", "é", "a ", LONG, LONG.upper(), *(f"text {k}" for k in range(40))]
    rows = [(i, pick.choice(texts)) for i in range(400)]
    got = {r.doc_id: r for r in exact_duplicate_groups(docs(rows), fingerprint_bits=fingerprint_bits).collect()}
    groups = {}
    for i, t in rows:
        groups.setdefault((t or "").encode().lower(), []).append(i)
    assert len(got) == len(rows)
    for ids in groups.values():
        for i in ids:
            assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(ids), len(ids), i == max(ids))


def test_more_rows_get_more_owners(docs, monkeypatch):
    monkeypatch.setattr("msgtally.llm.exact_duplicates.OWNER_ROWS", 10)
    got = exact_duplicate_groups(docs([(i, f"text {i % 150}") for i in range(300)])).collect()
    assert all(r.keep_id == r.doc_id % 150 + 150 and r.group_size == 2 for r in got)


def test_dropping_equal_texts_keeps_columns_and_odd_rows(docs):
    rows = [(1, "x"), (2, "X"), (3, "y"), (3, "y"), (None, "x"), (4, None), (5, "")]
    table = docs(rows)
    left = drop_exact_duplicates(table)
    assert left.columns == table.columns
    assert sorted((r.doc_id or -1, r.text) for r in left.collect()) == [(-1, "x"), (2, "X"), (3, "y"), (5, "")]


def test_every_pair_within_the_radius_shares_a_masked_value():
    for radius in (0, 1, 2, 3):
        masks = covering_masks(radius)
        pick = random.Random(3)
        for _ in range(300):
            flips = sum(1 << b for b in pick.sample(range(64), radius))
            assert any(m & flips == 0 for m in masks)


@pytest.mark.parametrize("max_bits", [0, 1, 2])
def test_links_connect_what_brute_force_connects(spark, max_bits):
    pick = random.Random(4)
    values = set()
    for _ in range(12):
        value = pick.getrandbits(64)
        for _ in range(12):
            value ^= sum(1 << b for b in pick.sample(range(64), pick.choice([1, 2, 3])))
            values.add(value - (1 << 64) if value >> 63 else value)
    edges = close_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long"), max_bits).collect()
    close = [(a, b) for a in values for b in values if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= max_bits]
    assert rooted(values, [(e.a, e.b) for e in edges]) == rooted(values, close)


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(200)] + [(1000, i) for i in range(1001, 1100)] + [(5000, 5000), (7, 7), (3, 2)]
    got = {r.node: r.label for r in component_labels(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert len(got) == 201 + 100
    assert len({got[i] for i in range(201)}) == 1 and len({got[i] for i in range(1000, 1100)}) == 1
    assert got[0] != got[1000]


def test_near_duplicate_groups_on_odd_rows(docs):
    rows = [(5, LONG), (3, LONG + " more"), (9, ""), (8, None), (7, " \t\n"), (6, "one"), (4, "ONE"), (None, "one"), (2, "two words")]
    got = {r.doc_id: r for r in near_duplicate_groups(docs(rows)).collect()}
    assert got[5].component_id == got[3].component_id == 3
    assert got[9].component_id == got[8].component_id == got[7].component_id == 7
    assert got[9].fingerprint == "0" * 16
    assert got[6].component_id == got[4].component_id == got[None].component_id == 4
    assert got[2].fingerprint == f"{simhash(b'two words'):016x}"
    assert {r.doc_id for r in drop_near_duplicates(docs(rows)).collect()} == {3, 7, 4, 2, None}


def test_empty_tables(docs):
    none = docs([])
    assert exact_duplicate_groups(none).count() == near_duplicate_groups(none).count() == 0
    assert drop_exact_duplicates(none).count() == drop_near_duplicates(none).count() == 0
