"""Fingerprint links and reply paths against plain versions, on small made-up rows."""

from __future__ import annotations

import random

import pytest

from squall.llm import chat, simhash
from squall.llm.common import stored
from squall.llm.components import components


def signed(mark: int) -> int:
    return mark - (1 << 64) if mark >> 63 else mark


@pytest.mark.parametrize("crowd", [0, 3, 64])
def test_links_join_all_pairs_at_two_bits_or_fewer(spark, crowd):
    pick = random.Random(1)
    centres = [pick.getrandbits(64) for _ in range(12)]
    marks = set(centres) | {0, 1 << 63, (1 << 63) | 1}
    for c in centres[:6]:  # near copies that differ in one half, in the other, or in both
        marks |= {c ^ sum({1 << pick.randrange(*side) for _ in range(n)}) for side in ((0, 32), (32, 64), (0, 64)) for n in (1, 2, 3) for _ in range(4)}
    group = {m: m for m in marks}
    for _ in marks:
        group = {m: min((group[n] for n in marks if (m ^ n).bit_count() <= 2), key=signed) for m in marks}
    table = spark.createDataFrame([(signed(m),) for m in marks], "fingerprint long")
    found = {r["node"]: r["component"] for r in components(simhash.links(table, crowd)).collect()}
    assert {signed(m): found.get(signed(m), signed(m)) for m in marks} == {signed(m): signed(g) for m, g in group.items()}


MESSAGE = "tree long, place long, parent long, role string, text string, score double, branch int"


def test_paths_equal_a_plain_walk_from_every_leaf(spark):
    pick = random.Random(4)
    rows = []
    for tree in (None, *range(6)):
        for place in range(1, 40):
            parent = pick.choice([None, 99, *range(1, place)]) if pick.random() < 0.3 else place - 1 or None
            rows.append((tree, place, parent, "user", f"t{place}", pick.choice([None, 0.0, 1.0, 2.0]), 5))
    rows += [(7, i, i - 1 or None, "user", "long", 1.0, 5) for i in range(1, 200)]  # one long conversation
    expected = set()
    for tree in {r[0] for r in rows}:
        own = {r[1]: r for r in rows if r[0] == tree}
        paths = []
        for leaf in own.keys() - {r[2] for r in own.values()}:
            path = [leaf]
            while own.get(path[-1], (0, 0, None))[2] is not None:
                path.append(own[path[-1]][2])
            if path[-1] in own:
                paths.append((sum(own[p][5] or 0.0 for p in path), leaf, path))
        for branch, (_, _, path) in enumerate(sorted(paths, reverse=True)[:2], 1):
            expected |= {(tree, branch, place) for place in path}
    found = chat.branch_paths(spark.createDataFrame(rows, MESSAGE), branches=2).collect()
    assert len(found) == len(expected) and {(r["tree"], r["branch"], r["place"]) for r in found} == expected


def test_no_messages_give_no_conversations(spark):
    assert chat.formatted(chat.branch_paths(spark.createDataFrame([], MESSAGE))).count() == 0


def test_each_stored_contraction_of_links_is_one_join(spark, monkeypatch):
    joins = []

    def counted(rows):
        joins.append(rows._jdf.queryExecution().optimizedPlan().toString().count("Join "))
        return stored(rows)

    monkeypatch.setattr("squall.llm.components.stored", counted)
    chain = spark.createDataFrame([(i, i + 1) for i in range(20)], "a long, b long")
    assert {(r["node"], r["component"]) for r in components(chain).collect()} == {(i, 0) for i in range(21)}
    assert max(joins) == 1
