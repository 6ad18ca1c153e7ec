"""The Merkle manifest against a tree built level by level, on rows made up for the test."""

from __future__ import annotations

import pytest

from lakeferry.llm import manifest
from lakeferry.llm.manifest import Manifest, digest

SCHEMA = "id long, kind string, text string, tree string, digest string"
COLUMNS = ["id", "kind", "text"]


def plain_tree(nodes):
    """Root of a list of nodes, and each node's siblings level by level."""
    steps, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for own, i in zip(steps, at):
            first = i - i % 8
            own.append(("".join(nodes[first:i]), "".join(nodes[i + 1:first + 8])))
        at = [i // 8 for i in at]
        nodes = [digest("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0], steps


def leaf(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))


def expected(rows):
    kinds = sorted({r[1] for r in rows}, key=lambda k: (k is not None, (k or "").encode()))
    groups = [sorted((r for r in rows if r[1] == k), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for k in kinds]
    trees = [plain_tree([leaf(r) for r in g]) for g in groups]
    root, above = plain_tree([t[0] for t in trees])
    return root, sorted((str(r[0]), leaf(r), tree[0], digest("".join(b + a for b, a in [*own, *top])))
                        for g, tree, top in zip(groups, trees, above) for r, own in zip(g, tree[1]))


@pytest.mark.parametrize("size", [1, 7, 8, 9, 64, 65, 513, 4096])
def test_places_follow_from_sizes(size):
    items = [digest(str(i)) for i in range(size)]
    for top in {manifest.levels(size), manifest.HEIGHT}:
        log = manifest.append_nodes(items, top)
        found = manifest.Siblings(log, size, top)
        assert {manifest.fold(item, found.steps(i)) for i, item in enumerate(items)} == {log[-1]}
        places = [manifest.place(k, i, size, top) for k in range(top + 1) for i in range(-(-size // 8**k))]
        assert sorted(places) == list(range(len(log)))


@pytest.mark.parametrize("height", [1, 4])
def test_every_row_is_proved(spark, monkeypatch, height):
    monkeypatch.setattr(manifest, "HEIGHT", height)  # low builders need several rounds
    monkeypatch.setattr(manifest, "RUN", manifest.FAN**height)
    rows = [(i * 3 % 601, "a", f"Text {i}", "t", "d") for i in range(600)] + [(i, k, "é", None, None) for i, k in enumerate("bcdefghijk", 1000)]
    rows += [(2000, None, None, "t", None), (2001, "", "", "t", None), (2002, "a", None, "t", None)]
    rows += [(5000, "a", "twice", "t", "d")] * 2 + [(5000, "a", "other", "t", "d"), (None, "a", "no id", "t", "d"), (None, "a", "no id 2", "t", "d")]
    made = Manifest.scratch(spark).write(spark.createDataFrame(rows, SCHEMA), COLUMNS, "id", "kind")
    now = [(i, k, "changed" if i == 2001 else t, *more) for i, k, t, *more in rows if i != 1003] + [(7000, "a", "new", "t", "d")]
    got = made.audit(spark.createDataFrame(now, SCHEMA), COLUMNS, "id").collect()
    root, want = expected(rows)
    assert made.root() == root
    assert sorted((str(r.id), r.leaf, r.subroot, r.proof_sha256) for r in got if r.leaf) == want
    assert {r.id for r in got if not r.verified} == {1003, 2001, 7000}
    assert {r.id: (r.leaf is None, r.folded_root is None) for r in got if r.id in (1003, 2001, 7000)} == {
        1003: (False, True), 2001: (False, False), 7000: (True, True)}


def test_empty_table_has_no_root(spark):
    none = spark.createDataFrame([], SCHEMA)
    made = Manifest.scratch(spark).write(none, COLUMNS, "id", "kind")
    assert made.root() is None and made.audit(none, COLUMNS, "id").count() == 0
