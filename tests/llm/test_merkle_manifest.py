"""The dataset manifest against a plain tree of hashes."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetflow.llm import merkle_manifest

COLUMNS = ["doc_id", "source", "text"]


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]])


def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    steps, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            first = place // 3 * 3
            steps[i].append(("".join(nodes[first:place]), "".join(nodes[place + 1 : first + 3])))
            at[i] = place // 3
        nodes = [digest(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], steps


def plain_proofs(rows: list[tuple]) -> list[tuple]:
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for name in names:
        kept = sorted(((r[0], leaf(r)) for r in groups[name]), key=lambda x: (x[0] is not None, x[0] or 0, x[1]))
        trees.append((kept, *plain_tree([x[1] for x in kept])))
    root, last = plain_tree([t[1] for t in trees])
    return [
        (name, key, own, subroot, root, path + top)
        for name, (kept, subroot, steps), top in zip(names, trees, last)
        for (key, own), path in zip(kept, steps)
    ]


@pytest.fixture(scope="module")
def rows():
    # Made up: one source with most rows, one with a single row, nulls, a repeated row, a repeated id, a long text.
    rows = [(i, "hot", f"text {i}\n", "x") for i in range(100)] + [(i, "é", "é ü\n", "x") for i in range(200, 207)]
    rows += [(300, "one", None, "x"), (301, None, "", "x"), (302, None, "long " * 50_000, None)]
    return rows + [(5, "hot", "text 5\n", "x"), (6, "hot", "another text\n", "x"), (None, "hot", "no id", "x")]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, source string, text string, leaf string")


@pytest.mark.parametrize("levels", [2, 7])
def test_proofs(documents, rows, levels, monkeypatch):
    monkeypatch.setattr(merkle_manifest, "SEGMENT_LEVELS", levels)
    monkeypatch.setattr(merkle_manifest, "SEGMENT", 3**levels)
    found = [(*r[:5], [tuple(s) for s in r.steps]) for r in merkle_manifest.proofs(documents, "source", "doc_id", COLUMNS).collect()]
    assert sorted(found, key=repr) == sorted(plain_proofs(rows), key=repr)


def test_places_follow_the_order_of_completion():
    for leaves in (1, 2, 3, 9, 10, 26, 100):
        ends = []
        for level in range(merkle_manifest.height(leaves) + 1):
            width = -(-leaves // 3**level)
            ends += [(min((i + 1) * 3**level, leaves), level, i) for i in range(width)]
        places = [int(merkle_manifest.log_place(level, np.array([i]), leaves)[0]) for _, level, i in sorted(ends)]
        assert places == list(range(len(ends)))


def test_changed_and_missing_rows_are_found(documents):
    proven = merkle_manifest.proofs(documents, "source", "doc_id", COLUMNS)
    changed = documents.where("doc_id is null or doc_id <> 50").withColumn(
        "text", F.when(F.col("doc_id") == 7, "other").otherwise(F.col("text"))
    )
    found = merkle_manifest.verify(changed, proven, "doc_id", COLUMNS).collect()
    assert len(found) == documents.count()
    assert {r.doc_id for r in found if not r.verified} == {7, 50}


def test_empty_and_single(documents):
    assert merkle_manifest.proofs(documents.limit(0), "source", "doc_id", COLUMNS).count() == 0
    only = merkle_manifest.proofs(documents.where("doc_id = 300"), "source", "doc_id", COLUMNS).first()
    assert only.leaf == only.subroot == only.root and only.steps == []
