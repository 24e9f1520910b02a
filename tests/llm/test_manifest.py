"""Merkle trees over documents against a plain tree in memory."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from plantaudit.llm import manifest
from plantaudit.llm.queries import received_rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree string, received string"


def digest(parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, source, lang, n_chars, text):
    return digest("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text))


def plain_tree(row):
    """The root, and for each leaf what stands before and after it on every level."""
    paths, at = [[] for _ in row], list(range(len(row)))
    while len(row) > 1:
        for i, p in enumerate(at):
            paths[i].append(("".join(row[p - p % 3:p]), "".join(row[p + 1:p - p % 3 + 3])))
            at[i] = p // 3
        row = [digest(row[i:i + 3]) for i in range(0, len(row), 3)]
    return row[0], paths


def test_received_rows_equal_a_plain_tree(spark):
    # Text changed on the way is made up for the test.
    rows = [(i, f"text\n{i}", "en", "big" if i % 3 else f"s{i % 7}", i, "x", f"text\n{i}" if i % 4 else f"text{i}") for i in range(300)]
    rows += [(1000, None, None, None, None, None, None), (1001, "", "", "", 0, None, "now text"), (1002, "漢", "é", "é", 1, None, "漢")]
    found = received_rows(spark.createDataFrame(rows, SCHEMA).repartition(7))
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]

    sources = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        own = sorted(r for r in rows if r[3] == source)
        trees.append((own, *plain_tree([leaf(r[0], source, r[2], r[4], r[1]) for r in own])))
    root, above = plain_tree([t[1] for t in trees])
    expected = []
    for (own, subroot, paths), top in zip(trees, above):
        for r, path in zip(own, paths):
            stored, folded = leaf(r[0], r[3], r[2], r[4], r[1]), leaf(r[0], r[3], r[2], r[4], r[6])
            for before, after in path + top:
                folded = digest([before, folded, after])
            expected.append((r[0], stored, subroot, root, digest(b + a for b, a in path + top), folded, r[1] == r[6]))
    assert sorted(map(tuple, found.collect())) == sorted(expected)


@pytest.mark.parametrize("height", [1, 2])
def test_low_blocks_change_nothing(spark, height):
    rows = spark.range(100).select(F.lit("s").alias("source"), F.struct("id").alias("item"), F.sha2(F.col("id").cast("string"), 256).alias("leaf"))
    rows = rows.union(rows.limit(20))  # repeated rows
    tall, low = (sorted(map(str, manifest.trace_rows(rows, h).collect())) for h in (manifest.HEIGHT, height))
    assert tall == low and len(low) == 120


def test_no_rows(spark):
    assert received_rows(spark.createDataFrame([], SCHEMA)).collect() == []


def test_places_are_a_permutation_with_subtrees_together():
    for levels in range(1, 8):
        places = [p for depth in range(levels) for p in manifest.places(levels, depth)]
        assert sorted(places) == list(range(manifest.tree_size(levels)))
    # Four levels: the upper two first, then each lower tree of two levels with its root at the front.
    assert manifest.places(4, 2) == [4 + 4 * i for i in range(9)]
    assert manifest.places(4, 3)[:4] == [5, 6, 7, 9]
