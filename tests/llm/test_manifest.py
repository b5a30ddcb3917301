"""Manifest proofs against a plain Python tree."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from fareclock.llm import manifest


def digest(text):
    return sha256(text.encode()).hexdigest()


def levels(nodes):
    """All levels of a tree, leaves first."""
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest("".join(out[-1][i:i + 16])) for i in range(0, len(out[-1]), 16)])
    return out


def siblings(tree, rank):
    """What stands before and after a leaf's ancestors in their runs, leaf level first."""
    for level in tree[:-1]:
        run = rank // 16 * 16
        yield "".join(level[run:rank]), "".join(level[rank + 1:run + 16])
        rank //= 16


def expected(rows):
    """For (source, id, leaf): the root and each row's subroot and siblings."""
    sources = sorted({s for s, _, _ in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: levels([leaf for _, leaf in sorted(((i is not None, i or 0), leaf) for t, i, leaf in rows if t == s)]) for s in sources}
    top = levels([trees[s][-1][0] for s in sources])
    return top[-1][0], {s: trees[s][-1][0] for s in sources}, {
        (s, leaf): [*siblings(trees[s], trees[s][0].index(leaf)), *siblings(top, sources.index(s))] for s, _, leaf in rows}


@pytest.mark.parametrize("sizes", [
    {"a": 1}, {"a": 16, "b": 17}, {"a": 300, None: 3, "": 1, "é": 257, "z": 16}, {f"s{i}": i % 3 + 1 for i in range(20)}])
def test_proofs_equal_those_of_a_plain_tree(spark, sizes):
    rows = [(s, 10 * i + 1, digest(f"{s}/{i}")) for s, n in sizes.items() for i in range(n)]
    root, subroots, paths = expected(rows)
    df = spark.createDataFrame(rows[::-1], "source string, id long, leaf string").withColumn("extra", F.lit(7))
    got = manifest.prove_rows(df).withColumn("folded", manifest.fold_path(F.col("leaf"), F.col("path"))).withColumn(
        "proof", manifest.siblings_digest(F.col("path"))).collect()
    assert len(got) == len(rows)
    for r in got:
        want = paths[r.source, r.leaf]
        assert (r.root, r.folded, r.subroot, r.extra) == (root, root, subroots[r.source], 7)
        assert [(s.before, s.after) for s in r.path] == want
        assert r.proof == digest("".join(a + b for a, b in want))


def test_rows_without_ids_repeated_rows_and_empty_tables(spark):
    rows = [("a", None, digest("x")), ("a", None, digest("w")), ("a", 1, digest("y"))] + [("a", 2, digest("z"))] * 40
    df = spark.createDataFrame(rows, "source string, id long, leaf string")
    got = manifest.prove_rows(df).withColumn("folded", manifest.fold_path(F.col("leaf"), F.col("path"))).collect()
    assert len(got) == len(rows) and {r.folded for r in got} == {expected(rows)[0]}
    assert manifest.prove_rows(df.limit(0)).collect() == []


def test_row_digest_tells_nulls_and_lengths_apart(spark):
    df = spark.createDataFrame([(1, "é"), (1, None), (1, ""), (None, "-")], "a long, b string")
    got = [r[0] for r in df.select(manifest.row_digest(F.col("a"), F.col("b"))).collect()]
    assert got == [digest("1:12:é"), digest("1:1-"), digest("1:10:"), digest("-1:-")]
