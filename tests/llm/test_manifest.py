"""The Merkle manifest against a plain build of the same trees."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from transitflow.llm import joins, manifest


def H(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """Root and, per leaf, the siblings from the bottom up."""
    levels = [leaves]
    while len(levels[-1]) > 1:
        now = levels[-1]
        levels.append([H(*now[i:i + 3]) for i in range(0, len(now), 3)])
    proofs = []
    for i in range(len(leaves)):
        found = []
        for level in levels[:-1]:
            run = level[i - i % 3:i - i % 3 + 3]
            found += run[:i % 3] + run[i % 3 + 1:]
            i //= 3
        proofs.append(found)
    return levels[-1][0], proofs


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


@pytest.mark.parametrize("levels, broadcast", [(8, 200_000), (2, 0)])
def test_proofs_equal_plain_trees(spark, tmp_path, monkeypatch, levels, broadcast):
    """With whole trees in a section, and with sections of nine leaves and no broadcast."""
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast)
    sizes = {"a": 1, "b": 100, None: 28, "B": 10, "é": 9, "": 3, **{f"s{i}": 2 for i in range(12)}}
    rows = [(f"{i}", name, f"text\n{i}" if i % 7 else None) for name, n in sizes.items() for i in range(n)]
    rows = [(i * 7919 % 10007 if i else None, name, text) for i, (_, name, text) in enumerate(rows)] + [(5, "b", "same")] * 2
    df = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(5)
    df = df.withColumn("leaf", manifest.row_digest("doc_id", "source", "text")).drop("text").withColumn("Root", F.lit(1))
    manifest.write_manifest(df, "source", ["doc_id"], "leaf", f"{tmp_path}/m", levels)
    got = manifest.read_proofs(spark, f"{tmp_path}/m")
    got = got.select("*", manifest.proof_digest(F.col("proof")).alias("p"), manifest.fold_proof(F.col("leaf"), F.col("proof")).alias("up"),
                     manifest.fold_proof(F.sha2(F.col("leaf"), 256), F.col("proof")).alias("other")).collect()

    trees = defaultdict(list)
    for doc_id, source, text in rows:
        trees[source].append(((doc_id is not None, doc_id or 0), H(field(doc_id), field(source), field(text))))
    names = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    built = {s: plain_tree([leaf for _, leaf in sorted(trees[s])]) for s in names}
    root, above = plain_tree([built[s][0] for s in names])
    want = sorted((leaf, built[s][0], root, H(*proof, *above[k])) for k, s in enumerate(names)
                  for (_, leaf), proof in zip(sorted(trees[s]), built[s][1]))
    assert sorted((r.leaf, r.subroot, r.root, r.p) for r in got) == want
    assert all(r.up == root != r.other for r in got)


def test_no_rows_and_one_row(spark, tmp_path):
    df = spark.createDataFrame([(None, None, "x")], "doc_id long, source string, leaf string")
    for name, rows, n in (("none", df.limit(0), 0), ("one", df, 1)):
        manifest.write_manifest(rows, "source", ["doc_id"], "leaf", f"{tmp_path}/{name}")
        assert [(r.subroot, r.root, r.proof) for r in manifest.read_proofs(spark, f"{tmp_path}/{name}").collect()] == [("x", "x", "")] * n


def test_places_follow_completion_order():
    for leaves in range(1, 100):
        for levels in (manifest.levels_above(leaves), 7):
            level = [f"{i:064}" for i in range(leaves)]
            log = manifest.complete_nodes(level, levels)
            for up in range(levels + 1):
                assert [log[manifest.node_place(up, i, leaves, levels)] for i in range(len(level))] == level
                level = [H(*level[i:i + 3]) for i in range(0, len(level), 3)]
