"""A Merkle manifest: one digest that stands for a whole dataset, and a short proof for every row.

Rows are the leaves of one tree per group, such as a source; the roots of those trees are the
leaves of one last tree. Every three neighbouring nodes have a common parent, the last run of
a level may be shorter.

The tree is an append log. A builder takes an aligned section of 3^8 leaves and writes its
nodes in the order in which they are complete, so a parent follows its last child. The place of
any node in that log follows from the sizes of the subtrees before it, with no index. The
tops of the sections are the leaves of the next tier, built the same way, so no task ever
holds more than one section, however large a group is. A proof is read off the
log from the last tier down.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from transitflow.llm.joins import join_groups
from transitflow.operators.ordering import global_position

ARITY = 3
SECTION_LEVELS = 8  # levels above the leaves of a section
DIGEST = 64  # hex digits
ROOTS = -1  # number of the tree whose leaves are the groups' roots


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 in hex over the columns: each as its length in bytes, a colon and its text, or ``-`` for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _parent(children: list[str]) -> str:
    return sha256("".join(children).encode()).hexdigest()


def levels_above(leaves: int) -> int:
    """Levels above the leaves of a whole tree, which ends where a single node is left."""
    level = 0
    while ARITY ** level < leaves:
        level += 1
    return level


def complete_nodes(leaves: list[str], levels: int) -> list[str]:
    """All nodes of a section in the order of their completion."""
    log: list[str] = []
    runs: list[list[str]] = [[] for _ in range(levels + 1)]

    def add(node: str, level: int) -> None:
        log.append(node)
        runs[level].append(node)

    for leaf in leaves:
        add(leaf, 0)
        level = 0
        while level < levels and len(runs[level]) == ARITY:
            run, runs[level] = runs[level], []
            level += 1
            add(_parent(run), level)
    for level in range(levels):
        if runs[level]:
            add(_parent(runs[level]), level + 1)
    return log


def node_place(level: int, index: int, leaves: int, levels: int) -> int:
    """Place in the log of the ``index``-th node of a level, in a section of so many leaves.

    Before it stand the nodes of its own and lower levels that cover no later leaf, and those
    of higher levels that end before its own last leaf.
    """
    end = min((index + 1) * ARITY ** level, leaves)
    up_to = lambda i: -(-end // ARITY ** i) if end == leaves else end // ARITY ** i
    return sum(map(up_to, range(level + 1))) + sum((end - 1) // ARITY ** i for i in range(level + 1, levels + 1)) - 1


def section_proofs(log: str, leaves: int, levels: int, above: str) -> list[str]:
    """The proof of every leaf of a section, given the proof of its top."""
    proofs = [above]
    for level in reversed(range(levels)):
        width = -(-leaves // ARITY ** level)
        at = [DIGEST * node_place(level, i, leaves, levels) for i in range(width)]
        nodes = [log[p:p + DIGEST] for p in at]
        steps = (f"{i % ARITY}{''.join(nodes[i - i % ARITY:i])}{''.join(nodes[i + 1:i - i % ARITY + ARITY])}" for i in range(width))
        proofs = [f"{step} {proofs[i // ARITY]}" for i, step in enumerate(steps)]
    return proofs


def _build_section(levels: int):
    """A function that writes the log of one section; the first one of a tree has no more levels than it needs."""

    def build(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        tree, block = (k.as_py() for k in key)
        height = levels if block else levels_above(len(rows))
        log = complete_nodes(rows["digest"].to_pylist(), height)
        held = pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows["row"].combine_chunks())
        return pa.table([[tree], [block], rows["place"].slice(0, 1), pa.array([height], pa.int32()), [log[-1]], ["".join(log)], held],
                        ["tree", "block", "first", "levels", "top", "log", "rows"])

    return build


def _read_section(key: tuple, sections: pa.Table) -> pa.Table:
    rows = sections["rows"].combine_chunks().flatten()
    section, size = sections.drop(["rows"]).to_pylist()[0], len(rows)
    proofs = section_proofs(section["log"], size, section["levels"], section["proof"])
    places = range(section["first"], section["first"] + size)
    return pa.table([[section["tree"]] * size, pa.array(places, pa.int64()), pa.array(proofs), pa.array([section["subroot"]] * size, pa.string()), rows],
                    ["tree", "place", "proof", "subroot", "row"])


def _fields(**types) -> list[StructField]:
    return [StructField(name, kind) for name, kind in types.items()]


def write_manifest(rows: DataFrame, group: str, order: list[str], digest: str, path: str, section_levels: int = SECTION_LEVELS) -> None:
    """Write the append log of all trees to ``path``, which must not exist yet.

    Each group's leaves are its rows' digests in the order of ``order``, then of the digests; nulls
    come first and a null group is a group. Rows alike in all of that are interchangeable and each
    is a leaf. The log also keeps the rows, all columns included, so leave long texts out. No rows
    give an empty log.
    """
    col = lambda c: F.col(f"`{c}`")
    leaves = rows.select(col(group).alias("name"), F.struct(*map(col, order)).alias("at"), col(digest).alias("digest"), F.struct(*map(col, rows.columns)).alias("row"))
    leaves = global_position(leaves, [F.col("name"), F.col("at"), F.col("digest")])
    groups = global_position(leaves.groupBy("name").agg(F.min("position").alias("first")), [F.col("name")], "number")
    placed = join_groups(leaves, groups, ["name"], F.col("position"))
    nodes = placed.select((F.col("number") - 1).alias("tree"), (F.col("position") - F.col("first")).alias("place"), "digest", "row")
    kind = StructType(_fields(tree=LongType(), block=LongType(), first=LongType(), levels=IntegerType(), top=StringType(), log=StringType(),
                              rows=ArrayType(nodes.schema["row"].dataType)))
    tier = 0
    while True:
        built = nodes.withColumn("block", F.expr(f"place div {ARITY ** section_levels}")).groupBy("tree", "block").applyInArrow(_build_section(section_levels), kind)
        built.write.parquet(f"{path}/tier={tier}")
        sections = rows.sparkSession.read.schema(kind).parquet(f"{path}/tier={tier}")
        last = sections.agg(F.max("block").alias("block"), F.min("tree").alias("tree")).first()
        if last.block is None or (last.block == 0 and last.tree == ROOTS):
            return
        up = [F.lit(ROOTS).cast("long").alias("tree"), F.col("tree").alias("place")] if last.block == 0 else ["tree", F.col("block").alias("place")]
        nodes = sections.select(*up, F.col("top").alias("digest"), F.lit(None).cast(kind["rows"].dataType.elementType).alias("row"))
        tier += 1


def read_proofs(spark: SparkSession, path: str) -> DataFrame:
    """Every row of the manifest with its group's ``subroot``, the ``root`` of all and its ``proof``.

    A proof has one word per level, from the leaf up: the node's place in its run, then the
    digests of the others in the run. Input columns with the added names are replaced.
    """
    log = spark.read.parquet(path)
    tiers = log.groupBy("tier").agg(F.min("tree").alias("tree"), F.max("top").alias("top")).orderBy("tier").collect()
    kind = StructType(_fields(tree=LongType(), place=LongType(), proof=StringType(), subroot=StringType(), row=log.schema["rows"].dataType.elementType))
    above, below_roots = None, False
    for tier in reversed(tiers):
        sections = log.filter(F.col("tier") == tier.tier).drop("tier")
        if above is None:  # the last tier is one section, whose top is the root
            sections = sections.withColumns({"proof": F.lit(""), "subroot": F.lit(None).cast("string")})
        elif below_roots and tier.tree != ROOTS:
            sections = sections.join(above.select(F.col("place").alias("tree"), "proof"), "tree").withColumn("subroot", F.col("top"))
        else:
            sections = sections.join(above.select("tree", F.col("place").alias("block"), "proof", "subroot"), ["tree", "block"])
        above = sections.groupBy("tree", "block").applyInArrow(_read_section, kind)
        below_roots = tier.tree == ROOTS
    if above is None:
        above = spark.createDataFrame([], kind)
    taken = [F.col(f"row.`{c}`") for c in kind["row"].dataType.names if c.lower() not in ("subroot", "root", "proof")]
    return above.select(*taken, "subroot", F.lit(tiers[-1].top if tiers else None).cast("string").alias("root"), F.rtrim("proof").alias("proof"))


def _steps(proof: Column) -> Column:
    return F.array_remove(F.split(proof, " "), "")


def fold_proof(digest: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its proof lead to; it is the dataset's root only if the row is unchanged."""
    place = lambda step: F.substring(step, 1, 1).cast("int") * DIGEST
    return F.aggregate(_steps(proof), digest, lambda node, step: F.sha2(
        F.concat(F.substr(step, F.lit(2), place(step)), node, F.substr(step, place(step) + 2)), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 in hex over the digests of a proof."""
    return F.sha2(F.array_join(F.transform(_steps(proof), lambda step: F.substr(step, F.lit(2))), ""), 256)
