"""A Merkle manifest of a dataset: one hash that vouches for every row, and for
each row the few hashes that prove it belongs to the whole.

Rows are leaves of one tree for each group (such as a source).  The groups' roots
are, in the order of their keys, the leaves of a last tree, whose root stands for
the dataset."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailplan.session import cut_lineage

ARITY = 3
BLOCK_DIGITS = 6
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# Sibling hashes on each level of a leaf's way to the root: those before and those after it.
PROOF = "array<struct<before:string,after:string>>"


def leaf_digest(*fields: str | Column) -> Column:
    """SHA-256 of a row: of each field ``-`` if it is null, else its length in bytes, ``:`` and its value."""
    values = [F.col(f).cast("string") if isinstance(f, str) else f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def fold(leaf: str | Column, proof: str | Column) -> Column:
    """The root that a leaf and its proof lead to."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def _ranked(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with their ``rank`` from 0 in their ``tree``, and the tree's ``size``.

    Rows are dealt to partitions by ranges of the order, numbered there, and moved
    up by what earlier partitions hold, so that no task needs a whole tree."""
    parts = max(1, int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    dealt = cut_lineage(nodes.repartitionByRange(parts, "tree", *order).withColumn("part", F.spark_partition_id()))
    counts = dealt.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(F.struct("tree").alias("key"), "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
                           F.sum("n").over(Window.partitionBy("tree")).alias("size"))
    local = F.row_number().over(Window.partitionBy("key", "part").orderBy(*order)) - 1
    return (dealt.withColumn("key", F.struct("tree")).withColumn("local", local).join(counts, ["key", "part"])
            .withColumn("rank", F.col("before") + F.col("local")).drop("key", "part", "local", "before"))


def _run(children: Column, applies: Column) -> Column:
    """The node above a run of children; where the tree has ended, the only child itself."""
    joined = F.array_join(F.transform(children, lambda c: c["node"]), "")
    return F.when(applies, F.sha2(joined, 256)).otherwise(children[0]["node"])


def _leaves(children: Column, applies: list[Column], above: Column) -> Column:
    """The leaves below ``children``, each with its proof up to the top of its block."""
    def descend(child: Column) -> Column:
        side = lambda keep: F.array_join(F.transform(F.filter(children, keep), lambda c: c["node"]), "")
        level = F.struct(side(lambda c: c["digit"] < child["digit"]).alias("before"),
                         side(lambda c: c["digit"] > child["digit"]).alias("after"))
        proof = F.when(applies[-1], F.concat(F.array(level), above)).otherwise(above)
        if len(applies) == 1:
            return F.array(F.struct(child["payload"].alias("payload"), proof.alias("proof")))
        return _leaves(child["payload"], applies[:-1], proof)
    return F.flatten(F.transform(children, descend))


def _trees(nodes: DataFrame, order: list[str], digits: int) -> DataFrame:
    """``nodes`` (tree, node, payload and the columns of ``order``) as (tree, payload, proof, top).

    A block is a stretch of 3^``digits`` ranks.  All rows of a block meet in one
    task.  Its rank digits are grouped away one after the other, the lowest first, each time
    nesting the runs of up to three children in the row of their parent.  One walk down the
    nested row then gives every leaf its proof.  The blocks' tops are leaves of
    the same kind of trees, with far fewer rows."""
    ranked = _ranked(nodes, order)
    digit = lambda i: (F.floor(F.col("rank") / F.lit(ARITY ** i)) % ARITY).cast("int")
    rows = ranked.select(F.struct("tree").alias("key"), "size", F.floor(F.col("rank") / F.lit(ARITY ** digits)).alias("block"),
                         *[digit(i).alias(f"d{i}") for i in range(digits)], "node", "payload")
    applies = [F.col("size") > ARITY ** i for i in range(digits)]
    for i in range(digits):
        kept = ["key", "block", "size", *[f"d{k}" for k in range(i + 1, digits)]]
        run = F.sort_array(F.collect_list(F.struct(F.col(f"d{i}").alias("digit"), "node", "payload")))
        rows = rows.groupBy(*kept).agg(run.alias("payload")).withColumn("node", _run(F.col("payload"), applies[i]))
    blocks = cut_lineage(rows.select("key.tree", "block", "size", "node", "payload"))
    leaves = _leaves(F.col("payload"), applies, F.array().cast(PROOF))
    if blocks.where("block > 0").isEmpty():
        return blocks.select("tree", F.col("node").alias("top"), F.explode(leaves).alias("leaf")).select("tree", "leaf.*", "top")
    tops = blocks.select("tree", "node", F.col("block").alias("payload"), "block")
    above = _trees(tops, ["block"], digits).select(
        F.struct("tree", F.col("payload").alias("block")).alias("place"), F.col("proof").alias("above"), "top")
    return (blocks.withColumn("place", F.struct("tree", "block")).join(above, "place")
            .select("tree", "above", "top", F.explode(leaves).alias("leaf"))
            .select("tree", "leaf.payload", F.concat("leaf.proof", "above").alias("proof"), "top"))


def merkle_manifest(rows: DataFrame, leaf: Column, group_col: str = "source", id_col: str = "doc_id",
                    carried: dict[str, Column] | None = None, digits: int = BLOCK_DIGITS) -> DataFrame:
    """(doc_id, source, leaf, proof, subroot, root, and the columns of ``carried``) for each row.

    In each group rows stand by id, nulls first; rows that share an id stand by
    leaf, so that the root does not depend on how the table is stored.  While a tree has more
    than one node, every three neighbours (at the end perhaps fewer) become the hash
    of their joined hashes; a lone leaf is its own root.  The groups'
    roots stand by key, null first.  ``fold`` takes a leaf and ``proof`` to
    ``root``.  An empty table has an empty manifest."""
    extra = {f"c{i}": c for i, c in enumerate((carried or {}).values())}
    hashed = rows.select(F.col(group_col).alias("tree"), F.col(id_col).alias("id"), leaf.alias("node"),
                         *[c.alias(name) for name, c in extra.items()])
    nodes = hashed.select("tree", "id", "node", F.struct("id", "node", *extra).alias("payload"))
    groups = cut_lineage(_trees(nodes, ["id", "node"], digits))
    tops = groups.select("tree", "top").distinct().select(
        F.lit(0).alias("tree"), F.struct("tree").alias("payload"), F.col("top").alias("node"), F.col("tree").alias("group"))
    last = _trees(tops, ["group"], digits).select(F.col("payload").alias("key"), F.col("proof").alias("above"), F.col("top").alias("root"))
    return groups.withColumn("key", F.struct("tree")).join(last, "key").select(
        F.col("payload.id").alias(id_col), F.col("tree").alias(group_col), F.col("payload.node").alias("leaf"),
        F.concat("proof", "above").alias("proof"), F.col("top").alias("subroot"), "root",
        *[F.col(f"payload.c{i}").alias(name) for i, name in enumerate(carried or {})])


def siblings_digest(proof: str | Column) -> Column:
    """SHA-256 of all sibling hashes of a proof, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), ""), 256)
