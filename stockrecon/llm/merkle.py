"""Merkle manifest of a dataset: one root over all rows, and for every row the proof that it belongs to it.

Leaves are numbered within their group and gathered in aligned blocks of 256. A block
keeps a level of the tree as one string of 64 hex digits a node, so that parents are
hashes of fixed-width substrings, and the siblings of a node are the substrings beside
it. The hashes of the blocks are the leaves of the next step, until one is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import packed, small_side, stored

#: Nodes that are hashed into one parent.
FAN_OUT = 16
#: Leaves of a block: two levels of the tree.
BLOCK = FAN_OUT * FAN_OUT

_DIGITS = 64
_PATH = "array<struct<before: string, after: string>>"


def digest(*values: Column) -> Column:
    """SHA-256, as lowercase hex, of every value as its length in bytes, a colon and itself; null is a dash."""
    fields = []
    for value in values:
        text = value.cast("string")
        fields.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*fields), 256)


def _numbered(leaves: DataFrame) -> DataFrame:
    """Add `place`, from 0 without gaps in the order of `rank` and `digest` in each tree, and the tree's `size`.

    Rows are sorted by range, so a tree with most of the rows is spread over many tasks.
    """
    order = ["tree", "rank", "digest"]
    sorted_rows = stored(
        stored(leaves).repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("serial", F.monotonically_increasing_id()).withColumn("part", F.shiftright("serial", 33)))
    parts = sorted_rows.groupBy("tree", "part").agg(F.min("serial").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(
        "tree", "part", F.sum("rows").over(tree).alias("size"),
        (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return (sorted_rows.join(small_side(starts), ["tree", "part"])
            .select("tree", (F.col("serial") + F.col("shift")).alias("place"), "size", "digest", "row"))


def _nodes(level: str, first: str, count: str) -> str:
    return f"substring({level}, cast({_DIGITS} * ({first}) + 1 as int), cast({_DIGITS} * ({count}) as int))"


def _siblings(level: str, count: str, node: str) -> str:
    """What stands before and after a node in its run of one level."""
    start = f"({node} - {node} % {FAN_OUT})"
    end = f"least({start} + {FAN_OUT}, {count})"
    return (f"named_struct('before', {_nodes(level, start, f'{node} - {start}')}, "
            f"'after', {_nodes(level, f'{node} + 1', f'{end} - {node} - 1')})")


def _blocks(nodes: DataFrame) -> DataFrame:
    """One row per block: its members in order, its levels as strings, and the hash that stands for it."""
    members = F.array_sort(F.collect_list(F.struct("place", "digest", "row")),
                           lambda one, other: (one["place"] - other["place"]).cast("int"))
    runs = f"sequence(0, cast(ceil(size(members) / {FAN_OUT}) as int) - 1)"
    return (
        nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block"))
        .agg(F.first("size").alias("size"), members.alias("members"))
        .withColumn("level", F.expr("array_join(members.digest, '')"))
        .withColumn("parents", F.when(F.col("size") > 1, F.expr(
            f"array_join(transform({runs}, run -> sha2({_nodes('level', f'{FAN_OUT} * run', str(FAN_OUT))}, 256)), '')")))
        .withColumn("top", F.when(F.col("size") == 1, F.col("level")).when(F.col("size") <= FAN_OUT, F.col("parents"))
                    .otherwise(F.sha2("parents", 256)))
    )


def _proofs(nodes: DataFrame, last: bool = False) -> DataFrame:
    """(tree, place, row, digest, path, subroot, root) for numbered nodes; `last` marks the tree over all subroots."""
    blocks = stored(_blocks(nodes))
    if blocks.filter(F.col("size") > BLOCK).isEmpty():
        if last:
            above = blocks.select("*", F.lit(None).cast("string").alias("subroot"), F.col("top").alias("root"),
                                  F.array().cast(_PATH).alias("above"))
        else:
            subroots = blocks.select(F.lit("").alias("tree"), F.struct("tree").alias("rank"),
                                     F.col("top").alias("digest"), F.struct("tree").alias("row"))
            over = _proofs(_numbered(subroots), last=True).select(
                F.col("row.tree").alias("tree"), "root", F.col("path").alias("above"))
            above = blocks.withColumn("subroot", F.col("top")).join(over, "tree")
    else:
        parents = blocks.select("tree", F.col("block").alias("place"), F.ceil(F.col("size") / BLOCK).alias("size"),
                                F.col("top").alias("digest"), F.lit(None).alias("row"))
        over = _proofs(parents, last).select("tree", F.col("place").alias("block"), "subroot", "root",
                                             F.col("path").alias("above"))
        above = blocks.join(over, ["tree", "block"])
    own = (f"case when size = 1 then array() when size <= {FAN_OUT} then array({{0}}) else array({{0}}, {{1}}) end").format(
        _siblings("level", "size(members)", "node"),
        _siblings("parents", f"ceil(size(members) / {FAN_OUT})", f"(node div {FAN_OUT})"))
    return (
        above.select("*", F.posexplode("members").alias("node", "member"))
        .select("tree", "member.place", "member.row", "member.digest",
                F.concat(F.expr(own).cast(_PATH), "above").alias("path"), "subroot", "root")
    )


def manifest(rows: DataFrame, group: Column, order: Column, leaf: Column) -> DataFrame:
    """(row, leaf, path, subroot, root) for every row.

    `leaf` is the hash of a row, `group` the subtree it belongs to and `order` its place
    there; ties are ordered by hash. Up to 16 neighbours make a parent until one node is
    left, the subroot of the group; subroots ordered by group (null first, by bytes) make
    the root in the same way. `path` holds, from the leaf to the root, the hashes before
    and after the node in its run. Repeated rows are leaves of their own. Whatever columns
    the input has stay inside `row`. An empty table gives no rows and has no root.
    """
    leaves = rows.select(
        F.coalesce(F.concat(F.lit("="), group.cast("string")), F.lit("")).alias("tree"),
        F.struct(order.alias("order")).alias("rank"), leaf.alias("digest"), packed(rows).alias("row"))
    return _proofs(_numbered(leaves)).select("row", F.col("digest").alias("leaf"), "path", "subroot", "root")


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to with the siblings of a path."""
    return F.aggregate(path, leaf, lambda node, beside: F.sha2(F.concat(beside["before"], node, beside["after"]), 256))


def siblings(path: Column) -> Column:
    """All hashes of a path as one string, from the leaf upwards and from left to right."""
    return F.array_join(F.transform(path, lambda beside: F.concat(beside["before"], beside["after"])), "")


def verify_copies(docs: DataFrame) -> DataFrame:
    """Whether the text that a copy of the corpus holds, in `received`, still leads to the root.

    Leaves hash doc_id, source, lang, n_chars and text; groups are sources, ordered by
    doc_id. Returns doc_id, leaf, subroot, root, proof_sha256 (the hash of all siblings),
    folded_root (from the received text and the siblings of the original) and verified.
    """
    fields = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    leaves = docs.select("doc_id", "source", digest(*fields, F.col("text")).alias("leaf"),
                         digest(*fields, F.col("received")).alias("received"))
    proofs = manifest(leaves, F.col("source"), F.col("doc_id"), F.col("leaf"))
    return proofs.select(
        "row.doc_id", "leaf", "subroot", "root", F.sha2(siblings(F.col("path")), 256).alias("proof_sha256"),
        folded(F.col("row.received"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
