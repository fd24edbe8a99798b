"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

Documents and virtual nodes sit on a ring of hash values. A document belongs to
the next virtual node clockwise. No shard takes more than its share of the rows:
what overflows a full shard goes on clockwise to the next one with room. Shares
differ by one row at most, and a change of the shard count moves few rows.

The ring is cut into a fixed number of cells. Spark counts the rows of each cell;
the driver walks the cells, whose number does not depend on the data, and notes
which stretch of each cell goes to which shard; a rank within the cell then gives
every document its shard and a gapless slot.
"""

from __future__ import annotations

import bisect
import hashlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import packed

CELL_BITS = 14


def virtual_nodes(shards: int, nodes_per_shard: int) -> list[tuple[int, int]]:
    """(cell, shard) of every virtual node, clockwise."""
    nodes = []
    for shard in range(shards):
        for node in range(nodes_per_shard):
            digest = hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8).digest()
            nodes.append((int.from_bytes(digest, "big") >> (64 - CELL_BITS), shard))
    return sorted(nodes)


def plan_cells(
    counts: dict[int, int], shards: int, nodes_per_shard: int = 128
) -> list[tuple[int, int, int, int, int]]:
    """(cell, first rank, end rank, shard, first slot) for every stretch of a cell."""
    nodes = virtual_nodes(shards, nodes_per_shard)
    cells = [cell for cell, _ in nodes]
    total = sum(counts.values())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    used = [0] * shards
    stretches, over = [], []

    def take(cell: int, first: int, end: int, shard: int) -> int:
        amount = min(end - first, room[shard] - used[shard])
        if amount:
            stretches.append((cell, first, first + amount, shard, used[shard]))
            used[shard] += amount
        return first + amount

    for cell in sorted(counts):
        home = bisect.bisect_left(cells, cell) % len(nodes)
        first = take(cell, 0, counts[cell], nodes[home][1])
        if first < counts[cell]:
            over.append((cell, first, home))
    for cell, first, home in over:
        step = home
        while first < counts[cell]:
            step = (step + 1) % len(nodes)
            first = take(cell, first, counts[cell], nodes[step][1])
    return stretches


def assign_shards(docs: DataFrame, shards: int = 8, nodes_per_shard: int = 128) -> DataFrame:
    """Each input row as `row`, with its `shard` and its `slot` in the shard.

    The ring position comes from doc_id, or from the text where doc_id is null.
    Repeated rows are placed one by one. An empty table gives no rows. Other columns
    are carried inside `row`; they only order rows of one position, in which maps, which
    have no order, are left out.
    """
    spark = docs.sparkSession
    position = F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.col("text").cast("string"), F.lit("")))
    placed = docs.select(packed(docs).alias("row"), position.alias("position")).withColumn(
        "cell", F.shiftrightunsigned("position", 64 - CELL_BITS).cast("int")
    )
    counts = {r["cell"]: r["count"] for r in placed.groupBy("cell").count().collect()}
    plan = spark.createDataFrame(
        plan_cells(counts, shards, nodes_per_shard),
        "cell int, first_rank long, end_rank long, shard int, first_slot long",
    )
    ordered = [F.col("row")[f.name] for f in docs.schema.fields if "map<" not in f.dataType.simpleString()]
    order = Window.partitionBy("cell").orderBy("position", F.xxhash64(*ordered))
    ranked = placed.withColumn("rank", (F.row_number().over(order) - 1).cast("long"))
    # At most one stretch per cell and shard, so the plan's size is bounded by the ring.
    return (
        ranked.join(F.broadcast(plan), "cell")
        .filter("rank >= first_rank AND rank < end_rank")
        .select("row", "shard", (F.col("first_slot") + F.col("rank") - F.col("first_rank")).alias("slot"))
    )
