"""Balanced shards: linked documents share a shard, and shards have equal sizes.

Label propagation under capacity quotas. Documents that share a link start
scattered; in each round every link backs the shard that holds most of its
documents, each document asks for the shard with most backing, and a shard takes
movers until its capacity is used. Groups that are still split and documents without
links then fill the gaps, large ones first, so the smallest even out the last bytes.
Groups with a notable share of all documents are seated before, so none is a hot key.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from ledgerline.execution import materialize
from ledgerline.llm.common import running_total

# Shares of the free documents' size that are dealt out in one step, largest documents first.
STEPS = (0.5, 0.35, 0.1, 0.05)
# A group is large from this fraction (one in so many) of a shard's size, or of its nodes, on.
LARGE_SHARE = 64


def _loads(placed: DataFrame, shards: int) -> list[int]:
    """Size held by each shard; as many rows as shards reach the driver."""
    found = {r[0]: r[1] for r in placed.groupBy("shard").agg(F.sum("size")).collect()}
    return [int(found.get(s) or 0) for s in range(shards)]


def _pick(values: list, index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), index + 1)


def propagate(members: DataFrame, placed: DataFrame, shards: int, room: list[float]) -> DataFrame:
    """Move linked documents towards the shards of their neighbours.

    ``members``: node, link. ``placed``: node, size, shard. ``room``: the size that each
    shard may hold. Returns ``placed`` after the moves. Rounds go on while each removes at
    least a tenth of the surplus places, those beyond one shard for each link.
    """
    surplus = None
    while True:
        votes = materialize(
            members.join(placed, "node").groupBy("link", "shard").agg(F.count(F.lit(1)).alias("n")), "votes"
        )
        # Equal counts are settled by a hash, so that links don't all turn to the same shard.
        backed = materialize(
            votes.groupBy("link").agg(
                F.max(F.struct("n", F.xxhash64("link", "shard").alias("h"), "shard")).alias("b"),
                (F.count(F.lit(1)) - 1).alias("surplus"),
            ),
            "backed",
        )
        left = backed.agg(F.sum("surplus")).first()[0] or 0
        if not left or (surplus is not None and left > 0.9 * surplus):
            return placed
        surplus = left
        wishes = (
            members.join(backed, "link")
            .groupBy("node", F.col("b.shard").alias("want"))
            .agg(F.sum("b.n").alias("n"), F.min("link").alias("link"))
            .groupBy("node")
            .agg(F.max(F.struct("n", "want", "link")).alias("w"))
            .select("node", F.col("w.want").alias("want"), F.col("w.link").alias("link"))
        )
        asked = materialize(placed.join(wishes, "node"), "wishes")
        free = [max(0, int(most - load)) for most, load in zip(room, _loads(asked, shards), strict=True)]
        movers = running_total(asked.filter(F.col("want") != F.col("shard")), "want", F.col("link"), "node", "size", "ahead")
        admitted = movers.filter(F.col("ahead") + F.col("size") <= _pick(free, F.col("want"))).select(
            "node", F.lit(True).alias("moves")
        )
        placed = materialize(
            asked.join(admitted, "node", "left").select(
                "node", "size", F.when(F.col("moves"), F.col("want")).otherwise(F.col("shard")).alias("shard")
            ),
            "placed",
        )


def _seats(groups: list[tuple], shards: int, capacity: float) -> list[tuple]:
    """Where large groups go: (link, start, shard) for each that gets a place.

    Groups larger than a shard follow each other along the line of shards, from ``start``
    on. The others go to the emptiest shard, largest first; those that fit in none are
    left out.
    """
    at, seats = 0, []
    ordered = sorted(groups, key=lambda g: (-g[1], str(g[0])))
    for link, size in ordered:
        if size > capacity:
            seats.append((link, at, None))
            at += size
    loads = [min(capacity, max(0.0, at - s * capacity)) for s in range(shards)]
    for link, size in ordered:
        shard = min(range(shards), key=lambda s: loads[s])
        if size <= capacity and loads[shard] + size <= math.ceil(capacity):
            seats.append((link, None, shard))
            loads[shard] += size
    return seats


def place_large(links: DataFrame, nodes: DataFrame, groups: list[tuple], shards: int, capacity: float) -> DataFrame:
    """Place the documents of large groups by the seats of their groups: node, size, shard."""
    schema = StructType([links.schema["link"], StructField("start", LongType()), StructField("seat", IntegerType())])
    seats = links.sparkSession.createDataFrame(_seats(groups, shards, capacity), schema)
    # A document of several large groups goes with one of them.
    seated = links.join(F.broadcast(seats), "link").groupBy("node").agg(F.min(F.struct("link", "start", "seat")).alias("s"))
    rows = materialize(seated.join(nodes, "node").select("node", "size", "s.*"), "large-groups")
    line = running_total(rows.filter("seat is null"), "link", F.col("node"), "node", "size", "ahead")
    along = F.least(F.floor((F.col("start") + F.col("ahead")) / capacity), F.lit(shards - 1)).cast("int")
    return rows.filter("seat is not null").select("node", "size", F.col("seat").alias("shard")).unionByName(
        line.select("node", "size", along.alias("shard"))
    )


def balanced_shards(nodes: DataFrame, links: DataFrame, shards: int) -> DataFrame:
    """Assign each node a shard from 0 to ``shards - 1``; returns node and shard.

    ``nodes``: node (unique id), size (positive integer); ``links``: node, link; nodes with
    the same link are neighbours. Both are stored tables, as they are read several times.
    Groups of neighbours with a notable share of the size or of the nodes are seated first,
    in as few shards as they need. The others find together by label propagation; a group
    that is still split then moves as a whole into what is left.
    """
    total, rows = nodes.agg(F.sum("size"), F.count(F.lit(1))).first()
    capacity = (total or 0) / shards
    groups = links.join(nodes.select("node", "size"), "node").groupBy("link").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n"))
    groups = materialize(groups.filter("n > 1"), "groups")
    # Without overlaps at most twice LARGE_SHARE groups for each shard can have such a share.
    share = LARGE_SHARE * shards
    is_large = (F.col("bytes") * share > (total or 0)) | (F.col("n") * share > rows)
    large = [(r[0], int(r[1])) for r in groups.filter(is_large).select("link", "bytes").collect()]
    seated = nodes.select("node", "size", F.lit(0).alias("shard")).limit(0)
    if large:
        seated = materialize(place_large(links, nodes, large, shards, capacity), "seated")

    small = links.join(F.broadcast(groups.filter(is_large).select("link")), "link", "left_anti")
    members = small.join(groups.select("link", "n"), "link").join(seated.select("node"), "node", "left_anti")
    members = materialize(members.select("node", "link", "n"), "members")
    # Linked documents start scattered, in proportion to the room of each shard.
    room = [max(0.0, capacity - load) for load in _loads(seated, shards)]
    edges = [sum(room[: s + 1]) / (sum(room) or 1) for s in range(shards - 1)]
    at = F.pmod(F.xxhash64("node"), F.lit(1 << 20)) / (1 << 20)
    start = F.size(F.filter(F.array(*[F.lit(e) for e in edges]), lambda e: e <= at)) if edges else F.lit(0)
    labels = members.groupBy("node").agg(F.max(F.struct("n", "link")).alias("l")).select("node", F.col("l.link").alias("label"))
    linked = materialize(nodes.select("node", "size").join(labels, "node").withColumn("shard", start.cast("int")), "linked")
    placed = propagate(members.select("node", "link"), linked.select("node", "size", "shard"), shards, room)

    # Groups that found together stay; the others are dealt out as wholes, named by their first node.
    found = placed.join(linked.select("node", "label"), "node")
    whole = found.groupBy("label").agg((F.min("shard") == F.max("shard")).alias("whole"), F.min("node").alias("unit"))
    found = materialize(found.join(whole, "label").select("node", "size", "shard", "whole", "unit"), "found")
    settled = materialize(
        seated.unionByName(found.filter("whole").select("node", "size", "shard")), "settled"
    )
    single = nodes.select("node", "size", F.col("node").alias("unit")).join(
        seated.select("node").unionByName(found.select("node")), "node", "left_anti"
    )
    loose = materialize(single.unionByName(found.filter("not whole").select("node", "size", "unit")), "loose")
    free = loose.groupBy("unit").agg(F.sum("size").alias("size")).withColumnRenamed("unit", "node")
    free = materialize(free.withColumn("grade", F.floor(8 * F.log2("size")).cast("int")), "free")

    # Steps by size, from a table of at most a few hundred grades.
    grades = sorted(((r[0], int(r[1])) for r in free.groupBy("grade").agg(F.sum("size")).collect()), reverse=True)
    whole, done, ends, step = sum(n for _, n in grades), 0, [], 0
    for grade, n in grades:
        done += n
        while step < len(STEPS) - 1 and done >= sum(STEPS[: step + 1]) * whole:
            ends.append(grade)
            step += 1
    step_of = sum((F.when(F.col("grade") < end, 1).otherwise(0) for end in ends), F.lit(0)).cast("int")
    queue = materialize(
        running_total(free.withColumn("step", step_of), "step", F.col("node"), "node", "size", "ahead"), "queue"
    )
    loads = _loads(settled, shards)
    sums = {r[0]: int(r[1]) for r in queue.groupBy("step").agg(F.sum("size")).collect()}
    parts = [settled.select("node", "shard")]
    for step in sorted(sums):
        # Fill every shard up to the same level; a shard's slice ends where its gap is full.
        level = _level(loads, sums[step])
        edges, at = [], 0.0
        for load in loads[:-1]:
            at += max(0.0, level - load)
            edges.append(at)
        middle = F.col("ahead") + F.col("size") / 2
        shard = F.size(F.filter(F.array(*[F.lit(float(e)) for e in edges]), lambda e: e <= middle)) if edges else F.lit(0)
        dealt = queue.filter(F.col("step") == step).select("node", "size", shard.cast("int").alias("shard"))
        loads = [a + b for a, b in zip(loads, _loads(dealt, shards), strict=True)]
        parts.append(dealt.select("node", "shard"))
    dealt = reduce(DataFrame.unionByName, parts[1:], nodes.select("node", F.lit(0).alias("shard")).limit(0))
    units = loose.select("node", "unit").join(dealt.withColumnRenamed("node", "unit"), "unit")
    return parts[0].unionByName(units.select("node", "shard"))


def _level(loads: list[int], amount: int) -> float:
    """The height to which ``amount`` fills the gaps above ``loads``."""
    order = sorted(loads)
    for k in range(1, len(order) + 1):
        level = (sum(order[:k]) + amount) / k
        if k == len(order) or level <= order[k]:
            return level
    return 0.0


def shard_documents(
    docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Put documents into shards of near-equal bytes, keeping equal texts together.

    Returns the id, size (UTF-8 bytes plus one; a null text has none), text_crc32,
    shard and slot, the place in the shard counted from 0. Repeated rows each get a
    place. Other columns are ignored; an empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    nodes = materialize(
        docs.select(
            F.monotonically_increasing_id().alias("node"),
            F.col(id_col).alias("_id"),
            (F.octet_length(text) + 1).cast("bigint").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("link"),
        ),
        "nodes",
    )
    placed = balanced_shards(nodes, nodes.select("node", "link"), shards)
    rows = materialize(nodes.join(placed, "node").withColumn("one", F.lit(1)), "sharded")
    return running_total(rows, "shard", F.col("link"), "node", "one", "slot").select(
        F.col("_id").alias(id_col), "size", "text_crc32", "shard", "slot"
    )
