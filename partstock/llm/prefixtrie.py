"""The trie of shared beginnings of conversations.

Each distinct sequence of first turns is a node; its members are the
conversations that begin with it.  A conversation becomes rows of ``WIDTH``
positional turn columns, and one ROLLUP over these columns groups the
conversations by all their beginnings together.  Longer conversations go on in
further rows, which are grouped by the node that the row before ended in as well.

What lies below a node is summed up without walking the trie.  A node is named
after its smallest member, so each conversation owns the nodes from some depth on
that bear its name.  Below a node lie all nodes that its members own, except those
that its own namesake has above it.  So a second ROLLUP adds up what the members
own, and a running sum takes off the part above.

Turns are ordered by ``turn``, NULL first, equal ones by role and text.  A NULL role or
text is empty.  Turns without a conversation id belong to no conversation and
are left out.  Turns are told apart by 128 bits of a hash, and so are nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partstock.llm.common import settle

#: Positional turn columns of a row.
WIDTH = 8
#: Rows of one conversation that a running sum sees together.
SPAN = 1 << 15
#: Conversation ids are joined up in ranges of this many.
ID_RANGE = 1 << 16

NODE = ["depth", "node_a", "node_b"]
TURNS = [f"turn_{k}" for k in range(WIDTH)]
PREFIXES = f"""
SELECT block, prior_a, prior_b, {", ".join(TURNS)}, {WIDTH} - bit_count(grouping_id()) AS level, {{measures}}
FROM {{rows}}
GROUP BY block, prior_a, prior_b, ROLLUP ({", ".join(TURNS)})
"""


def earlier(rows: DataFrame, key: str, span: Column, order: list[Column], **totals: Column) -> DataFrame:
    """Adds aggregates over the rows of the same ``key`` that come earlier.

    ``span`` cuts a key's rows, in order, into parts; only the totals of parts
    are summed over a whole key.
    """
    parts = rows.withColumn("_span", span)
    within = Window.partitionBy(key, "_span").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(key).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    # Sums of sums and exclusive ors of such are those of all rows.
    again = {name: F.bit_xor if name.startswith("prior") else F.sum for name in totals}
    sums = parts.groupBy(key, "_span").agg(*[total.alias(name) for name, total in totals.items()])
    offsets = sums.select(key, "_span", *[F.coalesce(again[name](name).over(before), F.lit(0)).alias(f"_{name}") for name in totals])
    inside = parts.withColumns({name: F.coalesce(total.over(within), F.lit(0)) for name, total in totals.items()})
    joined = {name: F.col(name).bitwiseXOR(F.col(f"_{name}")) if name.startswith("prior") else F.col(name) + F.col(f"_{name}") for name in totals}
    return inside.join(offsets, [key, "_span"]).withColumns(joined).drop("_span", *[f"_{name}" for name in totals])


def numbered(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``place`` (from 0), ``role`` and ``text`` of turns."""
    plain = turns.filter(turns["conv_id"].isNotNull()).select(
        turns["conv_id"].cast("long").alias("conv_id"), turns["turn"].alias("turn"), *[F.coalesce(turns[c], F.lit("")).alias(c) for c in ("role", "text")])
    # Ranges of turns, so that a conversation that holds much of the table is spread over tasks.
    order = [F.asc_nulls_first("turn"), F.col("role"), F.col("text")]
    # The starts of texts suffice to part them, and are short enough to be sampled.
    starts = [F.substring(c, 1, 64) for c in ("role", "text")]
    spread = settle(plain.repartitionByRange("conv_id", "turn", *starts).withColumn("_part", F.spark_partition_id()))
    return earlier(spread, "conv_id", F.col("_part"), order, place=F.count(F.lit(1))).drop("turn", "_part")


def step_hash(side: int, place: Column, turn: Column) -> Column:
    """What a turn at a place adds to the hash of a beginning; 0 if there is none."""
    return F.when(turn.isNull(), F.lit(0)).otherwise(F.xxhash64(F.lit(side), place.cast("long"), turn["said"]))


def turn_rows(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Conversations as rows of ``WIDTH`` turns, with the node each row starts from.
    The last row of a conversation has its number of turns as ``ends``."""
    said = F.concat_ws(":", F.length("role"), F.col("role"), F.col("text"))
    turn = F.struct(F.substring(F.unhex(F.sha2(said, 256)), 1, 16).alias("said"), F.octet_length("text").cast("long").alias("size"))
    placed = turns.select("conv_id", "place", turn.alias("turn"))
    mixed = {f"own_{s}": F.bit_xor(step_hash(k, F.col("place"), F.col("turn"))) for k, s in enumerate("ab")}
    rows = placed.groupBy("conv_id", F.floor(F.col("place") / WIDTH).alias("block")).agg(
        *[F.max(F.when(F.col("place") % WIDTH == k, F.col("turn"))).alias(t) for k, t in enumerate(TURNS)],
        *[x.alias(name) for name, x in mixed.items()], F.count(F.lit(1)).alias("filled"))
    lengths = placed.groupBy("conv_id").agg(F.count(F.lit(1)).alias("length"))
    known = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).filter("conv_id is not null").distinct()
    silent = known.join(lengths, "conv_id", "left_anti").select(
        "conv_id", F.lit(0).cast("long").alias("block"), *[F.lit(None).cast(rows.schema[t].dataType).alias(t) for t in TURNS],
        *[F.lit(0).cast("long").alias(c) for c in ("own_a", "own_b", "filled")])
    whole = earlier(settle(rows.unionByName(silent)), "conv_id", F.floor(F.col("block") / SPAN), [F.col("block")],
                    prior_a=F.bit_xor("own_a"), prior_b=F.bit_xor("own_b"))
    last = F.col("block") * WIDTH + F.col("filled")
    return whole.join(lengths, "conv_id", "left").withColumn("ends", F.when(last == F.coalesce("length", F.lit(0)), last)).drop("length", "filled")


def prefixes(rows: DataFrame, measures: str) -> DataFrame:
    """All beginnings, each with its node, the node above it, the size of its
    last turn, and ``measures`` over its members."""
    grouped = rows.sparkSession.sql(PREFIXES.replace("{measures}", measures), rows=rows)
    last = F.element_at(F.array(*TURNS), F.greatest("level", F.lit(1)).cast("int"))
    # Rows without a turn at the last column grouped by end before it.
    found = grouped.withColumn("last", last).filter("level > 0 and last is not null or level = 0 and block = 0")
    place = lambda k: F.col("block") * WIDTH + k
    for k, side in enumerate("ab"):
        node = F.col(f"prior_{side}")
        for n, t in enumerate(TURNS):
            node = node.bitwiseXOR(step_hash(k, place(n), F.col(t)))
        own = F.when(F.col("level") > 0, step_hash(k, place(F.col("level") - 1), F.col("last"))).otherwise(F.lit(0))
        found = found.withColumn(f"node_{side}", node).withColumn(f"above_{side}", F.col(f"node_{side}").bitwiseXOR(own))
    size = F.when(F.col("level") > 0, F.col("last.size")).otherwise(F.lit(0))
    return found.withColumns({"depth": place(F.col("level")), "size": size}).drop("block", "level", "last", "prior_a", "prior_b", *TURNS)


def hashed_ends(rows: DataFrame) -> DataFrame:
    """``ends_sha256`` of each node where conversations end: of their ids in
    ascending order, joined by commas.

    Ids are joined up range by range; only the joined texts of a node pass
    through one task, one after the other.
    """
    node = {f"node_{s}": F.col(f"prior_{s}").bitwiseXOR(F.col(f"own_{s}")) for s in "ab"}
    ends = rows.filter("ends is not null").select(F.col("ends").alias("depth"), *[c.alias(n) for n, c in node.items()], "conv_id")
    joined = ends.groupBy(*NODE, F.floor(F.col("conv_id") / ID_RANGE).alias("part")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids"))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest, done = None, None, []
        for batch in batches:
            for *found, ids in zip(*(column.to_pylist() for column in batch.columns)):
                if found == node:
                    digest.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = found, hashlib.sha256(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=[*NODE, "ends_sha256"])
                done = []
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([c]) for c in (*node, digest.hexdigest())], names=[*NODE, "ends_sha256"])

    ordered = joined.repartition(*NODE).sortWithinPartitions(*NODE, "part").select(*NODE, "ids")
    return ordered.mapInArrow(digests, "depth long, node_a long, node_b long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the conversations in ``turns`` (``conv_id``, ``turn``,
    ``role``, ``text``).  ``conversations`` may name further ones, without turns.

    ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves`` and ``saved_tokens`` (bytes of text
    that need not be read again, as members share them) of all below,
    and ``ends_sha256`` of the members that end here.
    """
    rows = settle(turn_rows(numbered(turns), turns if conversations is None else conversations))
    nodes = settle(prefixes(rows, "min(conv_id) AS conv_id, count(*) AS n_convs"))
    nodes = nodes.withColumn("saved", (F.col("n_convs") - 1) * F.col("size"))
    above = [(F.col("depth") - 1).alias("depth"), F.col("above_a").alias("node_a"), F.col("above_b").alias("node_b")]
    children = nodes.filter("depth > 0").groupBy(*above).agg(F.count(F.lit(1)).alias("n_children"))
    known = nodes.join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    known = settle(earlier(known, "conv_id", F.floor(F.col("depth") / SPAN), [F.col("depth")], above_saved=F.sum("saved")))
    owned = known.groupBy("conv_id").agg(F.sum("saved").alias("owned"), F.count_if(F.col("n_children") == 0).alias("leaves"))
    below = prefixes(rows.join(owned, "conv_id", "left"), "sum(owned) AS owned, sum(leaves) AS n_leaves").select(*NODE, "owned", "n_leaves")
    parents = known.select((F.col("depth") + 1).alias("depth"), F.col("node_a").alias("above_a"), F.col("node_b").alias("above_b"), F.col("conv_id").alias("parent_conv_id"))
    whole = known.join(below, NODE).join(hashed_ends(rows), NODE, "left").join(parents, ["depth", "above_a", "above_b"], "left")
    return whole.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", (F.col("owned") - F.col("above_saved")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
