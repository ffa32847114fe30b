"""Mixing documents to target weights over a tree of domains, languages and sources.

A token budget is handed down the tree.  At each node the children share it by
weight, none taking less than ``least`` or more than ``epochs`` passes of its documents.
What a child can't use, or takes beyond its share, its siblings settle first; only
what all of them can't use goes to the node's own siblings, as a node's limits are the
sums of its children's.

Each leaf then orders its documents anew for every pass, by a seeded hash, and
takes whole passes and the start of one more, as far as its tokens reach.

Unless a budget is named, every document is read at least once and the weights
are reached by repeats, however many: the leaf that is largest for its weight is
read once, the others as often as their weights ask for.

NULL tree values form a node of their own, named ``unknown``; values without a
weight weigh 1, and a weight of 0 leaves a branch out.  Documents without
words take no room and follow their leaf's passes.  Rows that share an id, or have
none, are chosen each for itself.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partstock.llm.common import settle

TREE = ("domain", "lang", "source")
#: A leaf's order is summed up in so many steps, so that no window holds a whole leaf.
STEPS = 4096
LONG_FORM = 1000


def weight_of(value: Column, weights: Mapping[str, float]) -> Column:
    chosen = F.lit(1.0)
    for name, weight in weights.items():
        chosen = F.when(value == name, F.lit(float(weight))).otherwise(chosen)
    return chosen


def shared_budget(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """Adds ``given`` to nodes with ``budget`` (their parent's), ``weight``,
    ``least`` and ``most``: by weight, within these limits.

    Siblings take their weight times a common level.  As the level rises, each
    begins to take more where it has reached its least, and stops at its most; the
    level sought is where all of them together take the budget.
    """
    turn = lambda limit, way: F.struct((limit / F.col("weight")).alias("level"), (F.col("weight") * way).alias("slope"), (limit * -way).alias("base"))
    turns = nodes.select(*parent, "budget", "least", F.inline(F.array(turn(F.col("least"), 1), turn(F.col("most"), -1))))
    # Each sibling's least is in both of its rows.
    so_far, siblings = Window.partitionBy(*parent).orderBy("level"), Window.partitionBy(*parent)
    summed = turns.select(*parent, "budget", "level", F.sum("slope").over(so_far).alias("slope"),
                          (F.sum("base").over(so_far) + F.sum("least").over(siblings) / 2).alias("base"))
    reached = summed.filter(F.col("level") * F.col("slope") + F.col("base") <= F.col("budget") * (1 + 1e-12))
    level = F.when(F.col("slope") > 1e-9, (F.col("budget") - F.col("base")) / F.col("slope")).otherwise(F.col("level"))
    levels = reached.groupBy(*parent).agg(F.max_by(level, "level").alias("level"))
    met = nodes.join(levels, parent, "left") if parent else nodes.join(levels.withColumn("_top", F.lit(1)), "_top", "left").drop("_top")
    taken = F.col("weight") * F.coalesce("level", F.lit(0.0))
    return met.withColumn("given", F.greatest(F.col("least"), F.least(F.col("most"), taken)).cast("double")).drop("level")


def weighed(leaves: DataFrame, weights: Mapping[str, Mapping[str, float]]) -> DataFrame:
    """The leaves of branches that weigh anything."""
    for level in TREE:
        leaves = leaves.filter(weight_of(F.col(level), weights.get(level, {})) > 0)
    return leaves


def leaf_budgets(leaves: DataFrame, weights: Mapping[str, Mapping[str, float]], share: float, epochs: int, least: int = 0) -> DataFrame:
    """Tokens ``given`` to each leaf.  ``leaves`` has the tree's columns and ``tokens``."""
    whole, leaves = leaves.agg((F.sum("tokens") * share).alias("given")), weighed(leaves, weights)
    for depth, level in enumerate(TREE):
        parent, own = list(TREE[:depth]), list(TREE[: depth + 1])
        nodes = leaves.groupBy(*own).agg((F.sum("tokens") * least).alias("least"), (F.sum("tokens") * epochs).alias("most")).withColumn(
            "weight", weight_of(F.col(level), weights.get(level, {})))
        above = whole.withColumnRenamed("given", "budget")
        # At the top there is one budget row, which every node of the level meets.
        met = nodes.join(above, parent) if parent else nodes.withColumn("_top", F.lit(1)).join(above.withColumn("_top", F.lit(1)), "_top")
        whole = shared_budget(met, parent).select(*own, "given")
    return whole


def whole_budgets(leaves: DataFrame, weights: Mapping[str, Mapping[str, float]]) -> DataFrame:
    """Tokens ``given`` to each leaf: the least that meet all weights and leave
    none with less than one pass.  Leaves without tokens are given none."""
    leaves = weighed(leaves, weights)
    shares = leaves.filter("tokens > 0").withColumn("part", F.lit(1.0))
    for depth, level in enumerate(TREE):
        siblings = leaves.filter("tokens > 0").select(*TREE[: depth + 1]).distinct().withColumn("weight", weight_of(F.col(level), weights.get(level, {})))
        own = F.col("weight") / F.sum("weight").over(Window.partitionBy(*TREE[:depth]))
        shares = shares.join(siblings.withColumn("own", own).drop("weight"), list(TREE[: depth + 1])).withColumn("part", F.col("part") * F.col("own")).drop("own")
    whole = shares.agg(F.max(F.col("tokens") / F.col("part"))).first()[0] or 0.0
    return shares.select(*TREE, (whole * F.col("part")).alias("given")).union(leaves.filter("tokens = 0").select(*TREE, F.lit(0.0)))


def mixed(docs: DataFrame, weights: Mapping[str, Mapping[str, float]], share: float | None = None, epochs: int | None = None, least: int = 0, seed: int = 7) -> DataFrame:
    """The chosen documents: ``doc_id``, the tree's columns, ``n_tokens``, and
    ``copies``, the number of passes that a document takes part in.

    ``share`` names a budget, as a part of all tokens, and ``epochs`` and
    ``least`` the most and the least passes; a budget without the first allows two.

    ``docs`` has ``doc_id``, the tree's columns and ``n_tokens``.
    """
    named = [F.coalesce(docs[c].cast("string"), F.lit("unknown")).alias(c) for c in TREE]
    rows = settle(docs.select("doc_id", *named, F.coalesce("n_tokens", F.lit(0)).cast("long").alias("n_tokens")))
    leaves = rows.groupBy(*TREE).agg(F.sum("n_tokens").alias("tokens"))
    if share is not None and epochs is None:
        epochs = 2
    most = F.lit(epochs).cast("int")
    budgets = whole_budgets(leaves, weights) if share is None else leaf_budgets(leaves, weights, share, epochs, least)
    given = budgets.join(leaves, list(TREE))
    # A budget of whole passes may be a rounding error short of them.
    passes = F.when(F.col("tokens") > 0, F.least(F.floor(F.col("given") / F.col("tokens") + 1e-9), most)).otherwise(1).cast("int")
    plan = given.withColumn("passes", passes).select(*TREE, "passes", (F.col("given") - F.col("passes") * F.col("tokens")).alias("rest"))
    # The order of the pass that is cut short.  Large leaves must not meet in one task.
    drawn = rows.join(plan, list(TREE)).withColumn("draw", F.xxhash64(F.lit(seed), "passes", "doc_id"))
    drawn = drawn.withColumn("step", F.pmod("draw", F.lit(STEPS)))
    steps = drawn.groupBy(*TREE, "step").agg(F.sum("n_tokens").alias("of_step"))
    earlier = Window.partitionBy(*TREE).orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    steps = steps.select(*TREE, "step", F.coalesce(F.sum("of_step").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy(*TREE, "step").orderBy("draw", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    reached = drawn.join(steps, [*TREE, "step"]).withColumn("until", F.col("before") + F.sum("n_tokens").over(within))
    copies = F.col("passes") + F.when((F.col("rest") >= 1) & (F.col("until") <= F.col("rest")), 1).otherwise(0)
    return reached.select("doc_id", *TREE, "n_tokens", F.least(copies, most).alias("copies")).filter("copies > 0")


def with_tree(docs: DataFrame) -> DataFrame:
    """``doc_id``, tree columns and word count of documents; the domain tells
    long-form texts from short ones."""
    n_tokens = F.regexp_count(F.coalesce(docs["text"], F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    return docs.select(docs["doc_id"], n_tokens.alias("n_tokens"), docs["lang"], docs["source"]).withColumn(
        "domain", F.when(F.col("n_tokens") >= LONG_FORM, "long-form").otherwise("short-form"))
