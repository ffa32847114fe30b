"""Chat formatting of preference pairs.

A pair holds a chosen and a rejected conversation that begin alike.  The
longest run of equal turns at their start is rendered once, as the prompt;
what follows in each is its completion, as segments that say whether a model
learns from them (assistant turns) or only reads them.

Turns are taken by number, ties by role and text; a turn delivered twice
counts once.  A NULL text is empty, a NULL role reads ``unknown``.  If one
side is missing, its completion has no segments and nothing is shared; nor has
either if both are equal.  Turns without a pair id belong to no pair and are left
out.  The markers' opening characters are split where they occur in a text, and
a role keeps only characters that can't end its marker, so neither can forge a turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partstock.llm.common import bind


def render(turn: Column) -> Column:
    """One turn between its markers."""
    role = F.regexp_replace(turn["role"], r"[<|>\s]", "_")
    return F.concat(F.lit("<|"), role, F.lit("|>\n"), F.replace(turn["text"], F.lit("<|"), F.lit("< |")), F.lit("<|end|>\n"))


def shared_turns(chosen: Column, rejected: Column) -> Column:
    """How many turns at the start are the same in both."""
    same = F.zip_with(chosen, rejected, lambda x, y: F.coalesce((x["role"] == y["role"]) & (x["text"] == y["text"]), F.lit(False)))
    return bind(same, lambda s: F.coalesce(F.nullif(F.array_position(s, False), F.lit(0)) - 1, F.size(s)).cast("int"))


def completion(turns: Column, start: Column) -> Column:
    """The turns after the shared ones, each with whether it is learned from."""
    rest = F.slice(turns, start + 1, F.greatest(F.size(turns) - start, F.lit(0)))
    return F.transform(rest, lambda t: F.struct(render(t).alias("text"), (t["role"] == "assistant").alias("learned")))


def format_pairs(turns: DataFrame) -> DataFrame:
    """One row per pair: ``pair_id``, ``shared_turns``, ``prompt``, and the
    segments of ``chosen`` and ``rejected``.

    ``turns`` has ``pair_id``, ``side`` (``chosen`` or ``rejected``),
    ``turn``, ``role`` and ``text``.
    """
    one = F.struct(
        turns["turn"].alias("turn"), F.coalesce(turns["role"], F.lit("unknown")).alias("role"),
        F.coalesce(turns["text"], F.lit("")).alias("text"))
    of_side = lambda side: F.sort_array(F.collect_set(F.when(turns["side"] == side, one))).alias(side)
    pairs = turns.filter(turns["pair_id"].isNotNull()).groupBy(turns["pair_id"]).agg(of_side("chosen"), of_side("rejected"))
    found = pairs.withColumn("shared_turns", shared_turns(F.col("chosen"), F.col("rejected")))
    prompt = F.array_join(F.transform(F.slice("chosen", F.lit(1), F.col("shared_turns")), render), "")
    return found.select(
        "pair_id", "shared_turns", prompt.alias("prompt"),
        completion(F.col("chosen"), F.col("shared_turns")).alias("chosen"),
        completion(F.col("rejected"), F.col("shared_turns")).alias("rejected"))
