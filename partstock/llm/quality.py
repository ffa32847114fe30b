"""Quality rules as a bitmask ledger.

Every rule is evaluated once per document; the ledger keeps the measurements
and one bit per failed rule.  A policy is a named set of rules, so judging a
corpus by another version of the policy, or asking what one rule alone
costs, reads only the ledger's integers and never the texts again.

NULL and blank texts have no words: every measurement is 0 and they fail
``few_words``.  Repeated rows are judged each for itself.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partstock.llm.common import bind, words

#: Words in a run whose repetition counts.
REPEAT_WINDOW = 8

#: Common English insults, for persons and for what is said of them; the former also count in the plural.
#: Words that are mostly used without offence are left out.
INSULTS = (
    "airhead arsehole asshole bastard bimbo bitch blockhead bonehead bozo buffoon clown cretin crybaby cunt "
    "degenerate dickhead dimwit dipshit dirtbag dolt dork douche douchebag dullard dumbass dunce dweeb fatso fool "
    "fuckwit halfwit idiot ignoramus imbecile jackass knucklehead lowlife loser lunatic moron motherfucker "
    "nitwit numbskull nutcase nutjob pervert prick psycho retard scumbag shithead simpleton skank slut sleazebag "
    "thug tosser twat twerp twit wanker weakling weirdo whore wimp wuss"
).split()
PUT_DOWNS = (
    "braindead brainless despicable disgusting gutless idiotic imbecilic "
    "loathsome moronic pathetic retarded revolting scum spineless stupid trash "
    "witless worthless"
).split()
#: Words of a text for each insult that it may hold, and the insults that any text may.
WORDS_PER_INSULT, FEW_INSULTS = 200, 1

#: Each rule's test for failure over the measurements; its bit is its place here.
RULES = {
    "few_words": lambda m: m["n_words"] < 20,
    "repeated_words": lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"],
    "symbols": lambda m: 10 * m["n_symbols"] > m["n_words"],
    "repeated_lines": lambda m: 2 * m["n_dup_lines"] > m["n_lines"],
    "word_length": lambda m: ~m["word_chars"].between(2 * m["n_words"], 20 * m["n_words"]),
    "abuse": lambda m: (m["n_abusive"] > FEW_INSULTS) & (WORDS_PER_INSULT * m["n_abusive"] > m["n_words"]),
}

#: Policies by version; a document is kept when it fails none of the rules named.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": ("few_words", "repeated_words", "symbols", "repeated_lines", "word_length"),
    "v2": tuple(RULES),
}


def policy_mask(policy: str) -> int:
    """The bits of a policy's rules."""
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def passes(failed: Column, policy: str) -> Column:
    """Whether a ledger's failure bits leave a document in under a policy."""
    return failed.bitwiseAND(F.lit(policy_mask(policy)).cast("long")) == 0


def repeated_words(found: Column) -> Column:
    """How many words of the array ``found`` lie in eight-word runs that occur
    twice or more in it, first occurrences included.

    Runs are compared by 64-bit hash, built from those of two and four words.  Only texts that do repeat a run pay
    for finding where: hashes are sorted with their positions, equal
    neighbours are the repeats, and each adds the words that the next one
    doesn't cover.
    """
    none = F.lit(0).cast("long")

    def covered(runs: Column) -> Column:
        placed = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeats = bind(placed, lambda p: F.filter(
            p, lambda x, i: F.coalesce(F.get(p, i - 1)["h"] == x["h"], F.lit(False))
            | F.coalesce(F.get(p, i + 1)["h"] == x["h"], F.lit(False))))
        starts = F.sort_array(F.transform(repeats, lambda x: x["i"]))
        adds = bind(starts, lambda s: F.transform(
            s, lambda x, i: F.least(F.lit(REPEAT_WINDOW), F.coalesce(F.get(s, i + 1) - x, F.lit(REPEAT_WINDOW)))))
        return F.aggregate(adds, none, lambda total, x: total + x)

    def doubled(hashes: Column, width: int) -> Column:
        """Hashes of runs twice as wide, from each run and the one ``width`` on."""
        return bind(hashes, lambda h: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + width))))

    n_runs = F.size(found) - (REPEAT_WINDOW - 1)
    hashes = F.transform(found, lambda w: F.xxhash64(w))
    runs = F.slice(doubled(doubled(doubled(hashes, 1), 2), 4), F.lit(1), n_runs)
    total = bind(runs, lambda r: F.when(F.size(F.array_distinct(r)) < F.size(r), covered(r)).otherwise(none))
    return F.when(n_runs > 1, total).otherwise(none)


def abusive_words(text: Column) -> Column:
    """How many words are insults, whatever their case and the punctuation
    around them; only texts that hold one are counted through."""
    forms = [*INSULTS, *PUT_DOWNS, *(w + ("es" if w.endswith(("s", "ch")) else "s") for w in INSULTS)]
    letters = F.split(F.lower(text), r"[^\p{L}\p{M}]+")
    n = bind(letters, lambda found: F.when(
        F.arrays_overlap(found, F.array(*map(F.lit, forms))), F.size(F.filter(found, lambda w: w.isin(*forms)))))
    return F.coalesce(n, F.lit(0)).cast("long")


def measurements(text: Column) -> Column:
    """A struct of everything that the rules look at."""
    whole = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return bind(words(text), lambda w: bind(lines, lambda x: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(whole, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(w).alias("n_repeat_words"),
        F.size(x).cast("long").alias("n_lines"),
        abusive_words(whole).alias("n_abusive"),
    )))


def failures(m: Column) -> Column:
    """The bits of the rules that a text with these measurements fails."""
    bits = [F.when(test(m), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, test in enumerate(RULES.values())]
    return reduce(lambda x, y: x.bitwiseOR(y), bits)


def ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """The columns of ``docs`` as ``doc``, the measurements as ``m`` and the
    failure bits as ``failed``."""
    both = bind(measurements(docs[text]), lambda m: F.struct(m.alias("m"), failures(m).alias("failed")))
    return docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), both.alias("judged")).select("doc", "judged.*")


def accepted(docs: DataFrame, policy: str, text: str = "text") -> DataFrame:
    """The documents that a policy keeps."""
    return docs.filter(bind(measurements(docs[text]), lambda m: passes(failures(m), policy)))


def ablations(judged: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: documents failing it, and documents that
    only this rule keeps out.  The ledger is first summed by failure bits, of
    which there are at most 2^rules, whatever the corpus."""
    by_bits = judged.groupBy("failed").agg(F.count("*").alias("docs"))
    of_policy = F.col("failed").bitwiseAND(F.lit(policy_mask(policy)).cast("long"))
    rules = F.explode(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.lit(1 << list(RULES).index(r)).cast("long").alias("bit"))
        for r in POLICIES[policy]]))
    spread = by_bits.select("docs", of_policy.alias("failed"), rules.alias("r")).select("docs", "failed", "r.*")
    return spread.groupBy("rule").agg(
        F.sum(F.when(F.col("failed").bitwiseAND(F.col("bit")) != 0, F.col("docs")).otherwise(0)).alias("failing"),
        F.sum(F.when(F.col("failed") == F.col("bit"), F.col("docs")).otherwise(0)).alias("failing_only_this"))
