"""Document quality rules, evaluated once and stored as one bit per rule.

`measure` adds the measurements of each text and `judge` turns them into a mask in which
bit i says that rule i failed. A policy is a named, versioned set of rules; applying one is
a bitwise test on the stored mask, so a new policy never reads a text again. `ablation`
counts what each rule removes, alone and together with others, from the masks.

Everything is made of built-in column functions. A null or empty text has no words, no
symbols and no lines, and fails `few_words`. Repeated rows are judged one by one.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemap.llm.words import SPACES, free_name, words

SYMBOLS = "#*$%&|<>"
WINDOW = 8


@dataclass(frozen=True)
class Rule:
    """A test on the measurements that is true where a document fails."""

    name: str
    fails: str


#: The order fixes the bits. Append new rules; never reorder or remove one.
RULES = (
    Rule("few_words", "n_words < 20"),
    Rule("repeated_passages", "100 * n_repeat_words > 30 * n_words"),
    Rule("many_symbols", "10 * n_symbols > n_words"),
    Rule("long_words", "word_chars > 15 * n_words"),
    Rule("repeated_words", "100 * n_same_words > 30 * n_words"),
    Rule("shouting", "2 * n_marks > n_words"),
)

#: Policies by version: the names of the rules that each one applies.
POLICIES = {
    "base": ("few_words", "repeated_passages"),
    "v1": ("few_words", "repeated_passages", "many_symbols", "long_words"),
    "v2": tuple(rule.name for rule in RULES),
}


def named(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once, though `body` uses it for every element."""
    return F.get(F.transform(F.array(value), body), 0)


def repeated_window_words(found: Column, window: int = WINDOW) -> Column:
    """How many words lie in runs of `window` words that occur twice or more in the text.

    Runs are compared by hash. The places of the repeated runs are put in order, and each
    adds the words up to the next one, so a text costs a sort, however much it repeats.
    """
    def runs(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(hashes) - (window - 1)), lambda i: F.xxhash64(F.slice(hashes, i, window)))

    def places(hashes: Column) -> Column:
        """Places of the runs that have an equal next to them once all are sorted."""
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return named(ordered, lambda rows: F.sort_array(F.transform(F.filter(rows, lambda r, k: (
            F.coalesce(F.get(rows, k + 1)["h"] == r["h"], F.lit(False)) | F.coalesce(F.get(rows, k - 1)["h"] == r["h"], F.lit(False)))), lambda r: r["i"])))

    def covered(at: Column) -> Column:
        return F.aggregate(
            at, F.struct(F.lit(0).alias("n"), F.lit(-window).alias("last")),
            lambda a, i: F.struct((a["n"] + F.least(i - a["last"], F.lit(window))).alias("n"), i.alias("last")),
            lambda a: a["n"])

    def count(hashes: Column) -> Column:
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), covered(places(hashes))).otherwise(0)

    hashed = F.transform(found, lambda w: F.xxhash64(w))
    return F.when(F.size(found) > window, named(hashed, lambda h: named(runs(h), count))).otherwise(0).cast("long")


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measurements that the rules test; `docs` keeps its other columns.

    Columns of these names in `docs` are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    found = words(F.col(text))
    lines = F.filter(F.split(whole, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    without = lambda chars: F.length(F.translate(whole, chars, ""))
    held = free_name(docs, "words")
    return docs.withColumn(held, found).withColumns({
        "n_words": F.size(held).cast("long"),
        "word_chars": without(SPACES).cast("long"),
        "n_symbols": (F.length(whole) - without(SYMBOLS)).cast("long"),
        "n_marks": (F.length(whole) - without("!")).cast("long"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
        "n_same_words": named(F.col(held), lambda found: F.size(F.filter(found, lambda w, i: (i > 0) & (F.get(found, i - 1) == w)))).cast("long"),
        "n_repeat_words": repeated_window_words(F.col(held)),
    }).drop(held)


def judge(measured: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add `failures`, a long with bit i set where rule i fails."""
    bits = [F.when(F.expr(rule.fails), F.lit(1 << i)).otherwise(0).cast("long") for i, rule in enumerate(rules)]
    mask = bits[0]
    for bit in bits[1:]:
        mask = mask.bitwiseOR(bit)
    return measured.withColumn("failures", mask)


def policy_mask(names: tuple[str, ...], rules: tuple[Rule, ...] = RULES) -> int:
    bits = {rule.name: 1 << i for i, rule in enumerate(rules)}
    return sum(bits[name] for name in set(names))


def passes(policy: str, failures: str = "failures") -> Column:
    """Whether a document passes every rule of a policy, from its stored mask."""
    return F.col(failures).bitwiseAND(F.lit(policy_mask(POLICIES[policy]))) == 0


def ablation(ledger: DataFrame, policy: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that fail nothing else.

    The second figure is what the policy would keep in addition without the rule. One row
    per rule, also over an empty ledger. Masks are counted first, so few rows are shuffled.
    """
    mask = policy_mask(POLICIES[policy], rules)
    counted = ledger.select(F.col("failures").bitwiseAND(F.lit(mask)).alias("m")).groupBy("m").count()
    sums = []
    for i, rule in enumerate(rules):
        if mask >> i & 1:
            for kind, test in (("failed", F.col("m").bitwiseAND(F.lit(1 << i)) != 0), ("failed_alone", F.col("m") == 1 << i)):
                sums.append(F.coalesce(F.sum(F.when(test, F.col("count"))), F.lit(0)).alias(f"{rule.name}.{kind}"))
    total = counted.agg(*sums)
    return total.select(F.inline(F.array(*[
        F.struct(F.lit(rule.name).alias("rule"), F.col(f"`{rule.name}.failed`").alias("failed"), F.col(f"`{rule.name}.failed_alone`").alias("failed_alone"))
        for i, rule in enumerate(rules) if mask >> i & 1])))
