"""Spelling variants: rare words that are one edit away from a much more frequent word.

Words are counted over all texts. Near words are found without comparing all pairs. The pairs
of neighbouring characters (bigrams) of each word are ordered from the rarest in the vocabulary
to the most common. One edit changes two bigrams at most, so of two that don't overlap, the
pivots, one survives in every near word. It is among the near word's rarest three, unless the near word's
third rarest is rarer than this word's; then it is the other way round. Dynamic programming picks the pivots that the fewest
words share. They are joined with the rarest bigrams of words of fitting length, at the places
to which the edits can have moved them, and what is found is verified.

A word is a run of letters; A-Z is lower-cased. Lengths and places count code points. Null and
empty texts have no words.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.session import cut_lineage

#: Letters of ASCII and Latin-1; the range includes the signs for times and division.
LETTERS = r"[A-Za-zÀ-ÿ]+"
MIN_LENGTH, MIN_COUNT = 6, 5
#: How much more frequent a word must be to count as the right form of a near one.
RATIO = 5

#: Up to so many different bigrams are sent to every task; more are joined by a shuffle.
BROADCAST_GRAMS = 100_000

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def letter_runs(text: F.Column) -> F.Column:
    """All runs of letters in a text, in order, in lower case."""
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower()), F.lit(LETTERS), F.lit(0))


def word_counts(docs: DataFrame, text: str = "text", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n) of each word of at least `min_length` characters and `min_count` occurrences.

    Every task counts its own words first, so a frequent word is not gathered in one place.
    """
    runs = docs.select(F.explode(F.filter(letter_runs(F.col(text)), lambda w: F.length(w) >= min_length)).alias("word"))
    return runs.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def pivots(grams: list[tuple[int, int]], count: int) -> list[int]:
    """Places of `count` bigrams that don't overlap and cost least together, from (place, cost) in order of places."""
    best = [[(cost, (place,)) for place, cost in grams]]
    for _ in range(count - 1):
        longer = []
        for i, (place, cost) in enumerate(grams):
            before = [b for b in best[-1][:i] if b and b[1][-1] + 2 <= place]
            longer.append((min(before)[0] + cost, min(before)[1] + (place,)) if before else None)
        best.append(longer)
    return list(min(b for b in best[-1] if b)[1])


def near_words(words: DataFrame, edits: int = 1) -> DataFrame:
    """(a, b) with a < b for all words at most `edits` inserted, deleted or replaced characters apart.

    `words` has distinct words in `word`, each of at least 2 * edits + 2 characters.
    """
    size = 2 * edits + 1
    grams = words.select("word", F.posexplode(F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substr("word", i, F.lit(2)))).alias("place", "gram"))
    shared = cut_lineage(grams.groupBy("gram").agg(F.count("*").alias("cost")))
    if shared.count() <= BROADCAST_GRAMS:
        shared = F.broadcast(shared)
    ranked = (grams.join(shared, "gram").groupBy("word").agg(F.sort_array(F.collect_list(F.struct("cost", "gram", "place"))).alias("grams"))
              .withColumn("last", F.get("grams", F.lit(size - 1)))
              .withColumn("grams", F.filter("grams", lambda g: F.struct(g["cost"], g["gram"]) <= F.struct("last.cost", "last.gram"))))

    @F.pandas_udf("array<int>")
    def chosen(places: pd.Series, costs: pd.Series) -> pd.Series:
        return pd.Series([pivots(sorted(zip(p.tolist(), c.tolist())), edits + 1) for p, c in zip(places, costs)])

    ranked = cut_lineage(ranked.select("word", F.length("word").alias("length"), F.col("last.cost").alias("last"), "grams", chosen("grams.place", "grams.cost").alias("pivots")))
    index = ranked.select(F.col("word").alias("b"), F.col("length").alias("b_length"), F.col("last").alias("b_last"), F.inline("grams")).drop("cost")
    moves = [(grown, moved) for grown in range(-edits, edits + 1) for moved in range(-edits, edits + 1) if abs(moved) + abs(grown - moved) <= edits]
    probes = (ranked.select("word", "length", "last", F.explode(F.filter("grams", lambda g: F.array_contains("pivots", g["place"]))).alias("g"))
              .select(F.col("word").alias("a"), "last", F.col("g.gram").alias("gram"), F.inline(F.array(*[
                  F.struct((F.col("length") + grown).alias("b_length"), (F.col("g.place") + moved).alias("place")) for grown, moved in moves]))))
    found = probes.join(index, ["gram", "b_length", "place"]).where((F.col("last") <= F.col("b_last")) & (F.col("a") != F.col("b")) & (F.levenshtein("a", "b", edits) >= 0))
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def spelling_forms(counts: DataFrame, ratio: int = RATIO) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of each word in (word, n).

    `form` is the most frequent near word, the first in code point order of equals, if it occurs
    at least `ratio` (above 1) times as often; else null. `root` follows forms to the last.
    """
    counts = cut_lineage(counts)
    pairs = cut_lineage(near_words(counts))
    both = pairs.union(pairs.select("b", "a")).toDF("word", "near")
    nearest = (both.join(counts.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
               .groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")))
    forms = counts.join(nearest, "word", "left").withColumn("fits", -F.col("best.less") >= ratio * F.col("n"))
    forms = cut_lineage(forms.select("word", F.when(F.col("fits"), F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                     F.when(F.col("fits"), -F.col("best.less")).alias("form_n")))
    # counts grow by the ratio at each step and fit 63 bits, which bounds the steps; each round doubles those taken
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(63 / math.log2(ratio)))):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = cut_lineage(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
