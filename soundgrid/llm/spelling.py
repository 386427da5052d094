"""Spelling variants among the words of a corpus, found by sorting the rotations of words.

A word ends with a mark and is turned so that any of its letters comes last. Words that differ in this letter then share
all that is before it, and a word without the letter is just that. So sorting the rotations puts all words that are one
edit apart next to each other, in groups no larger than the alphabet, for each place of an edit.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from soundgrid.session import materialize

LETTERS = r"[A-Za-zÀ-ÿ]+"
MARK = "$"


def count_words(documents: DataFrame, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """How often each word occurs in all texts, with a-z for A-Z: word, n. Shorter and rarer words are left out."""
    found = documents.select(F.explode(F.regexp_extract_all(F.col("text").cast("string"), F.lit(LETTERS), F.lit(0))).alias("word"))
    # Upper-case letters are replaced once for each different word.
    exact = found.groupBy("word").agg(F.count("*").alias("n")).where(F.char_length("word") >= least_length)
    lower = F.translate("word", string.ascii_uppercase, string.ascii_lowercase)
    return exact.groupBy(lower.alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def rotations(words: DataFrame) -> DataFrame:
    """Every rotation of every word, cut before the letter that an edit may change: ring, last, word, n.

    ``last`` is that letter, or null for a rotation that is whole, as other words have one letter more.
    """
    length = F.char_length("word")
    at = F.explode(F.sequence(F.lit(0), length)).alias("at")
    ring = F.concat(F.expr("substring(word, at + 1)"), F.lit(MARK), F.expr("substring(word, 1, at)"))
    turned = words.select("word", "n", length.alias("length"), at)
    cut = turned.where("at > 0").select(F.concat(F.expr("substring(word, at + 1)"), F.lit(MARK), F.expr("substring(word, 1, at - 1)")).alias("ring"), F.expr("substring(word, at, 1)").alias("last"), "word", "n")
    return cut.union(turned.select(ring.alias("ring"), F.lit(None).cast("string").alias("last"), "word", "n"))


def _nearest(words: DataFrame) -> DataFrame:
    """For each word with words one edit away: how many they are, and the most frequent of them with its count."""
    group = Window.partitionBy("ring")
    ranked = group.orderBy(F.desc("n"), "word")
    whole = F.col("last").isNull()
    # "aab" becomes "ab" without either a, but is one neighbour of it: it counts where the letter before is another one.
    doubled = ~whole & F.endswith("ring", F.col("last"))

    def total(condition: Column) -> Column:
        return F.sum(F.when(condition, 1).otherwise(0)).over(group)

    same_length = total(~whole) - 1
    near = F.when(whole, total(~whole & ~doubled)).otherwise(same_length + F.when(doubled, 0).otherwise(total(whole)))
    this = F.struct("n", "word")
    first = F.first(this).over(ranked)
    second = F.nth_value(this, 2).over(ranked.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    best = F.when(first["word"] == F.col("word"), second).otherwise(first)
    met = rotations(words).select("word", near.alias("near"), best.alias("best")).where("best is not null")
    smallest = F.min(F.struct((-F.col("best.n")).alias("rank"), F.col("best.word").alias("form")))
    return met.groupBy("word").agg(F.sum("near").alias("n_near"), smallest.alias("top")).select("word", "n_near", "top.form", (-F.col("top.rank")).alias("form_n"))


def spelling_variants(documents: DataFrame, ratio: int = 2, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """Words of all texts with the more frequent word that each may be a variant of: word, form, root, n, n_near, form_n.

    Words are the longest runs of Latin letters in ``text``, with a-z for A-Z; null and empty texts have none. Two words are
    near if one letter is inserted, deleted or replaced. form is the near word that is most frequent (of equal ones the first
    in the order of code points), if it occurs at least ``ratio`` times as often as the word; else it is null. root is
    reached by following forms to the last. Other columns are ignored.
    """
    if ratio < 2:
        raise ValueError("ratio must be 2 or more, so that forms lead to an end")
    words = materialize(count_words(documents, least_length, least_count))
    found = words.join(_nearest(words), "word", "left").withColumn("n_near", F.coalesce("n_near", F.lit(0)))
    accepted = F.col("form_n") >= ratio * F.col("n")
    found = materialize(found.select("word", "n", "n_near", F.when(accepted, F.col("form")).alias("form"), F.when(accepted, F.col("form_n")).alias("form_n")))
    steps = materialize(found.where("form is not null").select("word", F.col("form").alias("root")))
    while True:
        # Every round follows twice as many forms as the one before.
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = materialize(steps.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if steps.where("moved").isEmpty():
            break
    return found.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
