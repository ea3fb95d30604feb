"""Spelling variants: words that differ by one letter, and the frequent form that each rare one leads to.

A word is the set of its letters with their multiplicity, a binary vector with a place for
every letter's first, second, ... occurrence. One inserted, deleted or replaced letter changes
at most two places. So when the places are dealt into four parts, at least two parts of both
words agree, and a word's signatures are all its choices of two parts. Such an edit also leaves
one half of the shorter word alone, which each signature names too. Words that share a signature
are compared letter by letter; no other words can be near.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transloom.session import new_run_dir
from transloom.sources.sinks import write_table

#: Letters of western European languages, as far as they are one code point.
RUN = r"[A-Za-zÀ-ÿ]+"
MIN_LETTERS, MIN_COUNT = 5, 3
#: How much more frequent than a word its form must be.
LEAD = 2
#: Parts of the vector, and how many of them one edit can touch.
PARTS, TOUCHED = 4, 2

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words_in(docs: DataFrame) -> DataFrame:
    """``doc_id, word`` for every run of letters in ``text``, with A-Z lower-cased. A null text has none."""
    text = F.translate("text", _CAPITALS, _CAPITALS.lower())
    return docs.select("doc_id", F.explode(F.regexp_extract_all(text, F.lit(RUN), F.lit(0))).alias("word"))


def _parts() -> list[Column]:
    """The parts of the letter vector of ``word``: each the text of its letters and their occurrences."""
    letters = F.array_sort(F.split("word", ""))
    places = F.transform(letters, lambda c, i: F.struct(c.alias("letter"), (i + 1 - F.array_position(letters, c)).alias("nth")))
    held = lambda part: F.filter(places, lambda p: F.pmod(F.ascii(p["letter"]) + p["nth"], F.lit(PARTS)) == part)
    return [F.array_join(F.transform(held(part), lambda p: F.concat(p["letter"], p["nth"].cast("string"))), "") for part in range(PARTS)]


def _signed(words: DataFrame, missing: int) -> DataFrame:
    """``signature, word``: signatures of words in pairs whose shorter word has ``missing`` letters less."""
    shorter = F.length("word") - missing
    half = F.floor(shorter / 2).cast("int")
    ends = [F.concat(F.lit("<"), F.left("word", half)), F.concat(F.lit(">"), F.right("word", half))]
    kept = combinations(range(PARTS), PARTS - TOUCHED)
    signatures = [F.xxhash64(F.lit(",".join(map(str, keep))), *[F.col("parts")[part] for part in keep], shorter, end) for keep in kept for end in ends]
    return words.withColumn("parts", F.array(*_parts())).select(F.explode(F.array(*signatures)).alias("signature"), "word")


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of words, each in both orders, that differ by exactly one inserted, deleted or replaced code point.

    ``words`` has distinct words of at least four letters in ``word``.
    """
    shorter = _signed(words, 0).withColumnRenamed("word", "a")
    other = _signed(words, 0).union(_signed(words, 1)).withColumnRenamed("word", "b")
    found = (shorter.join(other, "signature").where((F.length("a") < F.length("b")) | (F.col("a") < F.col("b")))
             .where(F.levenshtein("a", "b", 1) == 1).select("a", "b").distinct())
    return found.union(found.select("b", "a"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: the last word that the forms of each word lead to. Every round doubles the steps taken."""
    spark = forms.sparkSession
    reached = forms.select("word", F.col("form").alias("root"))
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = write_table(reached.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
                           new_run_dir(spark, "roots") + "/t")
        reached = step.select("word", "root")
        if step.where("moved").isEmpty():
            return reached


def spelling_variants(words: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, lead: int = LEAD) -> DataFrame:
    """Words and the forms that they are variants of: ``word, form, root, n, n_near, form_n``.

    ``words`` has one row per occurrence in ``word``; other columns are ignored. Words with fewer code points or
    occurrences (``n``) are left out; null is no word, and an empty table gives no rows. ``n_near`` counts the
    words at a distance of one edit. ``form`` is the most frequent of them (of equals the first in code-point
    order) if it is at least ``lead`` times as frequent as the word, else null; ``form_n`` is its count. ``root``
    is where a chain of forms ends: the word itself if it has no form. ``min_letters`` is 4 or more, ``lead`` above 1.
    """
    spark = words.sparkSession
    counts = write_table(words.where(F.length("word") >= min_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count),
                         new_run_dir(spark, "words") + "/t")
    of_b = counts.select(F.col("word").alias("b"), F.col("n").alias("n_b"))
    near = (near_words(counts.select("word")).join(of_b, "b").groupBy(F.col("a").alias("word"))
            .agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("n_b")).alias("less"), F.col("b").alias("form"))).alias("best")))
    leads = -F.col("best.less") >= lead * F.col("n")
    found = write_table(counts.join(near, "word", "left").select(
        "word", F.when(leads, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(leads, -F.col("best.less")).alias("form_n")), new_run_dir(spark, "forms") + "/t")
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
