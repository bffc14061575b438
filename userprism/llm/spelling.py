"""Spelling variants: words that differ by one character, grouped under the usual form.

Each word is closed with a terminator and rotated, so that an edit at any place becomes
one at the end: words that differ by a replaced character share the rotation up to that
character, and a word that lacks it is that shared rotation itself. All rotations are
sorted; words with a common one lie side by side. A group holds at most one word for
each character that can stand in the gap, and one without, so it never grows with the data.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from userprism.llm.columns import whole_text
from userprism.session import materialize

# Letters A-Z, a-z and U+00C0 to U+00FF, the latter two bytes in UTF-8.
RUN = re.compile(rb"(?:[A-Za-z]|\xc3[\x80-\xbf])+")
END = "\0"


def word_counts(docs: DataFrame, text: str = "text", length: int = 7, count: int = 2, room: int = 200_000) -> DataFrame:
    """``word`` and ``n``: words of at least ``length`` characters that occur ``count`` times or more.

    Words are maximal runs of Latin letters in whole texts, with A-Z in lower case; a null
    text has none. Tasks add up their words before the shuffle, ``room`` different ones at
    a time.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()

        def ready() -> pa.RecordBatch:
            words = pa.array([w.decode() for w in found], pa.string())
            batch = pa.RecordBatch.from_arrays([words, pa.array(found.values(), pa.int64())], ["word", "n"])
            found.clear()
            return batch

        for batch in batches:
            for value in batch.column(0):
                found.update([w for w in RUN.findall(value.as_py().encode().lower()) if len(w) >= length])
                if len(found) > room:
                    yield ready()
        yield ready()

    counted = docs.select(whole_text(text).alias("text")).mapInArrow(count_words, "word string, n long")
    return counted.where(F.length("word") >= length).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= count)


def near_words(words: DataFrame) -> DataFrame:
    """``words`` (different ``word``, ``n``) with ``n_near``, the number of words one edit away, and the most frequent of them.

    An edit inserts, deletes or replaces one character. ``best`` holds that word's negative
    ``n`` and the word, the smallest of equally frequent ones; it is null if there is none.
    """
    step, at = F.col("step"), F.expr("step div 2")
    skips = step % 2 == 1
    rotated = words.select("word", "n", F.explode(F.sequence(F.lit(0), 2 * F.length("word"))).alias("step")).select(
        "word", "n", skips.alias("skips"), (step == 0).alias("first"),
        # Of equal letters in a row, leaving out any gives the same word: only the first counts.
        (skips & ((at == 0) | (F.substr("word", at + 1, F.lit(1)) != F.substr("word", at, F.lit(1))))).alias("fresh"),
        F.concat(F.substr("word", at + 1 + step % 2), F.lit(END), F.substr("word", F.lit(1), at)).alias("rotation"),
    )
    group = Window.partitionBy("rotation").orderBy(F.desc("n"), "word").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    entry = F.struct((-F.col("n")).alias("n"), "word")
    scanned = rotated.withColumns({
        "size": F.count("*").over(group),
        "whole": F.max((~F.col("skips")).cast("int")).over(group),
        "longer": F.sum(F.col("fresh").cast("int")).over(group),
        "top": F.first(entry).over(group),
        "second": F.nth_value(entry, 2).over(group),
    }).where("size > 1 or first")
    replaced = F.col("size") - 1 - F.col("whole")
    near = F.when(F.col("skips"), replaced + F.when(F.col("fresh"), F.col("whole")).otherwise(0)).otherwise(F.col("longer"))
    other = F.when(F.col("top.word") == F.col("word"), F.col("second")).otherwise(F.col("top"))
    return scanned.groupBy("word").agg(F.max("n").alias("n"), F.sum(near).alias("n_near"), F.min(other).alias("best"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where the links from ``word`` to ``form`` lead in the end.

    Every round doubles the way that each word has gone, so few are needed. Links must
    not form a circle.
    """
    links = materialize(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = links.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved"))
        links = materialize(moved, "forms")
        if links.where("moved").isEmpty():
            return links.drop("moved")


def spelling_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """Each word's usual form: the most frequent word one edit away, if ``ratio`` times as frequent.

    ``words`` has different words and their counts ``n``; rows with a null are left out and
    other columns ignored. Returns ``word``, ``n``, ``n_near``, ``form`` and ``form_n`` (null for a
    word that is its own form) and ``root``, the word reached from form to form.
    """
    near = near_words(words.select("word", F.col("n").cast("long").alias("n")).dropna())
    found = F.when(-F.col("best.n") >= ratio * F.col("n"), F.col("best"))
    formed = materialize(near.select("word", "n", "n_near", found["word"].alias("form"), (-found["n"]).alias("form_n")), "near-words")
    roots = last_forms(formed.where("form is not null"))
    return formed.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
