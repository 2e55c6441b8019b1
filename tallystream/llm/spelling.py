"""Group spelling variants: words one letter apart, found by exact signatures of their letters."""

from __future__ import annotations

import string
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystream.session import materialize

#: A word is a run of these characters.
LETTERS = r"A-Za-zÀ-ÿ"
PARTS = 5


def words(documents: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per word of each whole text, with ``A-Z`` in lower case, beside the columns to ``keep``; null has none."""
    found = documents.select(*keep, F.explode(F.split(text_col, f"[^{LETTERS}]+")).alias("word")).where("word != ''")
    plain = F.octet_length("word") == F.length("word")
    return found.withColumn("word", F.when(plain, F.lower("word")).otherwise(F.translate("word", string.ascii_uppercase, string.ascii_lowercase)))


def signatures(word: Column) -> Column:
    """Keys of which two words one letter apart share at least one.

    A word's letters, each numbered among its equals, form a set, dealt into ``PARTS``
    parts by a hash.  A replaced letter changes two members at most, so words of one
    length agree without some two parts.  An added letter changes one, so such words
    agree without some one part; these keys also name the longer word's length.
    """
    letters = F.array_sort(F.split(word, ""))
    members = F.transform(letters, lambda letter, at: F.xxhash64(letter, at - F.array_position(letters, letter)))

    def part(k: int) -> Column:
        return F.aggregate(members, F.lit(0).cast("long"),
                           lambda held, member: F.when(F.pmod(member, F.lit(PARTS)) == k, held.bitwiseXOR(member)).otherwise(held))

    def keys(parts: Column) -> Column:
        each = [parts[k] for k in range(PARTS)]
        size = F.length(word)
        replaced = [F.xxhash64(size, F.lit(f"{drop}"), *[each[k] for k in range(PARTS) if k not in drop]) for drop in combinations(range(PARTS), 2)]
        added = [F.xxhash64(size + more, F.lit(f"{drop}"), *[each[k] for k in range(PARTS) if k != drop]) for drop in range(PARTS) for more in (0, 1)]
        return F.array(*replaced, *added)

    # The one-element array computes the parts once for all keys.
    return F.transform(F.array(F.array(*[part(k) for k in range(PARTS)])), keys)[0]


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Pairs ``(word, n, near, near_n)``, in both directions, that differ by one inserted, deleted or replaced code point.

    ``vocabulary`` holds distinct words with their counts ``n``.  Words meet by equal
    signatures, and the edit distance is checked inside the join, so that only true
    pairs leave it.
    """
    signed = materialize(vocabulary.select("word", "n", F.explode(signatures(F.col("word"))).alias("key")))
    left, right = signed, signed.select("key", F.col("word").alias("near"), F.col("n").alias("near_n"))
    close = (F.col("word") < F.col("near")) & (F.levenshtein("word", "near", 1) == 1)
    pairs = materialize(left.join(right, (left["key"] == right["key"]) & close).select("word", "n", "near", "near_n").distinct())
    return pairs.union(pairs.select("near", "near_n", "word", "n"))


def spelling_forms(words: DataFrame, least_length: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """Point each word at the far more frequent word one letter away, if there is one.

    ``words`` has a row per occurrence in the column ``word``; nulls and other columns
    count for nothing, and an empty table gives an empty one.  Words of fewer than
    ``least_length`` code points or ``least_count`` occurrences are left out.
    ``form`` is the near word of the largest count (of equals, the first in code-point
    order) if that is at least ``ratio`` times the word's own.  ``root`` is where
    following forms ends.  Returns ``word, form, root, n, n_near, form_n``.
    """
    if ratio < 2:
        raise ValueError("ratio must be 2 or more, so that forms never lead in a circle")
    vocabulary = materialize(words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("word")))
    near = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    enough = -F.col("best.less") >= ratio * F.col("n")
    found = materialize(vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(enough, F.col("best.word")).alias("form"), F.when(enough, -F.col("best.less")).alias("form_n")))
    # Each pass doubles how many forms are followed.
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialize(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = moved.drop("moved")
        if moved.where("moved").isEmpty():
            break
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
