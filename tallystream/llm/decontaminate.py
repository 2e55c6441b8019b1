"""Find benchmark passages in training texts through a positional inverted index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystream.llm.urls import LOWER, UPPER
from tallystream.session import fresh_dir

_BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def split_words(text: Column) -> Column:
    """Words with ``A-Z`` lower-cased; an empty one at either end where the text starts or ends with none."""
    text = F.coalesce(text, F.lit(""))
    lowered = F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.split(lowered, _BREAK)


def text_key(text: Column) -> list[Column]:
    """128 bits that stand for a text; equal texts share their postings' results."""
    return [F.xxhash64(F.lit(1), text).alias("k1"), F.xxhash64(F.lit(2), text).alias("k2")]


def write_index(documents: DataFrame, path: str, text_col: str = "text") -> None:
    """Store the postings ``(word, k1, k2, at)`` of every word of every text."""
    # Keys first: beside the explode they would be worked out anew for each word.
    (documents.select(*text_key(F.col(text_col)), split_words(F.col(text_col)).alias("words")).select("k1", "k2", F.posexplode("words").alias("at", "word"))
     .where("word != ''").write.option("compression", "zstd").parquet(path))


def _stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write and reread a table, so that the planner knows its size before it chooses a join."""
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _items(phrases: DataFrame, item_col: str, phrase_col: str) -> DataFrame:
    """``(phrase, item, words)`` of all phrases that have an id and a word; ``phrase`` is a short key."""
    return (phrases.where(F.col(item_col).isNotNull())
            .select(F.col(item_col).cast("string").alias("item"), F.filter(split_words(F.col(phrase_col)), lambda w: w != "").alias("words"))
            .where(F.size("words") > 0).distinct().withColumn("phrase", F.xxhash64("item", "words")))


def _postings(index: DataFrame, terms: DataFrame) -> DataFrame:
    """How many postings each word of ``terms`` has; words without any are left out."""
    vocabulary = _stored(terms.select("word").distinct(), "decontaminate-terms")
    return index.join(vocabulary, "word").groupBy("word").agg(F.count("*").alias("postings"))


def find_phrases(spark: SparkSession, index_path: str, texts: DataFrame, phrases: DataFrame, width: int = 10,
                 text_col: str = "text", item_col: str = "item_id", phrase_col: str = "text") -> DataFrame:
    """Every place where ``width`` successive words of a phrase occur in an indexed text.

    Returns ``(k1, k2, item, start, size)``.  A phrase of fewer words, but not
    none, must occur whole.  For each window of each phrase, the two words with
    the fewest postings are looked up; their lists, moved by the words' places
    in the phrase, must meet.  Only where they do is the text itself compared.
    The index is read for the phrases' words alone, and shuffled only if those
    are too many to broadcast.
    """
    index = spark.read.parquet(index_path)
    items = _items(phrases, item_col, phrase_col)
    terms = items.select("phrase", F.posexplode("words").alias("place", "word"))
    # Windows that hold a word without postings can't occur.
    size = F.least(F.lit(width), F.size("words"))
    windows = (items.select("phrase", size.alias("size"), F.explode(F.sequence(F.lit(0), F.size("words") - size)).alias("start"))
               .withColumn("place", F.explode(F.sequence(F.col("start"), F.col("start") + F.col("size") - 1))))
    ranked = (windows.join(terms.join(_postings(index, terms), "word"), ["phrase", "place"]).groupBy("phrase", "start", "size")
              .agg(F.sort_array(F.collect_list(F.struct("postings", "place", "word"))).alias("by_rarity")).where(F.size("by_rarity") == F.col("size")))
    # Windows with the same two words at the same places are looked up once.
    chosen = (ranked.select("phrase", F.slice("by_rarity", 1, 2).alias("terms")).distinct()
              .select("phrase", F.transform("terms", lambda t: t["place"]).alias("places"), F.explode("terms").alias("term"))
              .select("phrase", F.element_at("places", 1).alias("rarest"), F.element_at("places", -1).alias("second"), "term.place", "term.word"))
    chosen = _stored(chosen, "decontaminate-terms")
    # Copies of a text share their key, so places are compared, not counted.
    meeting = (index.join(chosen, "word").groupBy("k1", "k2", "phrase", "rarest", "second", (F.col("at") - F.col("place")).alias("shift"))
               .agg(F.min("place").alias("low"), F.max("place").alias("high"))
               .where((F.col("low") < F.col("high")) | (F.col("rarest") == F.col("second"))).select("k1", "k2", "phrase", "shift").distinct())
    meeting = _stored(meeting, "decontaminate-candidates")
    held = texts.select(*text_key(F.col(text_col)), F.col(text_col).alias("text")).join(meeting.select("k1", "k2").distinct(), ["k1", "k2"], "left_semi")
    held = held.dropDuplicates(["k1", "k2"]).select("k1", "k2", split_words(F.col("text")).alias("own"))
    pairs = meeting.join(items.select("phrase", "item", "words"), "phrase").join(held, ["k1", "k2"])
    same = lambda w: ((w + F.col("shift") >= 0) & (F.slice("own", F.greatest(w + F.col("shift"), F.lit(0)) + 1, size) == F.slice("words", w + 1, size)))
    return (pairs.select("k1", "k2", "item", "shift", size.alias("size"),
                         F.explode(F.filter(F.sequence(F.lit(0), F.size("words") - size), same)).alias("at"))
            .select("k1", "k2", "item", (F.col("shift") + F.col("at")).alias("start"), "size").distinct())


def find_close_terms(spark: SparkSession, index_path: str, phrases: DataFrame, terms: int = 4, within: int = 20,
                     item_col: str = "item_id", phrase_col: str = "text") -> DataFrame:
    """Places where a phrase's rarest words stand close together, in any order and with other words between them.

    Looks for the ``terms`` different words of each phrase that have the fewest
    postings (ties: the smallest word first).  Returns ``(k1, k2, item, start, size)``: at ``start`` stands one
    of them, and the ``size`` words from there, ``within`` at most, are the fewest
    that hold all.  Phrases of which the index holds fewer different words give no rows.
    Texts are known by their ``text_key``.
    """
    index = spark.read.parquet(index_path)
    words = _items(phrases, item_col, phrase_col).select("item", F.explode("words").alias("word")).distinct()
    rarest = (words.join(_postings(index, words), "word").groupBy("item").agg(F.sort_array(F.collect_list(F.struct("postings", "word"))).alias("by_rarity"))
              .where(F.size("by_rarity") >= terms).select("item", F.explode(F.slice("by_rarity", 1, terms)["word"]).alias("word")))
    rarest = _stored(rarest, "decontaminate-terms")
    # Each stretch of ``within`` words lies in its first word's block and the next one, so no text is gathered whole.
    block = F.floor(F.col("at") / within)
    near = (index.join(rarest, "word").withColumn("block", F.explode(F.array(block - 1, block)))
            .groupBy("k1", "k2", "item", "block").agg(F.sort_array(F.collect_set(F.struct("at", "word"))).alias("places"), F.count_distinct("word").alias("held"))
            .where(F.col("held") == terms))
    own = F.filter("places", lambda p: F.floor(p["at"] / within) == F.col("block"))
    follow = F.filter("places", lambda p: (p["at"] >= F.col("start")) & (p["at"] < F.col("start") + within))
    # The last of the words' first places ends the stretch.
    first = F.transform(F.array_distinct(F.col("follow")["word"]), lambda w: F.filter("follow", lambda p: p["word"] == w)[0]["at"])
    return (near.select("k1", "k2", "item", "places", F.explode(own["at"]).alias("start")).withColumn("follow", follow)
            .select("k1", "k2", "item", "start", first.alias("first")).where(F.size("first") == terms)
            .select("k1", "k2", "item", "start", (F.array_max("first") - F.col("start") + 1).alias("size")))


def contamination(documents: DataFrame, benchmark: DataFrame, width: int = 10, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", phrase_col: str = "text") -> DataFrame:
    """How much of each document stands in benchmark items.

    Returns a row per input row: the id, ``n_words``, ``n_hit`` (words inside any
    occurrence), ``n_items``, ``items_sha256`` (of the ids, sorted as strings and
    joined by commas) and ``contaminated``.  Null texts have no words; items
    without an id or words match nothing.  Other columns are ignored.
    """
    spark = documents.sparkSession
    path = fresh_dir(spark, "word-index")
    write_index(documents, path, text_col)
    hits = _stored(find_phrases(spark, path, documents, benchmark, width, text_col, item_col, phrase_col), "decontaminate-hits")
    places = hits.select("k1", "k2", "start", (F.col("start") + F.col("size")).alias("end")).groupBy("k1", "k2", "start").agg(F.max("end").alias("end"))
    before = Window.partitionBy("k1", "k2").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    covered = (places.withColumn("done", F.coalesce(F.max("end").over(before), F.lit(0)))
               .groupBy("k1", "k2").agg(F.sum(F.greatest(F.lit(0), F.col("end") - F.greatest("start", "done"))).alias("n_hit")))
    named = hits.groupBy("k1", "k2").agg(F.sort_array(F.collect_set("item")).alias("items"))
    texts = documents.select(F.col(id_col), *text_key(F.col(text_col)),
                             F.coalesce(F.regexp_count(F.col(text_col), F.lit(_WORD)), F.lit(0)).cast("long").alias("n_words"))
    return (texts.join(covered.join(named, ["k1", "k2"]), ["k1", "k2"], "left")
            .select(id_col, "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
                    F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"))
            .withColumn("contaminated", F.col("n_hit") > 0))
