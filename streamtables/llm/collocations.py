"""Phrases whose words occur together more often than apart.

Every word opens one window with the words that follow it, filled up with nulls
at the end of a piece of text. Only these longest windows are counted. ROLLUP then
sums their counts over shorter and shorter beginnings, which gives the counts of
all shorter phrases and single words.

Most windows occur once and can't hold a frequent phrase. To keep them out of the
shuffle, windows end where two neighbouring words are known to meet too rarely.
Hashes of word pairs are counted for that; a bitmap of fixed size keeps the
frequent ones. A wrong bit makes a window longer than needed, never a count wrong.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamtables.llm.batches import ascii_lower, saved

BREAKS = r"[.,;:!?\x0A-\x0D]"
EXACT = "decimal(38,0)"
BITS = 1 << 27  # 2^21 rows of 64 bits at most


def _windows(docs: DataFrame, longest: int) -> DataFrame:
    """lang and columns w1, w2, ...: each word and those that follow it in its piece."""
    pieces = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"),
                         F.explode(F.split(ascii_lower(F.col("text")), BREAKS)).alias("piece"))
    words = (pieces.select("lang", F.split(F.trim("piece", F.lit(" \t")), r"[ \t]+").alias("words"))
             .select("lang", "words", F.posexplode("words").alias("at", "w1")).where("w1 <> ''"))
    return words.select("lang", "w1", *(F.get("words", F.col("at") + k).alias(f"w{k + 1}")
                                        for k in range(1, longest)))


def _place(first: str, second: str) -> Column:
    return F.pmod(F.xxhash64("lang", first, second), F.lit(BITS))


def _bit(place: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))


def _frequent_pairs(docs: DataFrame, least: int) -> DataFrame:
    """word and bits: where two neighbouring words with ``least`` occurrences may lie."""
    pairs = _windows(docs, 2).where("w2 is not null").groupBy(
        F.xxhash64("lang", "w1", "w2").alias("pair")).count().where(F.col("count") >= least)
    place = F.pmod("pair", F.lit(BITS))
    return pairs.groupBy(F.floor(place / 64).alias("word")).agg(F.bit_or(_bit(place)).alias("bits"))


def phrase_counts(docs: DataFrame, longest: int, least: int) -> DataFrame:
    """lang, phrase (array of words) and its count, for all with ``least`` occurrences.

    The empty phrase carries the number of all words of a language.
    """
    columns = [f"w{k + 1}" for k in range(longest)]
    windows, known = _windows(docs, longest), saved(_frequent_pairs(docs, least))
    for first, second in zip(columns, columns[1:]):
        place = _place(first, second)
        windows = (windows.withColumn("word", F.floor(place / 64))
                   .join(F.broadcast(known), "word", "left")
                   .withColumn(second, F.when(F.col(first).isNotNull()
                                              & (F.col("bits").bitwiseAND(_bit(place)) != 0),
                                              F.col(second))).drop("word", "bits"))
    full = windows.groupBy("lang", *columns).agg(F.count("*").alias("count"))
    shorter = (full.rollup("lang", *columns[:-1])
               .agg(F.sum("count").alias("count"), F.grouping_id().alias("level")))
    # Bit k of level is set where the k-th column from the right is summed over.
    words = F.slice(F.array(*columns[:-1]), 1, longest - 1 - F.bit_count("level"))
    every = full.select("lang", F.array(*columns).alias("phrase"), "count").unionAll(
        shorter.where(F.col("level") < 2**(longest - 1)).select("lang", words, "count"))
    # One condition on the count and the words, so that both parts read the same shuffle.
    whole = F.size(F.array_compact("phrase")) == F.size("phrase")
    return every.where(F.when((F.col("count") >= least) | (F.size("phrase") == 0), whole))


def _joined(words: Column) -> Column:
    return F.array_join(words, " ")


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, covered: int = 50,
                 top: int = 2000) -> DataFrame:
    """The best phrases of 2 to ``longest`` words in each language.

    Reads text and lang; null counts as empty text and as language ``und``. Texts
    are lower-cased (A-Z), cut at punctuation and line breaks, then at spaces and
    tabs. Phrases with fewer than ``least`` occurrences don't count, nor do those
    that lie in a longer phrase with at least ``covered`` percent of their
    occurrences. A phrase is cut in two where its parts l and r bind least; its
    score is floor(1000000 * a * a / (l * r)) for a occurrences.

    Returns lang, rank (from 1), phrase, a, l, r, n (all words of the language)
    and score. Ties go to the more frequent phrase, then by phrase in byte order.
    """
    counts = saved(phrase_counts(docs, longest, least))
    phrases = counts.where("size(phrase) > 1")
    parts = counts.where("size(phrase) between 1 and " + str(longest - 1)).select(
        "lang", _joined("phrase").alias("part"), F.col("count").cast(EXACT).alias("times"))
    exact = F.col("count").cast(EXACT)
    cuts = phrases.select(
        "lang", "phrase", exact.alias("a"), F.explode(F.expr("sequence(1, size(phrase) - 1)")).alias("cut")
    ).withColumn("first", _joined(F.slice("phrase", 1, F.col("cut")))).withColumn(
        "rest", _joined(F.slice("phrase", F.col("cut") + 1, F.size("phrase"))))
    scored = (cuts.join(parts.select("lang", F.col("part").alias("first"), F.col("times").alias("l")),
                        ["lang", "first"])
              .join(parts.select("lang", F.col("part").alias("rest"), F.col("times").alias("r")),
                    ["lang", "rest"])
              .withColumn("score", F.expr("(1000000 * a * a) div (l * r)"))
              .groupBy("lang", _joined("phrase").alias("phrase"), "a")
              .agg(F.min(F.struct("score", "cut", "l", "r")).alias("best")))
    inner = phrases.where("size(phrase) > 2").select("lang", F.col("count").alias("longer"), F.explode(F.expr(
        "flatten(transform(sequence(2, size(phrase) - 1), n -> transform("
        "sequence(1, size(phrase) - n + 1), at -> array_join(slice(phrase, at, n), ' '))))")).alias("phrase"))
    inner = inner.groupBy("lang", "phrase").agg(F.max("longer").cast(EXACT).alias("longer"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    total = counts.where("size(phrase) = 0").select("lang", F.col("count").alias("n"))
    return (scored.join(inner, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a")))
            .select("lang", "phrase", "a", "best.*").withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= top).join(total, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase",
                    *(F.col(c).cast("long").alias(c) for c in ("a", "l", "r", "n", "score"))))
