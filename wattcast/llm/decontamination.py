"""Benchmark passages in training text, found through a positional inverted index.

The index is a table of postings ``(term, doc_id, pos)`` of every training word that some benchmark
item uses; other words cannot take part in a match. A phrase is looked up from its rarest terms:
the two shortest posting lists are shifted by the terms' offsets and intersected, and only the
documents that survive are read again for the remaining terms. Altered copies, with words inserted,
dropped or changed, are found from rare terms near their places. Everything runs as DataFrame
operations in the JVM.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattcast.llm.common import table, written
from wattcast.operators.joins import broadcast_if_small

WINDOW_WORDS = 10
#: A window that holds any item in one piece.
WHOLE_ITEM = (1 << 31) - 1
#: Altered copies: how far words may shift, how many words in a row are compared, and which share of
#: them must be in place. Ordinary text of the same language reaches about half of that share.
NEAR_WORDS, NEAR_RUN, NEAR_SHARE = 4, 20, 0.75
#: The two rarest of this many words are clues. Edits ten words apart leave four in any ``NEAR_RUN`` words.
CLUE_BLOCK, NEAR_CLUES = 5, 4
#: Term number of the posting that closes each document; its position is the number of words.
END = 0
#: Largest tables sent to every task; larger ones are joined by shuffle.
VOCABULARY_MAX_ROWS = 500_000
DOCUMENTS_MAX_ROWS = 1_000_000


def word_array(text: Column) -> Column:
    """Words of letters a-z (in either case), digits and characters beyond ASCII; null has none."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def phrases(items: DataFrame, window_words: int = WINDOW_WORDS) -> tuple[DataFrame, DataFrame]:
    """Every run of ``window_words`` words of the items; a shorter item is one run.

    Returns ``(phrase_id, size, offset, word)``, one row per word of each different phrase, and
    ``(phrase_id, item_id)``. Items without words have no phrases.
    """
    split = items.select("item_id", word_array(F.col("text")).alias("words")).where("size(words) > 0")
    first = F.explode(F.sequence(F.lit(0), F.greatest(F.size("words") - window_words, F.lit(0))))
    windows = split.select("item_id", "words", first.alias("first")).select(
        "item_id", F.slice("words", F.col("first") + 1, window_words).alias("phrase"))
    windows = windows.withColumn("phrase_id", F.sha2(F.concat_ws(" ", "phrase"), 256))
    terms = (windows.dropDuplicates(["phrase_id"])
             .select("phrase_id", F.size("phrase").alias("size"),
                     F.posexplode("phrase").alias("offset", "word")))
    return terms, windows.select("phrase_id", "item_id").distinct()


def index_postings(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Postings ``(term, doc_id, pos)`` of the vocabulary's words in all documents.

    ``vocabulary`` holds ``(word, term)`` with terms from 1. Each document closes with a posting of
    the term ``END`` at the position after its last word, so the index also knows all lengths.
    """
    end = docs.sparkSession.range(1).select(F.lit("").alias("word"), F.lit(END).alias("term"))
    known = vocabulary.select("word", "term").union(end)
    closed = F.concat(word_array(F.col("text")), F.array(F.lit("")))
    return (docs.select("doc_id", F.posexplode(closed).alias("pos", "word"))
            .join(broadcast_if_small(known, VOCABULARY_MAX_ROWS), "word")
            .select("term", "doc_id", "pos"))


def phrase_matches(index: DataFrame, terms: DataFrame) -> DataFrame:
    """Exact occurrences ``(phrase_id, size, doc_id, start)`` of phrases in the indexed documents.

    ``terms`` holds ``(phrase_id, size, offset, term)``.
    """
    frequency = index.groupBy("term").count()
    rarest = Window.partitionBy("phrase_id").orderBy(F.coalesce("count", F.lit(0)), "offset")
    ranked = written(terms.join(frequency, "term", "left").withColumn("rank", F.row_number().over(rarest)),
                     "phrase-terms")

    def starts(rank: int) -> DataFrame:
        wanted = broadcast_if_small(ranked.where(F.col("rank") == rank).drop("rank", "count"),
                                    VOCABULARY_MAX_ROWS)
        return index.join(wanted, "term").select(
            "phrase_id", "size", "doc_id", (F.col("pos") - F.col("offset")).alias("start")).where("start >= 0")

    keys = ["phrase_id", "size", "doc_id", "start"]
    single = starts(1)
    paired = single.where("size > 1").join(starts(2), keys, "left_semi")
    found = written(single.where("size = 1").union(paired).distinct(), "phrase-candidates")
    expected = found.where("size > 2").join(
        broadcast_if_small(ranked.where("rank > 2").select("phrase_id", "offset", "term"), VOCABULARY_MAX_ROWS),
        "phrase_id").select(*keys, "term", (F.col("start") + F.col("offset")).alias("pos"))
    touched = broadcast_if_small(found.where("size > 2").select("doc_id").distinct(), DOCUMENTS_MAX_ROWS)
    near = index.join(touched, "doc_id", "left_semi").where(F.col("term") != END)
    whole = (expected.join(near, ["doc_id", "pos", "term"]).groupBy(keys)
             .agg(F.count_distinct("pos").alias("others")).where("others = size - 2").select(keys))
    return found.where("size <= 2").select(keys).union(whole)


def proximity_matches(index: DataFrame, terms: DataFrame, within: int = NEAR_WORDS,
                      run_words: int = NEAR_RUN) -> DataFrame:
    """Altered copies of phrases: ``(phrase_id, doc_id, in_place)``, once per phrase and document.

    A word is in place if it stands where the phrase puts it, give or take the words inserted or
    dropped before it. ``in_place`` is the best share of such words in ``run_words`` words in a row,
    or in the whole of a shorter phrase; matches reach ``NEAR_SHARE``. Places are compared in ranges
    of twice ``within`` words that overlap by half. The rarest words choose the ranges to look at.
    """
    frequency = index.groupBy("term").count()
    number = F.dense_rank().over(Window.orderBy("phrase_id")).alias("number")
    terms = written(terms.select(number, "phrase_id", "size", "offset", "term"), "near-phrases")
    rarest = Window.partitionBy("number", F.floor(F.col("offset") / CLUE_BLOCK)).orderBy(
        F.coalesce("count", F.lit(0)), "offset")
    chosen = (terms.join(frequency, "term", "left").withColumn("rank", F.row_number().over(rarest))
              .where(F.col("rank") <= 2).select("number", "size", "offset", "term"))
    ranges = F.floor((F.col("pos") - F.col("offset")) / within).cast("int")
    clues = (index.join(broadcast_if_small(chosen, VOCABULARY_MAX_ROWS), "term")
             .select("number", "size", "doc_id", F.explode(F.array(ranges, ranges - 1)).alias("range"),
                     F.expr("shiftleft(1L, offset % 64)").alias("bit"))
             .groupBy("number", "size", "doc_id", "range").agg(F.bit_or("bit").alias("bits"))
             .where(F.bit_count("bits") >= F.least(F.floor(F.col("size") / CLUE_BLOCK) + 1, F.lit(NEAR_CLUES))))
    found = written(clues.select("number", "doc_id", "range"), "near-candidates")
    low = F.col("range") * within + F.col("offset")
    blocks = F.sequence(F.floor(low / within), F.floor((low + 2 * within - 1) / within))
    expected = (found.join(broadcast_if_small(terms, VOCABULARY_MAX_ROWS), "number")
                .select("*", low.alias("low"), F.explode(blocks).alias("block")))
    touched = broadcast_if_small(found.select("doc_id").distinct(), DOCUMENTS_MAX_ROWS)
    near = (index.join(touched, "doc_id", "left_semi").where(F.col("term") != END)
            .withColumn("block", F.floor(F.col("pos") / within)))
    places = (expected.join(near, ["doc_id", "block", "term"])
              .where((F.col("pos") >= F.col("low")) & (F.col("pos") < F.col("low") + 2 * within))
              .groupBy("phrase_id", "size", "doc_id", "range").agg(F.collect_set("offset").alias("offsets")))
    run = F.least("size", F.lit(run_words))
    best = F.array_max(F.transform("offsets", lambda first: F.size(F.filter(
        "offsets", lambda other: (other >= first) & (other < first + run)))))
    return (places.groupBy("phrase_id", "doc_id").agg(F.max(best / run).alias("in_place"))
            .where(F.col("in_place") >= NEAR_SHARE))


def word_triples(texts: DataFrame, key: str) -> DataFrame:
    """``(key, size, offset, triple)``: a hash of every three words in a row, and the number of words."""
    split = texts.select(key, word_array(F.col("text")).alias("words"))
    size = F.size("words")
    rows = F.arrays_zip(F.col("words").alias("a"), F.slice("words", 2, size).alias("b"), F.slice("words", 3, size).alias("c"))
    return (split.select(key, size.alias("size"), F.posexplode(rows).alias("offset", "three")).where("three.c is not null")
            .select(key, "size", "offset", F.xxhash64("three.a", "three.b", "three.c").alias("triple")))


def sharing_triples(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id`` of all documents that can hold an altered copy of an item.

    A changed, inserted or dropped word breaks three triples at most, so a copy with as many edits as
    ``NEAR_SHARE`` allows still has a known number of the item's triples. Documents with fewer are left out.
    """
    run = F.least("size", F.lit(NEAR_RUN))
    least = F.greatest(run - 2 - 3 * F.floor(run * (1 - NEAR_SHARE)), F.lit(1)).cast("int")
    wanted = word_triples(items.select(F.xxhash64("item_id").alias("item"), "text"), "item").select(
        "item", "triple", least.alias("least"), F.expr("shiftleft(1L, offset % 64)").alias("bit"))
    return (word_triples(docs, "doc_id").select("doc_id", "triple")
            .join(broadcast_if_small(written(wanted, "item-triples"), VOCABULARY_MAX_ROWS), "triple")
            .groupBy("doc_id", "item", "least").agg(F.bit_or("bit").alias("bits"))
            .where(F.bit_count("bits") >= F.col("least")).select("doc_id").distinct())


def numbered(terms: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Number the phrases' words from 1: the vocabulary, and the terms with numbers for words."""
    order = Window.orderBy("word")
    vocabulary = written(terms.select("word").distinct().withColumn("term", F.row_number().over(order)),
                         "vocabulary")
    return vocabulary, written(terms.join(vocabulary, "word").drop("word"), "phrase-numbers")


def contamination(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """How much of each document's text repeats benchmark items, one row per document.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside any occurrence of an item's phrase) and
    ``item_ids`` (the items with occurring phrases, sorted as strings). ``near_item_ids`` are the items
    of which the document holds a copy, whole or in part, with or without altered words; items under
    ``window_words`` words are sought exactly only. Null and empty texts have no words and no hits;
    repeated items count once each by their id; extra columns are ignored.
    """
    terms, owners = phrases(items, window_words)
    owners = written(owners, "phrase-items")
    whole, whole_owners = phrases(items, WHOLE_ITEM)
    vocabulary, terms = numbered(terms)
    whole = whole.where(F.col("size") >= window_words).join(vocabulary, "word").drop("word")
    index = written(index_postings(docs, vocabulary), "postings")
    matches = written(phrase_matches(index, terms), "phrase-matches")
    covered = F.explode(F.sequence("start", F.col("start") + F.col("size") - 1))
    hits = (matches.select("doc_id", covered.alias("pos")).distinct()
            .groupBy("doc_id").agg(F.count("*").alias("n_hit")))

    def named(found: DataFrame, owners: DataFrame, name: str) -> DataFrame:
        ids = F.sort_array(F.collect_set(F.col("item_id").cast("string")))
        return found.select("doc_id", "phrase_id").distinct().join(owners, "phrase_id").groupBy("doc_id").agg(ids.alias(name))

    long_items = items.where(F.size(word_array(F.col("text"))) >= window_words)
    likely = broadcast_if_small(written(sharing_triples(docs, long_items), "near-documents"), DOCUMENTS_MAX_ROWS)
    near_index = written(index.join(likely, "doc_id", "left_semi"), "near-postings")
    near = named(proximity_matches(near_index, whole), whole_owners, "near_item_ids")
    lengths = index.where(F.col("term") == END).select("doc_id", F.col("pos").cast("long").alias("n_words"))
    exact = hits.join(named(matches, owners, "item_ids"), "doc_id")
    return lengths.join(exact.join(near, "doc_id", "full"), "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        *[F.coalesce(name, F.array().cast("array<string>")).alias(name) for name in ("item_ids", "near_item_ids")])


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words and benchmark items hit in every document."""
    found = contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"),
                        F.size("near_item_ids").cast("long").alias("n_near_items"),
                        F.array_join("near_item_ids", ",").alias("near_items"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no phrase of the benchmark and no altered copy of an item."""
    hit = contamination(docs, table(spark, folder, "benchmark")).where("n_hit > 0 or size(near_item_ids) > 0")
    return docs.join(hit.select("doc_id"), "doc_id", "left_anti").select(docs.columns)
