"""Removal of passages that repeat across documents, located by Aho-Corasick automata.

A phrase is a run of 13 words. Each phrase has an anchor, the smallest hash among its short word
runs, so equal phrases share it wherever they stand. Stretches of text whose anchor recurs in other
documents are the candidates; they are routed by anchor to shards. Each shard compiles its phrases into
one automaton, whose outputs are the first document holding each phrase, and streams every different
stretch through it to locate all occurrences. Stretches that never recur are not shuffled at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattcast.llm.common import blocks, lists, map_arrow, roll, table, utf8, word_hashes, words, written
from wattcast.operators.joins import broadcast_if_small

PHRASE_WORDS, ANCHOR_WORDS = 13, 4
#: Longest stretch, in phrases; a longer run with one anchor (a repeated word) is cut.
STRETCH = 32
#: An anchor in more stretches than this is routed phrase by phrase, so no shard holds all of them.
HOT_ANCHOR = 2_000
SHARD_STRETCHES, AUTOMATON_STRETCHES = 40_000, 200
#: Documents whose ranges are sent to every task; beyond this the texts are joined by shuffle.
RANGES_MAX_ROWS = 400_000
RANGES = "doc_id long, ranges array<int>"


class Stretches:
    """Runs of phrases with equal anchors in a block of texts, and the words they consist of."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        self.data = data
        self.starts, self.ends, owner = words(data, offsets)
        self.first_word = np.searchsorted(owner, np.arange(len(offsets)))
        n = len(owner)
        self.codes = word_hashes(data, self.starts, self.ends)
        at = np.arange(max(n - PHRASE_WORDS + 1, 0))
        at = at[owner[at] == owner[at + PHRASE_WORDS - 1]]
        place = np.arange(max(n - ANCHOR_WORDS + 1, 0))
        short = roll(self.codes, place, place + ANCHOR_WORDS)
        anchors = short[at]
        for step in range(1, PHRASE_WORDS - ANCHOR_WORDS + 1):
            anchors = np.minimum(anchors, short[at + step])
        new = np.ones(len(at), bool)
        new[1:] = (anchors[1:] != anchors[:-1]) | (owner[at[1:]] != owner[at[:-1]])
        opens = np.flatnonzero(new)
        sizes = np.diff(opens, append=len(at))
        parts = -(-sizes // STRETCH)
        inner = STRETCH * (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts))
        opens = np.repeat(opens, parts) + inner
        self.begin = at[opens]
        self.size = np.minimum(np.repeat(sizes, parts) - inner, STRETCH)
        self.anchor = anchors[opens].view(np.int64)
        self.text = owner[self.begin]
        self.place = self.begin - self.first_word[self.text]


def anchors(docs: DataFrame) -> DataFrame:
    """``(anchor, doc_id, start, size)``: every stretch's first phrase and number of phrases."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            found = Stretches(*utf8(batch.column(1)))
            yield pa.record_batch(
                [pa.array(found.anchor), batch.column(0).take(pa.array(found.text)),
                 pa.array(found.place, pa.int32()), pa.array(found.size, pa.int32())],
                ["anchor", "doc_id", "start", "size"])

    return map_arrow(docs, run, "anchor long, doc_id long, start int, size int")


def merged(rows: DataFrame) -> DataFrame:
    """Join touching ranges ``(doc_id, start, end, kind)`` into one list per document.

    Lists hold start, end and kind of each range in turn. Only ranges of one kind are joined.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            doc, start, end, kind = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
            new = np.ones(len(doc), bool)
            new[1:] = (doc[1:] != doc[:-1]) | (start[1:] > end[:-1]) | (kind[1:] != kind[:-1])
            opens = np.flatnonzero(new)
            until = np.maximum.reduceat(end, opens)
            flat = np.stack([start[opens], until, kind[opens]], axis=1).ravel()
            first = np.flatnonzero(np.diff(doc[opens], prepend=doc[0] - 1))
            yield pa.record_batch([pa.array(doc[opens][first]),
                                   lists(flat, 3 * np.diff(first, append=len(opens)), pa.int32())],
                                  ["doc_id", "ranges"])

    ordered = rows.select("doc_id", "start", "end", "kind").repartition("doc_id").sortWithinPartitions("doc_id", "start")
    return (map_arrow(ordered, run, RANGES).groupBy("doc_id")
            .agg(F.flatten(F.collect_list("ranges")).alias("ranges")))


def recurring_ranges(docs: DataFrame) -> DataFrame:
    """Per document, the ranges of phrases whose anchor also stands in another document."""
    recurring = (anchors(docs).groupBy("anchor")
                 .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("n"))
                 .where("first < last").select("anchor", (F.col("n") > HOT_ANCHOR).cast("int").alias("kind")))
    found = anchors(docs).join(recurring, "anchor")
    return merged(found.withColumn("end", F.col("start") + F.col("size")))


def stretches(docs: DataFrame, ranges: DataFrame) -> DataFrame:
    """The candidates' texts: ``(route, words, doc_id, start)``, words joined by single spaces.

    ``route`` is the anchor, or a hash of the whole phrase where the anchor is hot; a stretch then
    holds that phrase alone.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            found = Stretches(*utf8(batch.column(1)))
            kinds = np.full(len(found.starts) + 1, -1, np.int8)
            spans = batch.column(2)
            for first, one in zip(found.first_word.tolist(), spans.to_pylist()):
                for start, end, kind in zip(one[::3], one[1::3], one[2::3]):
                    kinds[first + start:first + end] = kind
            own = kinds[found.begin]
            cold, hot = np.flatnonzero(own == 0), np.flatnonzero(own == 1)
            sizes = found.size[hot]
            single = np.repeat(found.begin[hot] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            route = np.concatenate([found.anchor[cold],
                                    roll(found.codes, single, single + PHRASE_WORDS).view(np.int64)])
            begin = np.concatenate([found.begin[cold], single])
            last = begin + np.concatenate([found.size[cold], np.ones(len(single), np.int64)]) + PHRASE_WORDS - 2
            text = np.concatenate([found.text[cold], np.repeat(found.text[hot], sizes)])
            raw = found.data.tobytes()
            pieces = [b" ".join(raw[a:b].split()) for a, b in
                      zip(found.starts[begin].tolist(), found.ends[last].tolist())]
            yield pa.record_batch(
                [pa.array(route), pa.array(pieces, pa.binary()).cast(pa.string()),
                 batch.column(0).take(pa.array(text)), pa.array(begin - found.first_word[text], pa.int32())],
                ["route", "words", "doc_id", "start"])

    near = docs.join(broadcast_if_small(ranges, RANGES_MAX_ROWS), "doc_id").select("doc_id", "text", "ranges")
    return map_arrow(near, run, "route long, words string, doc_id long, start int")


def locate(shard: pd.DataFrame) -> pd.DataFrame:
    """For each stretch of a shard, the first document that holds each of its phrases.

    A shard's routes are spread over small automata, which stay in the processor's cache.
    """
    shard = shard.sort_values("route", kind="stable")
    opens = np.flatnonzero(np.diff(shard.route.to_numpy(), prepend=shard.route.iat[0] - 1))
    cuts = [0]
    for at in [*opens.tolist(), len(shard)]:
        if at - cuts[-1] >= AUTOMATON_STRETCHES or at == len(shard):
            cuts.append(at)
    texts, documents = shard.words.tolist(), shard["first"].tolist()
    firsts = [one for a, b in zip(cuts, cuts[1:]) for one in occurrences(texts[a:b], documents[a:b])]
    return pd.DataFrame({"route": shard.route, "stretch": shard.stretch, "firsts": firsts})


def occurrences(texts: list[str], documents: list[int]) -> list[list[int]]:
    """Stream texts through an automaton of all their phrases: each phrase's first document.

    Words become single characters, so the automaton compares whole words, exactly. Texts are entered
    from the last document to the first, and so each phrase keeps its first document.
    """
    split = [text.split(" ") for text in texts]
    letters = {word: chr(number) for number, word in enumerate({word for one in split for word in one}, 1)}
    spelled = ["".join(map(letters.__getitem__, one)) for one in split]
    automaton = ahocorasick.Automaton()
    for at in sorted(range(len(texts)), key=documents.__getitem__, reverse=True):
        text, first = spelled[at], documents[at]
        for i in range(len(text) - PHRASE_WORDS + 1):
            automaton.add_word(text[i:i + PHRASE_WORDS], first)
    automaton.make_automaton()
    return [[first for _, first in automaton.iter(text)] for text in spelled]


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """Per document, the ranges of phrases that also stand in a document with a smaller id."""
    candidates = written(stretches(docs, written(recurring_ranges(docs), "recurring"))
                         .withColumn("stretch", F.xxhash64("words", F.lit(1))), "stretches")
    different = candidates.groupBy("route", "stretch", "words").agg(F.min("doc_id").alias("first"))
    n_shards = candidates.count() // SHARD_STRETCHES + 1
    shards = different.withColumn("shard", F.pmod(F.xxhash64("route"), F.lit(max(n_shards, 12))))
    located = shards.groupBy("shard").applyInPandas(locate, "route long, stretch long, firsts array<long>")
    hit = candidates.select("route", "stretch", "doc_id", "start").join(located, ["route", "stretch"])
    earlier = F.expr("filter(transform(firsts, (f, i) -> if(f < doc_id, i, null)), i -> i is not null)")
    hit = hit.select("doc_id", "start", earlier.alias("at")).where("size(at) > 0")
    whole = F.element_at("at", -1) - F.element_at("at", 1) + 1 == F.size("at")
    ranges = F.when(whole, F.array(F.struct(F.element_at("at", 1).alias("a"), F.element_at("at", -1).alias("b")))
                    ).otherwise(F.transform("at", lambda i: F.struct(i.alias("a"), i.alias("b"))))
    rows = hit.select("doc_id", "start", F.explode(ranges).alias("r")).select(
        "doc_id", (F.col("start") + F.col("r.a")).alias("start"), (F.col("start") + F.col("r.b") + 1).alias("end"),
        F.lit(0).alias("kind"))
    return written(merged(rows), "repeated")


def without_repeats(docs: DataFrame) -> DataFrame:
    """Remove every word covered by a phrase that an earlier document holds too.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the kept words joined by single spaces.
    Phrases are judged on the texts as given, so the result doesn't depend on the order of work. A null
    text has no words; texts shorter than a phrase stay whole; equal ``doc_id`` values count as one
    document; extra columns are ignored.
    """
    docs = docs.select("doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            counts, removed, kept = [], [], []
            for text, ranges in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                own = (text or "").encode().split()
                counts.append(len(own))
                if ranges:
                    left, at = [], 0
                    for start, end in sorted(zip(ranges[::3], ranges[1::3])):
                        left += own[at:start] if start > at else []
                        at = max(at, end + PHRASE_WORDS - 1)
                    own = left + own[at:]
                removed.append(counts[-1] - len(own))
                kept.append(b" ".join(own).decode())
            yield pa.record_batch([batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                                   pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "text"])

    found = docs.join(broadcast_if_small(repeated_ranges(docs), RANGES_MAX_ROWS), "doc_id", "left")
    return map_arrow(found.select("doc_id", "text", "ranges"), run,
                     "doc_id long, n_words long, n_removed long, text string")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document once passages of earlier documents are removed."""
    return without_repeats(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
