"""Similarity join of documents by the Jaccard similarity of their word shingles.

The join is exact: every pair of different texts at or above the threshold is found. Documents that can't
have a partner leave early. Similar sets share a certain number of the first shingles in any common order,
so a document stays only if enough of its first shingles, by hash, stand in another document too. What
stays is ordered by rarity and split into families, groups that no similar pair crosses. Each family is
searched with inverted lists: a document's short lists are merged, candidates with enough hits are
probed in its long lists by binary search, and those that reach the required overlap are linked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattcast.llm.common import blocks, lists, map_arrow, mix, roll, table, utf8, word_hashes, words, written
from wattcast.llm.components import smallest_reachable
from wattcast.operators.joins import broadcast_if_small
from wattcast.workers import ship_package

SHINGLE_WORDS = 5
#: Least similarity, in percent.
SIMILARITY = 80
#: One in so many of a document's shingles must recur among its first ones.
FIRST_SHARED = 8
#: Shingles that are searched in one task, on average.
GROUP_SHINGLES = 1_000_000
#: Documents with possible partners that are sent to every task; more are joined by shuffle.
CHOSEN_MAX_ROWS = 400_000
#: Candidates probed at once; what they link needs no more probing.
PROBED = 64


def least_overlap(size: np.ndarray | int) -> np.ndarray | int:
    """How many shingles a set of this size shares with any similar one, at least."""
    return -(-SIMILARITY * size // 100)


class Sets:
    """The different shingles of every text in a block: sorted hashes, and where each text's begin."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        n_texts = len(offsets) - 1
        lower = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
        starts, ends, owner = words(lower, offsets)
        codes = word_hashes(lower, starts, ends)
        n_words = np.bincount(owner, minlength=n_texts)
        first_word = np.cumsum(n_words) - n_words
        places = np.where(n_words, np.maximum(n_words - SHINGLE_WORDS + 1, 1), 0)
        text = np.repeat(np.arange(n_texts), places)
        begin = np.arange(len(text)) - np.repeat(np.cumsum(places) - places, places) + first_word[text]
        end = np.minimum(begin + SHINGLE_WORDS, (first_word + n_words)[text])
        hashes = roll(codes, begin, end)
        order = np.lexsort((hashes, text))
        hashes, text = hashes[order], text[order]
        new = np.ones(len(text), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
        self.hashes = hashes[new]
        self.sizes = np.bincount(text[new], minlength=n_texts)
        self.first = np.cumsum(self.sizes) - self.sizes

    def keys(self) -> tuple[np.ndarray, np.ndarray]:
        """Two 64-bit sums that are equal for equal sets."""
        sums = []
        for salt in (0, 1):
            total = np.zeros(len(self.hashes) + 1, np.uint64)
            np.cumsum(mix(self.hashes + np.uint64(salt)), out=total[1:])
            sums.append((total[self.first + self.sizes] - total[self.first]).view(np.int64))
        return sums[0], sums[1]


def shingle_prints(docs: DataFrame) -> DataFrame:
    """``(doc_id, size, key, key2, firsts)``: each document's set, as its size, keys and first shingles by hash."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            sets = Sets(*utf8(batch.column(1)))
            size = sets.sizes
            count = np.minimum(size, size - least_overlap(size) + np.maximum(size // FIRST_SHARED, 1))
            at = np.repeat(sets.first - np.cumsum(count) + count, count) + np.arange(count.sum())
            yield pa.record_batch([batch.column(0), pa.array(size, pa.int64()), *map(pa.array, sets.keys()),
                                   lists(sets.hashes[at].view(np.int64), count, pa.int64())],
                                  ["doc_id", "size", "key", "key2", "firsts"])

    return map_arrow(docs.select("doc_id", "text"), run, "doc_id long, size long, key long, key2 long, firsts array<long>")


def with_possible_partners(prints: DataFrame) -> DataFrame:
    """``doc_id`` of the documents whose first shingles recur often enough for a similar one to exist.

    A shingle that recurs within a batch is counted there and leaves it once, so no shingle gathers more
    rows in a task than there are batches, however common it is.
    """
    schema = "shingle long, doc_id long, found int"

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            firsts = batch.column(1)
            count = np.diff(firsts.offsets.to_numpy())
            flat = firsts.flatten().to_numpy(zero_copy_only=False)
            owner = np.repeat(np.arange(len(count)), count)
            shingles, at, group, n = np.unique(flat, return_index=True, return_inverse=True, return_counts=True)
            single = n == 1
            found = np.bincount(owner[~single[group]], minlength=len(count))
            some = np.flatnonzero(found)
            doc = batch.column(0).to_numpy(zero_copy_only=False)
            yield pa.record_batch(
                [pa.array(np.concatenate([shingles, doc[some]])),
                 pa.array(np.concatenate([doc[owner[at]], doc[some]]), mask=np.concatenate([~single, np.zeros(len(some), bool)])),
                 pa.array(np.concatenate([np.zeros(len(shingles), np.int32), found[some].astype(np.int32)]))],
                ["shingle", "doc_id", "found"])

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table_ = pa.Table.from_batches([batch] if rest is None else [rest, batch]).combine_chunks()
            shingle = table_.column(0).to_numpy()
            if not len(shingle):
                continue
            until = int(np.searchsorted(shingle, shingle[-1]))
            rest = table_.slice(until).combine_chunks().to_batches()[0]
            yield recurring(table_.slice(0, until))
        if rest is not None:
            yield recurring(pa.Table.from_batches([rest]))

    def recurring(rows: pa.Table) -> pa.RecordBatch:
        shingle, found = rows.column(0).to_numpy(), rows.column(2).to_numpy()
        known = rows.column(1).is_valid().to_numpy()
        counted = found > 0
        opens = np.flatnonzero(np.diff(shingle, prepend=shingle[:1] - 1)) if len(shingle) else np.zeros(0, int)
        run = np.repeat(np.arange(len(opens)), np.diff(opens, append=len(shingle)))
        weight = np.where(counted, 0, np.where(known, 1, 2))
        hit = known & (counted | (np.bincount(run, weight, len(opens))[run] > 1))
        doc = rows.column(1).fill_null(0).to_numpy()[hit]
        return pa.record_batch([pa.array(doc), pa.array(np.where(counted, found, 1)[hit].astype(np.int32))], ["doc_id", "found"])

    sized = prints.where("size > 0 and doc_id is not null")
    spread = map_arrow(sized.select("doc_id", "firsts"), within, schema).repartition("shingle").sortWithinPartitions("shingle")
    found = map_arrow(spread, across, "doc_id long, found int").groupBy("doc_id").agg(F.sum("found").alias("found"))
    partner = F.ceil(F.col("size") * SIMILARITY / 100)
    return (found.join(sized.select("doc_id", "size"), "doc_id")
            .where(F.col("found") >= F.greatest(F.floor(partner / FIRST_SHARED), F.lit(1))).select("doc_id"))


def shared_shingles(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """``(id, size, shared, firsts)``: the shingles that chosen documents share, rarest first.

    ``firsts`` are those of which a similar document holds at least one. Documents without any are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            sets = Sets(*utf8(batch.column(1)))
            yield pa.record_batch([batch.column(0), pa.array(sets.keys()[0]), pa.array(sets.sizes, pa.int64()),
                                   lists(sets.hashes.view(np.int64), sets.sizes, pa.int64())],
                                  ["id", "key", "size", "shingles"])

    texts = docs.join(broadcast_if_small(chosen, CHOSEN_MAX_ROWS), "doc_id", "left_semi").select("doc_id", "text")
    sets = written(map_arrow(texts, run, "id long, key long, size long, shingles array<long>"), "shingle-sets")
    postings = sets.select("id", "key", "size", F.explode("shingles").alias("shingle"))
    counts = postings.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    ordered = F.transform(F.sort_array(F.collect_list(F.struct("n", "shingle"))), lambda one: one.shingle)
    shared = postings.join(counts, "shingle").groupBy("id", "key", "size").agg(ordered.alias("shared"))
    among = F.floor(F.col("size") * (100 - SIMILARITY) / 100) + 1 - (F.col("size") - F.size("shared"))
    return written(shared.withColumn("among", among.cast("int")).where("among > 0")
                   .select("id", "size", "shared", F.slice("shared", F.lit(1), F.col("among")).alias("firsts")), "shared")


def search(group: pd.DataFrame) -> pd.DataFrame:
    """Links ``(a, b)`` that connect all similar documents of a group, one per linked document.

    Documents are numbered by size, and each looks for partners among those before it.
    """
    group = group.sort_values(["size", "id"], kind="stable")
    ids, sizes = group.id.to_numpy(), group["size"].to_numpy()
    n = len(ids)
    counts = np.array([len(one) for one in group.shared])
    _, number = np.unique(np.concatenate(group.shared.to_list()), return_inverse=True)
    postings = np.sort(number.astype(np.int64) * n + np.repeat(np.arange(n), counts))
    component, first = np.arange(n), np.cumsum(counts) - counts
    smallest = np.searchsorted(sizes, least_overlap(sizes))
    for own in range(1, n):
        low = int(smallest[own])
        if low >= own:
            continue
        wanted = int(least_overlap(int(sizes[own])))
        mine = number[first[own]:first[own] + counts[own]].astype(np.int64) * n
        begin, end = np.searchsorted(postings, mine + low), np.searchsorted(postings, mine + own)
        length = end - begin
        order = np.argsort(length, kind="stable")
        n_long = max(int(wanted / (0.01 * np.log2(max(int(length.max()), 2)) + 1)) - 1, 0)
        short, long = order[:len(order) - n_long], mine[order[len(order) - n_long:]]
        size = length[short]
        at = np.repeat(begin[short] - np.cumsum(size) + size, size) + np.arange(size.sum())
        hits = np.bincount(postings[at] % n - low, minlength=own - low)
        near = np.flatnonzero(hits >= max(wanted - n_long, 1))
        near = near[np.argsort(-hits[near], kind="stable")]
        while len(near := near[component[near + low] != component[own]]):
            some, near = near[:PROBED], near[PROBED:]
            probes = (long[:, None] + (some + low)[None, :]).ravel()
            place = np.minimum(np.searchsorted(postings, probes), len(postings) - 1)
            overlap = hits[some] + (postings[place] == probes).reshape(len(long), len(some)).sum(axis=0)
            union = sizes[own] + sizes[some + low] - overlap
            for other in np.unique(component[some[100 * overlap >= SIMILARITY * union] + low]).tolist():
                component[component == other] = component[own]
    order = np.argsort(component, kind="stable")
    opens = np.flatnonzero(np.diff(component[order], prepend=-1))
    hub = np.repeat(ids[order[opens]], np.diff(opens, append=n))
    linked = ids[order] != hub
    return pd.DataFrame({"a": ids[order][linked], "b": hub[linked]})


def similar_links(shared: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that connect all similar documents, found family by family.

    Small families are searched together. A large one is dealt to parts, and every two parts meet in a group
    of their own, so a group's size is bounded however large its family is.
    """
    ship_package()
    firsts = shared.select("id", F.explode("firsts").alias("shingle"))
    hubs = firsts.groupBy("shingle").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub < last")
    family = smallest_reachable(firsts.join(hubs, "shingle").select(F.col("id").alias("a"), F.col("hub").alias("b")))
    members = written(shared.select("id", "size", "shared").join(family, "id"), "families")
    sizes = members.groupBy("component_id").agg(F.sum(F.size("shared")).alias("total"))
    n_groups = (members.agg(F.sum(F.size("shared"))).first()[0] or 0) // GROUP_SHINGLES + 1
    parts = F.ceil(2 * F.col("total") / GROUP_SHINGLES).cast("int")
    large = sizes.where(F.col("total") > GROUP_SHINGLES).select("component_id", parts.alias("parts"))
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: other != F.col("part"))
    pairs = F.transform(others, lambda other: F.struct(
        F.col("component_id").alias("family"), F.least("part", other).alias("one"), F.greatest("part", other).alias("two")))
    alone = F.array(F.struct(F.pmod(F.xxhash64("component_id"), F.lit(max(n_groups, 32))).alias("family"),
                             F.lit(-1).alias("one"), F.lit(-1).alias("two")))
    dealt = (members.join(large, "component_id", "left").withColumn("part", part)
             .withColumn("group", F.explode(F.when(F.col("parts").isNull(), alone).otherwise(pairs))))
    return (dealt.select("group.*", "id", "size", "shared").groupBy("family", "one", "two")
            .applyInPandas(search, "a long, b long"))


def similar_documents(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` per document.

    Documents link if their sets of five-word shingles have a Jaccard similarity of 0.8 or more;
    ``component_id`` is the smallest ``doc_id`` reachable over links. A shorter text is one shingle; a text
    without words, or null, has none and links with nothing. Equal sets meet as one row, so copies cost
    one comparison. A repeated ``doc_id`` gives a row for each repetition; without one, ``component_id`` is
    that of the copies. Extra columns are ignored, and an empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text")
    prints = written(shingle_prints(docs), "shingle-prints")
    same = ["size", "key", "key2"]
    classes = written(prints.where("size > 0").groupBy(*same).agg(F.min("doc_id").alias("id")), "shingle-classes")
    chosen = written(with_possible_partners(prints).join(classes.select(F.col("id").alias("doc_id")), "doc_id", "left_semi"),
                     "possible-partners")
    component = smallest_reachable(similar_links(shared_shingles(docs, chosen)))
    groups = classes.join(component, "id", "left").select(*same, F.coalesce("component_id", "id").alias("component_id"))
    return prints.join(groups, same, "left").select(
        "doc_id", F.col("size").alias("n_shingles"), or_else("component_id", "doc_id"))


def or_else(first: str, second: str) -> Column:
    return F.coalesce(first, second).alias(first)


def document_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """The groups of similar texts among all documents."""
    return similar_documents(table(spark, folder, "documents"))
