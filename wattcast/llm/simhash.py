"""Near-duplicate groups by SimHash fingerprints compared at the anchor points of a covering code.

A fingerprint's first 46 bits are two blocks of 23 bits. Each block lies within 3 bits of exactly
one word of the binary Golay code, so the pairs of code words are anchor points that cover all
fingerprints. A fingerprint stays at its own anchor and visits every anchor that a fingerprint
within the bit threshold could call its own; comparing visitors with residents, anchor by
anchor, therefore finds every link.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattcast.llm.common import blocks, lists, map_arrow, table, utf8, words, worker_store, written
from wattcast.llm.components import smallest_reachable

HASH_SEED = 42
BLOCK_BITS = 23
#: Generator polynomial of the [23, 12] Golay code: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GOLAY_POLYNOMIAL = 0b101011100011
COVERING_RADIUS = 3


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """One row ``(doc_id, fingerprint)`` per document; the fingerprint's 64 bits as a signed long.

    A bit is set if it is set in over half of the hashes of the text's word shingles, repeats
    included. A shorter text is one shingle; a text without words, or null, has fingerprint 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            prints = block_fingerprints(*utf8(batch.column(1)), shingle_words)
            yield pa.record_batch([batch.column(0), pa.array(prints.view(np.int64))],
                                  ["doc_id", "fingerprint"])

    return map_arrow(docs.select("doc_id", "text"), run, "doc_id long, fingerprint long")


def block_fingerprints(data: np.ndarray, offsets: np.ndarray, shingle_words: int) -> np.ndarray:
    lower = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    starts, ends, owner = words(lower, offsets)
    prints = np.zeros(len(offsets) - 1, np.uint64)
    if not len(starts):
        return prints
    sizes = ends - starts
    spaced = np.cumsum(sizes + 1) - sizes - 1
    source = np.repeat(starts - spaced, sizes + 1) + np.arange(sizes.sum() + len(sizes))
    joined = lower[np.minimum(source, len(lower) - 1)]
    joined[spaced + sizes] = 32
    first_word = np.flatnonzero(np.diff(owner, prepend=-1))
    n_words = np.diff(first_word, append=len(owner))
    n_shingles = np.maximum(n_words - shingle_words + 1, 1)
    first = np.cumsum(n_shingles) - n_shingles
    begin = np.repeat(first_word - first, n_shingles) + np.arange(n_shingles.sum())
    last = np.minimum(begin + shingle_words, np.repeat(first_word + n_words, n_shingles)) - 1
    text, digest = joined.tobytes(), xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(text[a:b], HASH_SEED) for a, b in
                          zip(spaced[begin].tolist(), (spaced + sizes)[last].tolist())),
                         np.uint64, len(begin))
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    counts = np.add.reduceat(bits, first, axis=0, dtype=np.int32)
    majority = np.packbits(2 * counts > n_shingles[:, None], axis=1, bitorder="little")
    prints[owner[first_word]] = majority.view(np.uint64).ravel()
    return prints


def golay_errors(reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All 23-bit patterns of up to ``reach`` bits, ordered by their remainder in the code.

    Returns the patterns, their numbers of bits, and where each of the 2048 remainders begins. A
    block and a code word differ by a pattern with the block's own remainder.
    """
    patterns = np.array([sum(1 << i for i in chosen) for n in range(reach + 1)
                         for chosen in combinations(range(BLOCK_BITS), n)], np.int64)
    rest = remainder(patterns)
    order = np.argsort(rest, kind="stable")
    return (patterns[order], np.bitwise_count(patterns[order]).astype(np.int64),
            np.searchsorted(rest[order], np.arange((1 << 11) + 1)))


def remainder(blocks_: np.ndarray) -> np.ndarray:
    rest = blocks_.copy()
    for bit in range(BLOCK_BITS - 1, 10, -1):
        rest ^= ((rest >> bit) & 1) * (GOLAY_POLYNOMIAL << (bit - 11))
    return rest


def near_anchors(prints: np.ndarray, threshold: int) -> tuple[np.ndarray, np.ndarray]:
    """Anchors that residents within ``threshold`` bits of each fingerprint may have.

    An anchor qualifies if its distance beyond the covering radius, summed over the two blocks, is
    at most the threshold. Returns the anchors of all fingerprints in a row, and how many each has.
    """
    patterns, sizes, begins = worker_store(
        f"golay-{threshold}", lambda: golay_errors(COVERING_RADIUS + threshold))
    sides = []
    for shift in (0, BLOCK_BITS):
        block = (prints >> shift) & ((1 << BLOCK_BITS) - 1)
        rest = remainder(block)
        count = begins[rest + 1] - begins[rest]
        at = np.repeat(begins[rest] - np.cumsum(count) + count, count) + np.arange(count.sum())
        sides.append((np.repeat(block, count) ^ patterns[at],
                      np.maximum(sizes[at] - COVERING_RADIUS, 0), count))
    (left, left_over, n_left), (right, right_over, n_right) = sides
    begin_right = np.cumsum(n_right) - n_right
    owner = np.repeat(np.arange(len(prints)), n_left)
    width = n_right[owner]
    pair_left = np.repeat(np.arange(len(left)), width)
    pair_right = np.repeat(begin_right[owner] - np.cumsum(width) + width, width) + np.arange(width.sum())
    close = left_over[pair_left] + right_over[pair_right] <= threshold
    anchors = left[pair_left[close]] | (right[pair_right[close]] << BLOCK_BITS)
    return anchors, np.bincount(owner[pair_left[close]], minlength=len(prints))


def near_links(distinct: DataFrame, threshold: int = 2) -> DataFrame:
    """Links ``(a, b)`` between ids whose fingerprints differ in 1 to ``threshold`` bits.

    ``distinct`` has one row ``(id, fingerprint)`` per different fingerprint. Every fingerprint visits
    dozens of anchors, which Spark's size estimate leaves out, so the join is told to shuffle both sides:
    neither may be gathered in the driver to be broadcast.
    """
    def run(batches: Iterator[pa.RecordBatch], reach: int) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), 2000):
                batch = whole.slice(start, 2000)
                prints = batch.column(1).to_numpy(zero_copy_only=False)
                anchors, counts = near_anchors(prints, reach)
                yield pa.record_batch([batch.column(0), batch.column(1),
                                       lists(anchors, counts, pa.int64())],
                                      ["id", "fingerprint", "anchors"])

    schema = "id long, fingerprint long, anchors array<long>"
    rows = distinct.select("id", "fingerprint")
    at_home = map_arrow(rows, lambda batches: run(batches, 0), schema).select(
        F.col("anchors")[0].alias("anchor"), F.col("id").alias("a"), F.col("fingerprint").alias("fa"))
    visiting = map_arrow(rows, lambda batches: run(batches, threshold), schema).select(
        F.explode("anchors").alias("anchor"), F.col("id").alias("b"), F.col("fingerprint").alias("fb"))
    close = F.bit_count(F.col("fa").bitwiseXOR(F.col("fb"))) <= threshold
    return (at_home.hint("merge")
            .join(visiting, (at_home.anchor == visiting.anchor) & (F.col("a") < F.col("b")) & close)
            .select("a", "b"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, threshold: int = 2) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` per document.

    Documents link where fingerprints differ in at most ``threshold`` bits; ``component_id`` is the
    smallest ``doc_id`` reachable over links. Copies share a fingerprint and meet as one row, so a
    group of any size costs one comparison. Extra columns of ``docs`` are ignored; an empty table
    gives an empty result; a repeated ``doc_id`` gives one row per repetition.
    """
    prints = written(fingerprints(docs, shingle_words), "fingerprints")
    distinct = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "distinct-prints")
    component = smallest_reachable(written(near_links(distinct, threshold), "near-links"))
    groups = distinct.join(component, "id", "left").select(
        "fingerprint", F.coalesce("component_id", "id").alias("component_id"))
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash groups of all documents: fingerprint in hexadecimal and smallest linked document."""
    found = near_duplicates(table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without their near copies: the smallest ``doc_id`` of each SimHash group stays."""
    first = near_duplicates(docs).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").select(docs.columns)
