"""Token ids of a corpus in ORC files, readable stripe by stripe and searchable by document.

Files hold one row per document in ascending ``doc_id``. ORC packs the ids with its integer
run-length encoding; row indexes and Bloom filters on ``doc_id`` let a reader skip stripes and row
groups that cannot hold a wanted document.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wattcast.llm.bpe import byte_letters
from wattcast.llm.common import blocks, lists, map_arrow, table, tokenizer_path, worker_store, written
from wattcast.session import run_dir

TOKENIZER = "byte_bpe_50k.json"
#: How byte-level tokenizers cut text into parts that are never merged with each other.
PARTS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
WRITE_OPTIONS = {"orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": "0.01",
                 "orc.row.index.stride": "1000", "compression": "snappy"}


class ByteEncoder:
    """Encodes with the vocabulary of a byte-level tokenizer, in merge order, as its own library does.

    Texts that hold a special token's string go to that library, which knows them.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        parts = json.loads(definition)
        self.special = [one["content"] for one in parts["added_tokens"]]
        byte = {letter: number for number, letter in enumerate(byte_letters())}
        ranks = {bytes(map(byte.__getitem__, name)): number for name, number in parts["model"]["vocab"].items()
                 if name not in self.special}
        self.ranked = tiktoken.Encoding("ranks", pat_str=PARTS, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        if any(mark in text for mark in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        return self.ranked.encode_to_numpy(text, disallowed_special=())


def encoded(docs: DataFrame, tokenizer_file: str, end_id: int = 0) -> DataFrame:
    """``(doc_id, ids)`` per document: its token ids, closed by ``end_id``. A null text is empty."""
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_store(f"encoder-{zlib.crc32(definition.value.encode())}",
                               lambda: ByteEncoder(definition.value))
        end = np.array([end_id], np.uint32)
        for batch in blocks(batches):
            found = [encoder.encode(text) for text in batch.column(1).fill_null("").to_pylist()]
            counts = np.array([len(one) + 1 for one in found], np.int64)
            ids = np.concatenate([part for one in found for part in (one, end)]).view(np.int32)
            yield pa.record_batch([batch.column(0), lists(ids, counts, pa.int32())], ["doc_id", "ids"])

    return map_arrow(docs.select("doc_id", "text"), run, "doc_id long, ids array<int>")


def write_tokens(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = 0) -> None:
    """Encode documents and write their ids as ORC files in ascending ``doc_id`` order.

    Texts are dealt to ranges of ``doc_id`` before they are encoded, so each range is one file, and
    the ids themselves are never shuffled. A repeated ``doc_id`` keeps all its rows, next to each
    other; rows without one come first.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    encoded(ordered, tokenizer_file, end_id).write.options(**WRITE_OPTIONS).orc(path)


def read_tokens(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """``(doc_id, ids)`` from token files; ``doc_ids`` reads only stripes that may hold them."""
    found = spark.read.schema("doc_id long, ids array<int>").orc(path)
    return found if doc_ids is None else found.where(F.col("doc_id").isin(doc_ids))


def token_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Where each document's ids lie in the whole corpus, with their checksum, from the files.

    ``start`` counts the ids of all documents before it in ``doc_id`` order. Sums run within each
    file; only one total per file meets in a single task.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(1)
            flat = ids.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
            ends = ids.offsets.to_numpy()
            sums = [zlib.crc32(flat[a:b].tobytes()) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.record_batch([batch.column(0), batch.column(2), pa.array(np.diff(ends), pa.int64()),
                                   pa.array(sums, pa.int64())], ["doc_id", "file", "n_tokens", "ids_crc32"])

    rows = read_tokens(spark, path).select("doc_id", "ids", F.input_file_name().alias("file"))
    sizes = written(map_arrow(rows, run, "doc_id long, file string, n_tokens long, ids_crc32 long"), "token-sizes")
    files = sizes.groupBy("file").agg(F.sum("n_tokens").alias("total"), F.min("doc_id").alias("first"))
    earlier = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    base = files.select("file", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    within = (Window.partitionBy("file").orderBy("doc_id", "n_tokens", "ids_crc32")
              .rowsBetween(Window.unboundedPreceding, -1))
    return (sizes.withColumn("before", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
            .join(base, "file")
            .select("doc_id", (F.col("base") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"))


def token_file_offsets(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write all documents' token ids as ORC files and report what the files hold."""
    tokenizer_file = tokenizer_file or tokenizer_path(TOKENIZER)
    path = run_dir(spark, "tokens")
    write_tokens(table(spark, folder, "documents"), tokenizer_file, path)
    return token_offsets(spark, path)
