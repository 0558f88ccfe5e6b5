"""Shared helpers of the corpus operators: batches of text as NumPy arrays, written cuts, workers.

Texts reach Python as Arrow batches. The helpers here view a batch's UTF-8 bytes without copying
them into Python strings, find words in all its texts at once, and hash words and runs of words
with prefix sums, so the cost per word is a few vector operations.
"""

from __future__ import annotations

import os
import sys
import types
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wattcast.session import run_dir
from wattcast.workers import ship_package

#: Bytes of text that a Python worker handles at once (a longer single text is taken whole). Arrays over a block are
#: many times its size, and a worker keeps the memory that it once had, for all later stages.
BLOCK_BYTES = 512 << 10
#: Odd multiplier of the rolling hashes, and its inverse modulo 2**64.
ROLL = 0x9E3779B97F4A7C15
ROLL_INVERSE = pow(ROLL, -1, 1 << 64)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    """A tokenizer definition in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a table under the cluster's shared folder and read it back, cutting the lineage."""
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def map_arrow(df: DataFrame, function: Callable, schema: str | StructType) -> DataFrame:
    """``mapInArrow`` with a function that executors need not have installed."""
    ship_package()
    return df.mapInArrow(function, schema)


def worker_store(name: str, build: Callable[[], object]) -> object:
    """An object kept for the life of a Python worker, so later tasks find it again."""
    holder = sys.modules.setdefault("_wattcast_worker_store", types.ModuleType("_wattcast_worker_store"))
    if name not in holder.__dict__:
        holder.__dict__[name] = build()
    return holder.__dict__[name]


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of rows holding about ``limit`` bytes of text each."""
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column))
        offsets = offsets_of(texts)
        start = 0
        while start < len(batch):
            end = int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1
            end = min(max(end, start + 1), len(batch))
            yield batch.slice(start, end - start)
            start = end


def offsets_of(texts: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    raw = np.frombuffer(texts.buffers()[1] or b"", kind)
    if not len(texts):
        return np.zeros(1, np.int64)
    return raw[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and each text's offsets into them; null is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = offsets_of(texts)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every run of true bytes that stays within one text."""
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    edge = offsets[1:-1]
    first = edge[edge < len(inside)]
    starts[first] = inside[first]
    last = edge[edge > 0] - 1
    ends[last] = inside[last]
    begin = np.flatnonzero(starts)
    return begin, np.flatnonzero(ends) + 1, np.searchsorted(offsets, begin, "right") - 1


_SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words split at ASCII white space: start, end and text number of each."""
    return runs(~_SPACES[data], offsets)


def powers(base: int, count: int) -> np.ndarray:
    """``base ** 0 .. base ** (count - 1)`` modulo 2**64, kept by the worker as it grows."""
    def build() -> dict:
        return {}
    kept = worker_store("powers", build)
    have = kept.get(base)
    if have is None or len(have) < count:
        size = 1 << max(16, int(count - 1).bit_length())
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        have = kept[base] = np.multiply.accumulate(factors)
    return have[:count]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit moves every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(ROLL))


def roll(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``codes[start:end]`` for every pair of positions, by prefix sums."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers(ROLL, len(codes)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(ROLL_INVERSE, len(codes) + 1)[starts])


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return roll(_BYTE_CODES[data], starts, ends)


def lists(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """An Arrow list column from flat values and the length of each list."""
    offsets = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))

