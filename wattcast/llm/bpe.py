"""Byte-pair encoding and decoding with a lexicon of the corpus's frequent words.

The frequent words of the whole corpus are encoded once and compiled into an automaton whose
outputs are their ids. Texts are normalised and split as the tokenizer's definition says; known words
take their ids from the automaton, and all others are merged exactly, pair by pair.
"""

from __future__ import annotations

import json
import string
import unicodedata
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from tokenizers import Tokenizer

from wattcast.llm.common import blocks, lists, map_arrow, table, tokenizer_path, worker_store, written
from wattcast.llm.lexicon import Lexicon, compile_lexicon

TOKENIZER = "word_bpe_49k.json"
LEXICON_WORDS = 40_000
#: Merged words that a worker remembers before it starts afresh: about 30 MB.
REMEMBERED_WORDS = 250_000
SPACE, LETTER, DIGIT, OTHER, UNKNOWN = range(5)


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return [chr(b) if b in set(shown) else chr(256 + hidden.index(b)) for b in range(256)]


class Merger:
    """Encodes single words exactly, merging pairs in the order of the tokenizer's merge list."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        self.letters = byte_letters()

    def ids(self, word: str) -> tuple[int, ...]:
        shown = word if word.isascii() and word.isprintable() else "".join([self.letters[b] for b in word.encode()])
        return tuple([token.id for token in self.tokenizer.model.tokenize(shown)])


def character_kinds() -> np.ndarray:
    """White space, letter, digit, other, or not known to this Python, for every code point."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    for code in range(0x110000):
        category = unicodedata.category(chr(code))
        kinds[code] = UNKNOWN if category == "Cn" else {"L": LETTER, "N": DIGIT, "Z": SPACE}.get(category[0], OTHER)
    kinds[[9, 10, 11, 12, 13, 0x85]] = SPACE
    return kinds


class WordEncoder:
    """Encodes batches of texts: a lexicon's words by automaton, all others by merging."""

    def __init__(self, definition: str, compiled: bytes, ordered: list[str]) -> None:
        self.whole = Tokenizer.from_str(definition)
        self.whole.no_truncation()
        self.whole.no_padding()
        self.merger = Merger(self.whole)
        self.special = [one["content"] for one in json.loads(definition)["added_tokens"]]
        self.kinds = character_kinds()
        self.lexicon = Lexicon(compiled)
        found = [self.merger.ids(word) for word in ordered]
        self.sizes = np.array([len(ids) for ids in found], np.int32)
        self.flat = np.fromiter((i for ids in found for i in ids), np.int32, int(self.sizes.sum()))
        self.known = len(self.sizes), len(self.flat)
        self.begins = np.cumsum(self.sizes, dtype=np.int64) - self.sizes
        self.learned: dict[str, int] = {}

    def split(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Code points of normalised texts, and the start and end of every word among them."""
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        kinds = self.kinds[points]
        begins = np.ones(len(points) + 1, bool)
        begins[1:-1] = (kinds[1:] != kinds[:-1]) | (kinds[1:] == DIGIT)
        quotes = np.flatnonzero((points == 39) & begins[:-1] & begins[1:])
        quotes = quotes[quotes + 1 < len(points)]
        for at in quotes[kinds[quotes + 1] == LETTER].tolist():
            after = text[at + 1:at + 3]
            size = 1 if after[0] in "stmd" else 2 if after in ("re", "ve", "ll") else 0
            if size:
                begins[at + 1] = False
                begins[at + 1 + size] = True
        edges = np.flatnonzero(begins)
        starts, ends = edges[:-1], edges[1:]
        keep = kinds[starts] != SPACE
        return points, starts[keep], ends[keep]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has.

        Texts with a special token's string, or a character newer than this Python, go to the tokenizer whole.
        """
        odd = {i for i, text in enumerate(texts) if any(mark in text for mark in self.special)}
        plain = ["" if i in odd else self.normal(text) for i, text in enumerate(texts)]
        text = "\n".join([*plain, ""])
        points, starts, ends = self.split(text)
        bounds = np.cumsum([len(one) + 1 for one in plain])
        odd.update(np.searchsorted(bounds, np.flatnonzero(self.kinds[points] == UNKNOWN), "right").tolist())
        numbers = self.lexicon.numbers(points, starts, ends)
        unknown = np.flatnonzero(numbers < 0)
        if len(self.learned) > REMEMBERED_WORDS:
            self.learned.clear()
            self.sizes, self.begins = self.sizes[:self.known[0]].copy(), self.begins[:self.known[0]].copy()
            self.flat = self.flat[:self.known[1]].copy()
        numbers[unknown] = self.merged([text[a:b] for a, b in zip(starts[unknown].tolist(), ends[unknown].tolist())])
        sizes = self.sizes[numbers].astype(np.int64)
        places = np.repeat(self.begins[numbers] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        ids = self.flat[places]
        until = np.concatenate([[0], np.cumsum(sizes)])[np.searchsorted(starts, bounds)]
        counts = np.diff(until, prepend=0)
        if odd:
            pieces = np.split(ids, until[:-1])
            for i in odd:
                pieces[i] = np.array(self.whole.encode(texts[i], add_special_tokens=False).ids, np.int32)
            ids, counts = np.concatenate(pieces), np.array([len(piece) for piece in pieces])
        return ids, counts

    def merged(self, words: list[str]) -> np.ndarray:
        """The numbers of words that the lexicon lacks; their ids are kept in flat arrays only."""
        new = list(set(words).difference(self.learned))
        self.learned.update(zip(new, range(len(self.sizes), len(self.sizes) + len(new))))
        found = [self.merger.ids(word) for word in new]
        sizes = np.array([len(ids) for ids in found], np.int32)
        self.begins = np.concatenate([self.begins, len(self.flat) + np.cumsum(sizes, dtype=np.int64) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.flat = np.concatenate([self.flat, np.fromiter((i for ids in found for i in ids), np.int32)])
        return np.fromiter(map(self.learned.__getitem__, words), np.int64, len(words))

    @staticmethod
    def normal(text: str) -> str:
        """Composed characters in lower case; each capital sigma alike, wherever it stands."""
        if not unicodedata.is_normalized("NFC", text):
            text = unicodedata.normalize("NFC", text)
        return text.replace("Σ", "σ").lower()


def frequent_words(docs: DataFrame, most: int = LEXICON_WORDS) -> list[str]:
    """At most ``most`` of the corpus's frequent words, counted over all documents, and single signs.

    Words are taken by level of frequency, sixteen levels for each doubling, as long as a whole level still fits. So
    only the words that are kept reach the driver, however many tasks have counted them.
    """
    words = F.explode(F.split(F.lower("text"), " "))
    counts = written(docs.select(words.alias("word")).groupBy("word").count().where(F.col("word").rlike(r"^\p{L}+$")), "word-counts")
    counts = counts.withColumn("level", F.floor(16 * F.log2("count")))
    kept, least = 0, None
    for row in sorted(counts.groupBy("level").agg(F.count("*").alias("words")).collect(), reverse=True):
        kept += row.words
        if kept > most:
            break
        least = row.level
    found = [] if least is None else counts.where(F.col("level") >= least).select("word").collect()
    return sorted(row.word for row in found) + list(string.punctuation + string.digits)


def encode(docs: DataFrame, tokenizer_file: str, lexicon_words: int = LEXICON_WORDS,
           decoded: str | None = None) -> DataFrame:
    """The documents with a column ``ids``, as the tokenizer's own library encodes the whole text.

    All rows and columns stay, repeated ones too, but for a column already named ``ids``, which is
    replaced. Null and empty texts have no ids. The lexicon only saves time: ids don't depend on it. With
    ``decoded``, a column of that name holds the text that the ids stand for, as ``decode`` gives it.
    """
    context = docs.sparkSession.sparkContext
    compiled, ordered = compile_lexicon(frequent_words(docs, lexicon_words))
    shared = context.broadcast((Path(tokenizer_file).read_text(), compiled, ordered))
    key = f"word-encoder-{zlib.crc32(compiled)}-{zlib.crc32(shared.value[0].encode())}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_store(key, lambda: WordEncoder(*shared.value))
        names = decoded and worker_store(f"{key}-names", lambda: token_names(shared.value[0]))
        for batch in blocks(batches):
            ids, counts = encoder.encode(batch.column("text").fill_null("").to_pylist())
            columns = dict(zip(batch.schema.names, batch.columns)) | {"ids": lists(ids, counts, pa.int32())}
            if decoded:
                columns[decoded] = joined_names(columns["ids"], names)
            yield pa.record_batch(list(columns.values()), list(columns))

    kept = docs.select([name for name in docs.columns if name not in ("ids", decoded)])
    more = [StructField("ids", ArrayType(IntegerType())), *([StructField(decoded, StringType())] if decoded else [])]
    return map_arrow(kept, run, StructType([*kept.schema.fields, *more]))


def token_names(definition: str) -> list[str]:
    """The text of every id of a tokenizer; unused ids are empty."""
    parts = json.loads(definition)
    names = {number: name for name, number in parts["model"]["vocab"].items()}
    names |= {one["id"]: one["content"] for one in parts["added_tokens"]}
    return [names.get(i, "") for i in range(max(names) + 1)]


def joined_names(ids: pa.Array, names: list[str]) -> pa.Array:
    known = range(len(names))
    return pa.array([None if one is None else " ".join([names[i] for i in one if i in known])
                     for one in ids.to_pylist()], pa.string())


def decode(tokens: DataFrame, tokenizer_file: str) -> DataFrame:
    """``(doc_id, ids, text)``: ids as text, the vocabulary's tokens joined by single spaces.

    Null ``ids`` give a null text; an id that is null or beyond the vocabulary has no text and is passed over.
    """
    shared = tokens.sparkSession.sparkContext.broadcast(token_names(Path(tokenizer_file).read_text()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, len(whole), 500):
                batch = whole.slice(first, 500)
                yield pa.record_batch([*batch.columns, joined_names(batch.column(1), shared.value)], ["doc_id", "ids", "text"])

    return map_arrow(tokens.select("doc_id", "ids"), run, "doc_id long, ids array<int>, text string")


def encoded_and_decoded(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Every document's ids and the text they decode to, as counts and digests."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = encode(docs, tokenizer_file or tokenizer_path(TOKENIZER), decoded="decoded")
    return found.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with a column of token ids, the form that training reads."""
    return encode(docs, tokenizer_path(TOKENIZER))
