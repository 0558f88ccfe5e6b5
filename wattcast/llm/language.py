"""Language of documents from a conditional random field that labels every word.

Words carry affix, character n-gram and whole-word features. Learned transitions let neighbours
decide unclear words, so passages in another language stand out within a document; the document
takes the language that holds most of its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattcast.llm.common import blocks, map_arrow, runs, table, utf8, word_hashes
from wattcast.llm.crf import Crf, feature

#: Training documents taken per language, chosen by a hash of their id.
SAMPLE_PER_LANGUAGE = 400
#: Characters of a training document that are learned from, at a place drawn by its id.
LEARNED_CHARACTERS = 3_000
UNDETERMINED = "und"
#: Three-byte grams of one token; a longer run of letters becomes several tokens, so all of it is read.
N_GRAMS = 6
_LETTERS = np.array([chr(b).isascii() and chr(b).isalpha() or b >= 128 for b in range(256)])


def word_tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Tokens: runs of letters, or parts of long ones. Start, end, run start, run end and document of each."""
    starts, ends, owner = runs(_LETTERS[data], offsets)
    parts = np.maximum(-(-(ends - starts - 2) // N_GRAMS), 1)
    run = np.repeat(np.arange(len(starts)), parts)
    begin = starts[run] + N_GRAMS * (np.arange(len(run)) - np.repeat(np.cumsum(parts) - parts, parts))
    end = np.where(np.diff(run, append=-1) != 0, ends[run], begin + N_GRAMS)
    return begin, end, starts[run], ends[run], owner[run]


def word_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of every token, one row each, and each token's document.

    A run's first token carries the whole word and its opening, its last token the ending; every gram of
    three bytes belongs to exactly one token.
    """
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    begin, end, starts, ends, owner = word_tokens(data, offsets)
    size, first, last = ends - starts, begin == starts, end == ends
    wide = np.concatenate([data, np.zeros(2, np.uint8)]).astype(np.int64)
    gram = (wide[:-2] << 16) | (wide[1:-1] << 8) | wide[2:]

    def where(inside: np.ndarray, kind: int, values: np.ndarray) -> np.ndarray:
        return np.where(inside, feature(kind, values), 0)

    columns = [where(first, 1, word_hashes(data, starts, ends)), where(first, 2, gram[starts] >> 16),
               where(first & (size >= 2), 3, gram[starts] >> 8), where(first & (size >= 3), 4, gram[starts]),
               where(last & (size >= 2), 5, gram[np.maximum(ends - 2, 0)] >> 8),
               where(last & (size >= 3), 6, gram[np.maximum(ends - 3, 0)])]
    for place in range(N_GRAMS):
        inside = (begin + place + 3 <= ends) & ~(first & (place == 0))
        columns.append(where(inside, 7, gram[np.where(inside, begin + place, 0)]))
    return np.stack(columns, axis=1), owner


def fit(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> tuple[list[str], Crf | None]:
    """Learn from the ``text`` and ``lang`` of about ``per_language`` documents per language.

    Every word of a document is taken as written in the document's language.
    """
    known = docs.where("lang is not null and text is not null")
    counts = {row.lang: row["count"] for row in known.groupBy("lang").count().collect()}
    names = sorted(counts)
    if not names:
        return names, None
    share = F.element_at(F.create_map(*[F.lit(x) for name in names for x in (
        name, min(1.0, per_language / counts[name]))]), F.col("lang"))
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1 << 20)) < share * (1 << 20)
    room = F.greatest(F.length("text") - LEARNED_CHARACTERS, F.lit(0)) + 1
    text = F.substring("text", F.pmod(F.xxhash64("doc_id"), room).cast("int") + 1, F.lit(LEARNED_CHARACTERS))
    rows = (known.where(drawn).select("doc_id", text.alias("text"), "lang").orderBy("doc_id")
            .limit(2 * per_language * len(names)).collect())
    labels = np.array([names.index(row.lang) for row in rows], np.int64)
    texts = pa.record_batch([pa.array([row.text for row in rows], pa.string())], ["text"])
    parts, read = [], 0
    for block in blocks([texts]):
        features, owner = word_features(*utf8(block.column(0)))
        parts.append((features, owner + read))
        read += len(block)
    features, owner = (np.concatenate(part) for part in zip(*parts))
    return names, Crf.fit(features, labels[owner], owner, len(names))


def predict(docs: DataFrame, names: list[str], model: Crf | None) -> DataFrame:
    """``(doc_id, lang_pred, score)``: the language holding most words, and its share of them.

    A null text, or one without any letter, is ``und`` with score 0. Ties go to the first name. Repeated
    rows each give a row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(
        (names, None if model is None else (model.weights, model.transitions)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, learned = shared.value
        model = None if learned is None else Crf(*learned)
        for batch in blocks(batches):
            n = len(batch)
            found, scores = np.full(n, UNDETERMINED, object), np.zeros(n)
            if model is not None:
                texts = batch.column(1)
                features, owner = word_features(*utf8(texts))
                each = model.probabilities(features, owner)
                sums = np.stack([np.bincount(owner, each[:, k], n) for k in range(len(names))], axis=1)
                total = sums.sum(axis=1)
                has = total > 0
                for i in np.flatnonzero(has & ~has_ascii_letter(texts, n)).tolist():
                    has[i] = any(map(str.isalpha, texts[i].as_py()))
                found[has] = np.array(names, object)[sums[has].argmax(axis=1)]
                scores[has] = np.minimum(sums[has].max(axis=1) / total[has], 1)
            yield pa.record_batch([batch.column(0), pa.array(found, pa.string()), pa.array(scores)],
                                  ["doc_id", "lang_pred", "score"])

    return map_arrow(docs.select("doc_id", "text"), run, "doc_id long, lang_pred string, score double")


def passages(docs: DataFrame, names: list[str], model: Crf | None) -> DataFrame:
    """``(doc_id, start, end, lang)``: the stretches of each text in one language, in characters.

    Every word takes its likeliest language given its neighbours; ``end`` is exclusive. Texts without
    letters have no stretches, nor has any text without a model; repeated rows each give theirs.
    """
    shared = docs.sparkSession.sparkContext.broadcast(
        (names, None if model is None else (model.weights, model.transitions)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, learned = shared.value
        for batch in blocks(batches) if learned is not None else ():
            data, offsets = utf8(batch.column(1))
            features, owner = word_features(data, offsets)
            if not len(owner):
                continue
            label = Crf(*learned).probabilities(features, owner).argmax(axis=1)
            begin, end, _, _, _ = word_tokens(data, offsets)
            first = np.flatnonzero((np.diff(label, prepend=-1) != 0) | (np.diff(owner, prepend=-1) != 0))
            last = np.append(first[1:], len(label)) - 1
            so_far = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            text = owner[first]
            yield pa.record_batch(
                [batch.column(0).take(pa.array(text)), pa.array((so_far[begin[first]] - so_far[offsets[text]]).astype(np.int32)),
                 pa.array((so_far[end[last]] - so_far[offsets[text]]).astype(np.int32)),
                 pa.array(np.array(names, object)[label[first]], pa.string())], ["doc_id", "start", "end", "lang"])

    return map_arrow(docs.select("doc_id", "text"), run, "doc_id long, start int, end int, lang string")


def has_ascii_letter(texts: pa.Array, n: int) -> np.ndarray:
    data, offsets = utf8(texts)
    letters = np.concatenate([[0], np.cumsum(_LETTERS[data] & (data < 128))])
    return np.diff(letters[offsets]) > 0 if n else np.zeros(0, bool)


def held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that nothing is learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; one document in four is held out from learning."""
    docs = table(spark, folder, "documents")
    names, model = fit(docs.where(~held_out(4, 2)))
    return predict(docs, names, model).select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score")


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that can be told; null texts and texts without letters are dropped.

    Where no document has a language label to learn from, all texts with a letter stay.
    """
    names, model = fit(docs.where(~held_out(4, 2)))
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    rejected = predict(docs, names, model).where(F.col("lang_pred") == UNDETERMINED)
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(docs.columns)
