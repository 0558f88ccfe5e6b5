"""Secrets in text: known patterns, and further ones that a conditional random field tags.

The field labels every token as the begin or inside of a secret, or as outside, from the token's
shape, its neighbours and features of the whole text, decoded by Viterbi. It learns from texts whose
secrets the patterns find, and so recognises values of the same kind that no pattern covers.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattcast.llm.common import blocks, map_arrow, runs, table, utf8, word_hashes
from wattcast.llm.crf import Crf, feature

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
KEYWORDS = ("passw", "secret", "token", "api")
ASSIGN_LEAST, ACCESS_LEAST, HEX_LEAST = 6, 20, 24
KINDS = ("assign", "access", "hex", "learned")
#: The same patterns in one, to find texts worth learning from.
ANY_SECRET = (r"""AKIA[A-Z0-9]{16}|[0-9a-f]{24}|(?i:password|passwd|secret|token|api_?key)["']? *[:=]""")
#: Documents drawn to find texts without secrets, and how many with and without are learned from at most.
DRAWN, LEARNED_FROM = 10_000, 400
#: Characters learned from on each side of a text's first match, or of a place drawn in a text without.
AROUND = 1_500
OUTSIDE, BEGIN, INSIDE = range(3)
REDACTED = "[secret]"
SPANS = "array<struct<kind:string,start:int,end:int>>"

_BYTES = np.arange(256)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_HEX = _DIGIT | ((_BYTES >= 97) & (_BYTES <= 102))
_TOKEN = _DIGIT | _UPPER | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128) | np.isin(_BYTES, list(b"+/_-"))


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of all pattern matches, in characters, in order."""
    found = []
    low = text.lower()
    if any(word in low for word in KEYWORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGN_LEAST]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= ACCESS_LEAST]
    return found


def hex_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of long runs of lower-case hexadecimal digits, in bytes."""
    starts, ends, owner = runs(_HEX[data], offsets)
    long = ends - starts >= HEX_LEAST
    return starts[long], ends[long], owner[long]


def token_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """One row of features per token, with the tokens' starts, ends and texts."""
    starts, ends, owner = runs(_TOKEN[data], offsets)
    size = ends - starts

    def so_far(which: np.ndarray) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(which[data], dtype=np.int64)])

    digits, uppers, hexes, wide = (so_far(x) for x in (_DIGIT, _UPPER, _HEX, _BYTES >= 128))
    parts = [((x[ends] - x[starts]) * 4 + size - 1) // np.maximum(size, 1) for x in (digits, uppers, hexes, wide)]
    shape = parts[0] + 5 * parts[1] + 25 * parts[2] + 125 * parts[3]
    length = np.minimum(size, 64)
    words = word_hashes(data, starts, ends) >> np.uint64(8)
    first = np.diff(owner, prepend=-1) != 0

    def shifted(values: np.ndarray, by: int) -> np.ndarray:
        out = np.zeros_like(values)
        if by > 0:
            out[by:] = np.where(owner[by:] == owner[:-by], values[:-by], 0)
        else:
            out[:by] = np.where(owner[:by] == owner[-by:], values[-by:], 0)
        return out

    texts = np.maximum(np.diff(offsets), 1)
    of_text = (np.diff(digits[offsets]) * 20 // texts) * 8 + np.diff(uppers[offsets]) * 20 // texts
    padded = np.concatenate([np.zeros(2, np.uint8), data, np.zeros(4, np.uint8)]).astype(np.int64)
    mark = np.where(first, 0, padded[starts] * 256 + padded[starts + 1])
    opening = (padded[starts + 2] << 24) | (padded[starts + 3] << 16) | (padded[starts + 4] << 8) | padded[starts + 5]
    rows = [feature(1, shape * 64 + length // 4), feature(2, length), feature(3, shape),
            feature(4, shifted(words, 1)), feature(5, shifted(words, 2)), feature(6, shifted(words, -1)),
            feature(7, mark), feature(8, shape * 256 + of_text[owner]), feature(9, np.where(size >= 12, opening, 0))]
    return np.stack(rows, axis=1), starts, ends, owner


def fit(docs: DataFrame) -> Crf | None:
    """Learn from a bounded number of texts with and without pattern matches; None without matches.

    Texts with matches are sought in all documents, as they may be rare; the others are drawn. Only ids are
    compared to choose them, and only a stretch of each chosen text is brought to the driver.
    """
    order = F.xxhash64("doc_id")
    share = min(1.0, DRAWN / max(docs.count(), 1))
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("secrets")), F.lit(1 << 20)) < share * (1 << 20)
    marked = F.col("text").rlike(ANY_SECRET)
    place = F.when(marked, F.regexp_instr("text", F.lit(ANY_SECRET))).otherwise(
        F.pmod(order, F.greatest(F.length("text"), F.lit(1))).cast("int"))
    rows = []
    for wanted in (docs.where(marked), docs.where(drawn & ~marked)):
        chosen = wanted.select("doc_id").orderBy(order).limit(LEARNED_FROM)
        stretch = F.substring("text", F.greatest(place - AROUND, F.lit(1)), F.lit(2 * AROUND))
        found = docs.join(F.broadcast(chosen), "doc_id", "left_semi").where("text is not null")
        rows += sorted((row.doc_id, row.text) for row in found.select("doc_id", stretch.alias("text")).collect())
    rows = [text for _, text in rows]
    data, offsets = utf8(pa.array(rows, pa.string()))
    features, starts, ends, owner = token_features(data, offsets)
    labels = np.zeros(len(owner), np.int64)
    begin, end, _ = hex_spans(data, offsets)
    spans = list(zip(begin.tolist(), end.tolist()))
    for text, offset in zip(rows, offsets.tolist()):
        for start, kind, stop in pattern_spans(text):
            value = ASSIGN.match(text, start).start(2) if kind == 0 else start
            at = offset + len(text[:value].encode())
            spans.append((at, at + len(text[value:stop].encode())))
    for at, stop in spans:
        a, b = np.searchsorted(ends, at, "right"), np.searchsorted(starts, stop, "left")
        labels[a:b] = INSIDE
        labels[a:a + 1] = BEGIN
    return Crf.fit(features, labels, owner, 3) if spans else None


def secret_spans(docs: DataFrame, model: Crf | None) -> DataFrame:
    """``(doc_id, spans)``: every secret's kind, start and end in characters, end exclusive.

    Pattern matches always stay; tagged secrets are added where they touch no pattern match. Spans are
    ordered by start, then kind. Null and empty texts have none; repeated rows each give a row.
    """
    find = secret_finder(docs, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in blocks(batches):
            spans = [[{"kind": KINDS[kind], "start": a, "end": b} for a, kind, b in one]
                     for one in find(batch.column(1).fill_null(""))]
            yield pa.record_batch([batch.column(0), pa.array(spans, kind)], ["doc_id", "spans"])

    return map_arrow(docs.select("doc_id", "text"), run, f"doc_id long, spans {SPANS}")


def secret_finder(docs: DataFrame, model: Crf | None) -> Callable[[pa.Array], list[list[tuple[int, int, int]]]]:
    """A function for workers: the sorted ``(start, kind, end)`` of all secrets in each text."""
    shared = docs.sparkSession.sparkContext.broadcast(
        None if model is None else (model.weights, model.transitions))

    def find(texts: pa.Array) -> list[list[tuple[int, int, int]]]:
        data, offsets = utf8(texts)
        found = [pattern_spans(text) for text in texts.to_pylist()]

        def add(starts: np.ndarray, ends: np.ndarray, owner: np.ndarray, kind: int) -> None:
            for start, end, i in zip(starts.tolist(), ends.tolist(), owner.tolist()):
                at = len(data[offsets[i]:start].tobytes().decode())
                stop = at + len(data[start:end].tobytes().decode())
                if kind < 3 or all(stop <= a or at >= b for a, _, b in found[i]):
                    found[i].append((at, kind, stop))

        add(*hex_spans(data, offsets), 2)
        if shared.value is not None:
            add(*tagged(Crf(*shared.value), data, offsets), 3)
        return [sorted(one) for one in found]

    return find


def tagged(model: Crf, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text of each run of tokens that the field tags as one secret."""
    features, starts, ends, owner = token_features(data, offsets)
    labels = model.best_path(features, owner)
    inside = np.flatnonzero(labels != OUTSIDE)
    if not len(inside):
        return inside, inside, inside
    opens = (labels[inside] == BEGIN) | (np.diff(inside, prepend=-2) != 1) | (np.diff(owner[inside], prepend=-1) != 0)
    last = np.flatnonzero(np.append(opens[1:], True))
    return starts[inside[opens]], ends[inside[last]], owner[inside[opens]]


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of the pattern kinds in every document, and all spans as text."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = secret_spans(docs, fit(docs))

    def joined(spans) -> object:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str) -> object:
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s.kind != "learned")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def redact(docs: DataFrame, model: Crf | None) -> DataFrame:
    """The documents, all columns kept, with every secret in ``text`` replaced by ``[secret]``.

    Overlapping secrets become one. ``n_chars``, where there is one, follows the new text.
    """
    find = secret_finder(docs, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            columns = dict(zip(batch.schema.names, batch.columns))
            old = batch.column("text")
            texts = [cut_out(text, spans) if spans else text
                     for text, spans in zip(old.to_pylist(), find(old.fill_null("")))]
            columns["text"] = pa.array(texts, old.type)
            if "n_chars" in columns:
                sizes = columns["n_chars"].to_pylist()
                columns["n_chars"] = pa.array(
                    [size if new == was else len(new) for size, new, was in zip(sizes, texts, old.to_pylist())],
                    columns["n_chars"].type)
            yield pa.record_batch(list(columns.values()), list(columns))

    return map_arrow(docs, run, docs.schema)


def cut_out(text: str, spans: list[tuple[int, int, int]]) -> str:
    pieces, at = [], 0
    for start, _, end in spans:
        if start >= at:
            pieces += [text[at:start], REDACTED]
        at = max(at, end)
    return "".join([*pieces, text[at:]])


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their secrets replaced; all other text stays as it is."""
    return redact(docs, fit(docs))
