"""Similarity join: all documents against a comparison of every pair, and unusual texts."""

from __future__ import annotations

import random
import re

import pyarrow.parquet as pq

from wattcast.llm import jaccard
from wattcast.llm.jaccard import document_similarity, similar_documents


def expected(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    sets = {}
    for doc, text in texts.items():
        words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()
    group = {doc: doc for doc in texts}
    order = sorted(texts)
    for i, a in enumerate(order):
        for b in order[i + 1:]:
            x, y = sets[a], sets[b]
            if x and y and 10 * min(len(x), len(y)) >= 8 * max(len(x), len(y)) and 100 * len(x & y) >= 80 * len(x | y):
                low, high = sorted((group[a], group[b]))
                group = {doc: low if one == high else one for doc, one in group.items()}
    return {doc: (len(sets[doc]), group[doc]) for doc in texts}


def found(rows) -> dict[int, tuple[int, int]]:
    return {row.doc_id: (row.n_shingles, row.component_id) for row in rows.collect()}


def test_equals_comparison_of_all_pairs(spark, data_root):
    folder = f"{data_root}/sf0.01"
    texts = {row["doc_id"]: row["text"] for row in pq.read_table(f"{folder}/documents.parquet").to_pylist()}
    want = expected(texts)
    assert found(document_similarity(spark, folder)) == want
    assert len({component for _, component in want.values()}) < len(want)


def test_near_copies_around_the_threshold(spark, documents, monkeypatch):
    """Copies with random edits, also when their family is too large for one group."""
    draw = random.Random(11)
    base = [[f"w{draw.randrange(400)}" for _ in range(size)] for size in (60, 60, 90, 7)]
    texts = {}
    for doc in range(260):
        words = list(draw.choice(base))
        for _ in range(draw.randrange(5)):
            at = draw.randrange(len(words))
            words[at:at + draw.randrange(3)] = [f"w{draw.randrange(400)}"] * draw.randrange(2)
        texts[doc] = " ".join(words)
    want = expected(texts)
    assert found(similar_documents(documents(texts))) == want
    monkeypatch.setattr(jaccard, "GROUP_SHINGLES", 1500)
    assert found(similar_documents(documents(texts))) == want


def test_unusual_texts(spark, documents):
    long = " ".join(f"x{i}" for i in range(60_000))
    texts = {9: None, 8: "", 7: " \n", 6: "one two", 5: "ONE  two", 4: "one two three", 3: long, 2: long + " end", 1: "é ß"}
    docs = documents(texts)
    assert found(similar_documents(docs)) == {
        9: (0, 9), 8: (0, 8), 7: (0, 7), 6: (1, 5), 5: (1, 5), 4: (1, 4), 3: (59_996, 2), 2: (59_997, 2), 1: (1, 1)}
    assert similar_documents(docs.union(docs)).count() == 18
    assert similar_documents(docs.limit(0)).count() == 0
