"""Nothing of a text is left out: long runs of letters, window borders, mixed languages, new characters, all stages."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from wattcast.llm import bpe, common, crf, language, secret_scan

draw = random.Random(8)


def word(letters: str, size: int = 6) -> str:
    return "".join(draw.choice(letters) for _ in range(size))


def features(text: str) -> set[int]:
    return set(language.word_features(*common.utf8(pa.array([text])))[0].ravel().tolist())


def test_long_runs_of_letters_are_read_whole():
    start, end = "語" * 20, "文" * 20
    one, other = features(start + "東京都" + end), features(start + "北海道" + end)
    assert len(one - other) >= 8 and len(other - one) >= 8
    text = word("abcdefgh", 50)
    grams = {int(language.feature(7, np.array([int.from_bytes(text[i:i + 3].encode())]))[0]) for i in range(1, 48)}
    assert grams <= features(text)


def test_workers_need_little_memory_for_many_texts():
    batch = pa.record_batch([pa.array(["abcdef " * 300] * 2000)], ["text"])
    tracemalloc.start()
    for block in common.blocks([batch]):
        language.word_features(*common.utf8(block.column(0)))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert batch.nbytes > 4_000_000 and peak < 60_000_000


def test_passages_in_another_language_are_marked(documents):
    texts = {i: " ".join(word("abcd" if i % 2 else "wxyzé") for _ in range(60)) for i in range(80)}
    docs = documents(texts).withColumn("lang", F.when(F.col("doc_id") % 2 == 1, "p").otherwise("q"))
    names, model = language.fit(docs)
    parts = [" ".join(word(letters) for _ in range(90)) for letters in ("abcd", "wxyzé", "abcd")]
    mixed = documents({1: " ".join(parts), 2: None, 3: "12 !"})
    found = language.passages(mixed, names, model).orderBy("start").collect()
    assert [(r.doc_id, r.lang) for r in found] == [(1, "p"), (1, "q"), (1, "p")]
    assert [" ".join(parts)[r.start:r.end] for r in found] == parts
    assert language.passages(mixed, [], None).count() == 0


def test_windows_overlap_and_own_every_token_once():
    owner = np.repeat([0, 1, 2, 4], [1, 64, 300, 48])
    index, alive, own = crf.windows(owner, crf.MARGIN)
    assert sorted(index[own].tolist()) == list(range(len(owner))) and (alive | ~own).all()
    assert all(len(set(owner[index[:, i][alive[:, i]]])) == 1 for i in range(index.shape[1]))


def test_learned_secret_at_any_place_is_found_whole(documents):
    # Made up for the test: none of these are real credentials.
    def secret() -> str:
        return ".".join(word("0123456789ABCDEFGHJK", 12) for _ in range(3))

    texts = {i: f'{" ".join(word("aeiou") for _ in range(20))} token = "{secret()}" so' for i in range(150)}
    texts |= {i: " ".join(word("aeiou") for _ in range(60)) for i in range(150, 300)}
    model = secret_scan.fit(documents(texts))
    probes = {n: (" ".join(["aei"] * n), secret()) for n in range(40, 72)}
    found = secret_scan.secret_spans(documents({n: f'{text} taken "{value}" so' for n, (text, value) in probes.items()}), model)
    spans = {row.doc_id: [(s.start, s.end) for s in row.spans] for row in found.collect()}
    want = {n: [(len(text) + 8, len(text) + 8 + len(value))] for n, (text, value) in probes.items()}
    assert spans == want


def test_characters_newer_than_this_python(documents):
    path = common.tokenizer_path(bpe.TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    texts = {1: "abᲉcd Ɤ x", 2: "plain text", 3: "a͸b", 4: "Ᲊ"}
    found = bpe.encode(documents(texts), path, decoded="back").collect()
    for row in found:
        ids = tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert (list(row.ids), row.back) == (ids, tokenizer.decode(ids, skip_special_tokens=False))


def test_odd_ids_decode(spark):
    rows = spark.createDataFrame([(1, None), (2, []), (3, [320, None, 10 ** 6, -1, 320])], "doc_id long, ids array<int>")
    path = common.tokenizer_path(bpe.TOKENIZER)
    one = Tokenizer.from_file(path).id_to_token(320)
    assert {r.doc_id: r.text for r in bpe.decode(rows, path).collect()} == {1: None, 2: "", 3: f"{one} {one}"}


def test_all_stages(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.run(spark, folder)
    assert kept.columns == [*docs.columns, "ids"]
    rows = {row.doc_id: row for row in kept.collect()}
    assert 0.6 * docs.count() < len(rows) < docs.count()
    tokenizer = Tokenizer.from_file(common.tokenizer_path(bpe.TOKENIZER))
    for row in list(rows.values())[:200]:
        assert list(row.ids) == tokenizer.encode(row.text, add_special_tokens=False).ids
    assert not any("AKIA" in row.text for row in rows.values())
