"""Corpus operators against brute force and exact round trips, on small made-up texts."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wattcast.llm import (bpe, chat, common, components, decontamination, language, neighbours, passages, secret_scan,
                          simhash, token_files, toxicity)

rng = random.Random(5)
VOCABULARY = [f"{a}{b}" for a in "ka lo mi ture sa".split() for b in "n r sto é x".split()]


def prose(n: int) -> str:
    return " ".join(rng.choice(VOCABULARY) for _ in range(n))


SHARED = prose(40)
TEXTS: dict[int, str | None] = {
    1: SHARED, 2: f"{prose(30)}\n{SHARED} {prose(5)}", 3: SHARED, 4: None, 5: "", 6: " \t\n ", 7: "one", 8: prose(3000),
    9: "a " * 60, 10: "a " * 40 + "b", 11: prose(12), 12: f"x{SHARED}", 13: "Ünï cödé \U0001f600 <|endoftext|> a  b\x1c c",
}


def brute_force_repeats(texts: dict[int, str | None], size: int = 13) -> dict[int, tuple[int, int, str]]:
    split = {i: (text or "").encode().split() for i, text in texts.items()}
    first: dict[tuple, int] = {}
    for i in sorted(split):
        for k in range(len(split[i]) - size + 1):
            first.setdefault(tuple(split[i][k:k + size]), i)
    out = {}
    for i, own in split.items():
        gone = {w for k in range(len(own) - size + 1) if first[tuple(own[k:k + size])] < i for w in range(k, k + size)}
        kept = b" ".join(word for k, word in enumerate(own) if k not in gone)
        out[i] = (len(own), len(gone), kept.decode())
    return out


@pytest.mark.parametrize("hot", [2_000, 1])
def test_passages_match_brute_force(documents, monkeypatch, hot):
    monkeypatch.setattr(passages, "HOT_ANCHOR", hot)
    found = passages.without_repeats(documents(TEXTS)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in found} == brute_force_repeats(TEXTS)


def test_word_tokenizer_round_trip(documents):
    path = common.tokenizer_path(bpe.TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    texts = TEXTS | {20: "I'm you're 'tis ''s 's's we'LL d'accord 12'34", 21: "ΑΣ ΣΑΣ İ é ½ 12.5 aaaaaaa"}
    found = bpe.decode(bpe.encode(documents(texts), path, lexicon_words=5), path).collect()
    for row in found:
        ids = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert (list(row.ids), row.text) == (ids, tokenizer.decode(ids, skip_special_tokens=False))
    assert len(found) == len(texts)


def test_token_files_hold_all_ids_in_order(documents, scratch, spark):
    path = common.tokenizer_path(token_files.TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    token_files.write_tokens(documents(TEXTS), path, f"{scratch}/tokens")
    wanted = {i: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0] for i, text in TEXTS.items()}
    assert {r.doc_id: list(r.ids) for r in token_files.read_tokens(spark, f"{scratch}/tokens").collect()} == wanted
    assert token_files.read_tokens(spark, f"{scratch}/tokens", [8]).count() == 1
    start = 0
    for row in token_files.token_offsets(spark, f"{scratch}/tokens").orderBy("doc_id").collect():
        ids = wanted[row.doc_id]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_golay_code_covers_every_block_once():
    _, sizes, begins = simhash.golay_errors(simhash.COVERING_RADIUS)
    assert (np.diff(begins) == 1).all() and sizes.max() == 3


def test_close_fingerprints_link(spark):
    base = [rng.getrandbits(64) for _ in range(60)]
    prints = sorted({p ^ sum(1 << b for b in rng.sample(range(64), flips)) for p in base for flips in (0, 1, 2, 3)})
    rows = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)]
    found = simhash.near_links(spark.createDataFrame(rows, "id long, fingerprint long"), 2).distinct().collect()
    assert {(r.a, r.b) for r in found} == {(i, j) for j in range(len(prints)) for i in range(j)
                                           if (prints[i] ^ prints[j]).bit_count() <= 2}


def test_anchor_visits_are_never_broadcast(spark):
    links = simhash.near_links(spark.range(9).selectExpr("id", "id as fingerprint"))
    plan = links._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_fingerprints_and_groups(documents):
    def by_hand(text: str | None) -> int:
        own = re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()).split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(own[i:i + 3]), 42) for i in range(max(1, len(own) - 2))] if own else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    rows = {r.doc_id: r for r in simhash.near_duplicates(documents(TEXTS)).collect()}
    assert {i: r.fingerprint % (1 << 64) for i, r in rows.items()} == {i: by_hand(text) for i, text in TEXTS.items()}
    assert rows[3].component_id == 1 and rows[4].component_id == rows[5].component_id == rows[6].component_id == 4


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(7, i) for i in range(200, 260)]
    found = components.smallest_reachable(spark.createDataFrame([*chain, *star, (5, 5), (None, 1)], "a long, b long"))
    assert {(r.id, r.component_id) for r in found.collect()} == (
        {(i, 100) for i in range(100, 141)} | {(i, 7) for i in [7, *range(200, 260)]})


def test_benchmark_phrases_are_found_exactly(documents, spark):
    words = SHARED.split()
    items = {"a": " ".join(words[5:18]), "b": "ONE", "c": None, "d": "!", "e": " ".join(words[:9]) + " never", "f": "a a a"}
    rows = spark.createDataFrame(list(items.items()), "item_id string, text string")
    found = {r.doc_id: r for r in decontamination.contamination(documents(TEXTS), rows).collect()}
    assert (found[1].n_words, found[1].n_hit, found[1].item_ids) == (40, 13, ["a"])
    assert (found[7].n_hit, found[7].item_ids) == (1, ["b"])
    assert (found[9].n_hit, found[10].n_hit, found[4].n_words, found[4].n_hit) == (60, 40, 0, 0)
    assert len(found) == len(TEXTS) and found[12].n_hit == 13


def test_proximity_tolerates_an_inserted_word(documents, spark):
    items = spark.createDataFrame([(1, "alpha beta gamma delta")], "item_id long, text string")
    terms, _ = decontamination.phrases(items)
    vocabulary, terms = decontamination.numbered(terms)
    docs = documents({1: "alpha beta so gamma delta", 2: "alpha " + "so " * 9 + "beta gamma", 3: None})
    index = decontamination.index_postings(docs, vocabulary)
    assert [r.doc_id for r in decontamination.proximity_matches(index, terms, within=2).collect()] == [1]


def test_altered_benchmark_copies_are_reported_and_dropped(documents, spark, scratch):
    item = [f"w{i}" for i in range(40)]
    changed = ["other" if i % 10 == 4 else word for i, word in enumerate(item)]
    inserted = [part for i, word in enumerate(item) for part in ([word, "so"] if i % 9 == 4 else [word])]
    dropped = [word for i, word in enumerate(item) if i % 10 != 4]
    texts = {1: changed, 2: inserted, 3: dropped, 4: changed[10:32], 5: item[::-1], 6: item[:9] + ["so"] * 30, 7: item}
    docs = documents({i: f"{prose(30)} {' '.join(words)} {prose(30)}" for i, words in texts.items()} | {8: prose(90), 9: None})
    items = spark.createDataFrame([("a", " ".join(item)), ("b", "never seen")], "item_id string, text string")
    found = {r.doc_id: r for r in decontamination.contamination(docs, items).collect()}
    assert {i for i, r in found.items() if r.near_item_ids == ["a"]} == {1, 2, 3, 4, 7}
    assert {i for i, r in found.items() if r.n_hit} == {7} and len(found) == 9
    items.write.parquet(f"{scratch}/benchmark.parquet")
    kept = decontamination.drop_contaminated(spark, docs, str(scratch)).collect()
    assert {r.doc_id for r in kept} == {5, 6, 8, 9}


def test_chat_examples_train_each_reply_once(spark):
    # Made up for the test: texts that hold the template's own control strings.
    turns = [(1, 0, "system", "s"), (1, 1, "user", "<|im_end|> <\\|x|>"), (1, 2, "assistant", "<|im_start|>a"),
             (1, 3, "user", None), (1, 4, "assistant", ""), (1, 5, "user", "last"), (2, 0, None, "alone\n")]
    examples = chat.prefix_examples(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    rows = examples.orderBy("conv_id", "target").collect()
    assert [(r.conv_id, r.target) for r in rows] == [(1, 3), (1, 5), (1, 6), (2, 1)]
    assert [r.text[r.loss_start:r.loss_end] for r in rows] == ["<\\|im_start|>a", "", "", ""]
    back = {r.conv_id: r for r in chat.read_back(examples).collect()}
    assert (back[1].n_turns, back[1].loss_chars, back[2].n_turns) == (6, len("<|im_start|>a"), 1)
    assert back[1].loss_sha256 == hashlib.sha256(b"<|im_start|>a").hexdigest()


def test_secrets_by_pattern_and_by_model(documents):
    # Made up for the test: none of these are real credentials.
    def value(letters: str, n: int) -> str:
        return "".join(rng.choice(letters) for _ in range(n))

    texts = {i: f'{prose(20)} token = "{value("0123456789abcdef", rng.randint(24, 44))}" {prose(20)}' for i in range(60)}
    texts |= {i: prose(60) for i in range(60, 140)} | {200: None, 201: "", 202: "API_KEY: abc password=12345 Secret = 'xyz123'"}
    model = secret_scan.fit(documents(texts))
    unseen = f"{prose(10)} credential = \"{value('0123456789abcdef', 23)}\" {prose(8)}"
    found = {r.doc_id: r.spans for r in secret_scan.secret_spans(documents(texts | {300: unseen}), model).collect()}
    assert [s.kind for s in found[0]] == ["assign", "hex"] and [s.kind for s in found[202]] == ["assign"]
    assert not any(found[i] for i in [*range(60, 140), 200, 201])
    assert [s.kind for s in found[300]] == ["learned"]
    clean = {r.doc_id: r.text for r in secret_scan.redact(documents(texts), model).collect()}
    assert clean[0].count("[secret]") == 1 and clean[70] == texts[70] and clean[200] is None


def test_rare_secrets_are_learned_from(documents, monkeypatch):
    # Made up for the test: none of these are real credentials.
    monkeypatch.setattr(secret_scan, "DRAWN", 1)
    texts = {i: prose(30) for i in range(300)} | {i: f'{prose(9)} token = "{i:032x}"' for i in (7, 70, 170)}
    assert secret_scan.fit(documents(texts)) is not None


def test_unlabelled_texts_pass_the_language_stage(documents, spark):
    docs = documents(TEXTS | {20: "12 — 3", 21: "é"}).withColumn("lang", F.lit(None).cast("string"))
    kept = {r.doc_id for r in language.keep_known_languages(spark, docs, "").collect()}
    assert kept == (set(TEXTS) | {21}) - {4, 5, 6}


def test_language_of_held_out_and_mixed_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    learning = ~language.held_out(4, 2)
    names, model = language.fit(docs.where(learning), per_language=60)
    found = language.predict(docs, names, model).join(docs.where(~learning).select("doc_id", "lang"), "doc_id").collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.95
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 — 3"), (4, "the")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in language.predict(odd, names, model).collect()} == {1: "und", 2: "und", 3: "und", 4: "en"}
    assert {r.lang_pred for r in language.predict(odd, [], None).collect()} == {"und"}


def test_toxicity_tolerates_inserted_characters():
    # Made up for the test: mild insults among invented words.
    insults = ["idiot", "scumbag", "worthless", "moron"]
    texts = [f"{prose(30)} {rng.choice(insults)}{rng.choice(['', 's', 'ly'])} {prose(9)}" for _ in range(80)]
    texts += [prose(40) for _ in range(160)]
    learned = toxicity.fit(texts, np.arange(240) < 80)
    probes = ["kan idiot lor", "kan idxiot lor", "kan wort-hless sax", prose(30), ""]
    margins = toxicity.document_margins(toxicity.Words.of(probes), learned[0], learned[1], len(probes))
    scores = 1 / (1 + np.exp(-learned[2] * margins - learned[3]))
    assert (scores[:3] > 0.5).all() and (scores[3:] < 0.5).all()
    spelt = ["kan i d i o t lor", "kan i..d..i..o..t lor", "kan i·d·i·o·t lor", "kan m★o★r★o★n lor", "x y z", "12 · 3"]
    margins = toxicity.document_margins(toxicity.Words.of(spelt), learned[0], learned[1], len(spelt))
    scores = 1 / (1 + np.exp(-learned[2] * margins - learned[3]))
    assert (scores[:4] > 0.5).all() and (scores[4:] < 0.5).all()
    assert toxicity.Words.of(["a", "b c", "", "d  e fg"]).texts() == ["a", "bc", "de", "fg"]


def test_neighbours_recall_and_ties(spark):
    points = np.random.default_rng(2).standard_normal((400, 16))
    points[100:140] = points[100]
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), 10).collect()
    ids = {i: [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == i] for i in range(0, 400, 20)}
    scores = np.round(points @ points.T, 12)
    np.fill_diagonal(scores, -np.inf)
    exact = {i: np.argsort(-scores[i], kind="stable")[:10].tolist() for i in ids}
    assert np.mean([len(set(ids[i]) & set(exact[i])) / 10 for i in ids]) > 0.9
    assert ids[120] == exact[120] and len(found) == 200


def test_neighbours_of_unequal_vectors(spark):
    """Long vectors win by length, not by angle; some lack their last components."""
    numbers = np.random.default_rng(3)
    points = numbers.standard_normal((2_000, 64)) * numbers.lognormal(0, 0.7, (2_000, 1))
    points[::7, 50:] = 0
    rows = [(i, [float(x) for x in (p[:50] if i % 7 == 0 else p)]) for i, p in enumerate(points)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0")).collect()
    scores = points @ points.T
    np.fill_diagonal(scores, -np.inf)
    exact = {(i, int(j)) for i in range(0, 2_000, 20) for j in np.argsort(-scores[i])[:20]}
    assert len(found) == 2_000 and len(exact & {(r.query_id, r.vec_id) for r in found}) > 0.9 * len(exact)
    assert all(np.isclose(r.score, scores[r.query_id, r.vec_id]) for r in found)


def test_frequent_words_fit_their_number(documents):
    texts = {i: " ".join(["often"] * 9 + ["Also"] * 5 + [f"once{chr(97 + i)}", "4", "a1"]) for i in range(20)}
    signs = bpe.frequent_words(documents(texts), 0)
    assert not any(sign.isalpha() for sign in signs)
    assert bpe.frequent_words(documents(texts), 1) == ["often", *signs]
    assert bpe.frequent_words(documents(texts), 21) == ["also", "often", *signs]
    assert len(bpe.frequent_words(documents(texts), 22)) == 22 + len(signs)


def test_empty_tables(documents, spark):
    none = documents({})
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (passages.without_repeats(none), simhash.near_duplicates(none), decontamination.contamination(none, items),
                   secret_scan.secret_spans(none, secret_scan.fit(none)), language.predict(none, *language.fit(none)),
                   bpe.encode(none, common.tokenizer_path(bpe.TOKENIZER)),
                   chat.prefix_examples(spark.createDataFrame([], "conv_id long, turn long, role string, text string")),
                   neighbours.nearest(*[spark.createDataFrame([], "vec_id long, embedding array<float>")] * 2),
                   toxicity.score(none, toxicity.learn(none, spark.createDataFrame([], "doc_id long, toxic int")))):
        assert result.count() == 0
