"""Toxicity by a support vector machine over a gap-weighted subsequence kernel.

Two words are alike if they share triples of letters in the same order, whether or not other
letters stand between; gaps weigh less. Signs that are no letters are left out beforehand, and single
letters in a row are read as one word. An insult therefore keeps its likeness when letters are
spaced, dotted or inserted, or when it takes another ending. The kernel is approximated by its
values at landmark words (Nyström). As these are sums over shared triples, the trained machine
folds into one weight per triple, and scoring a text costs a few table look-ups per character.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattcast.llm.common import blocks, map_arrow, table
from wattcast.llm.language import held_out

#: Labelled documents learned from, at most, of each label.
LEARNED_FROM = 1_000
LANDMARKS = 300
WORDS_LEARNED = 24_000
#: Weight of a triple for each letter that it leaves out; at most two.
GAP_DECAY = 0.85
STEPS = ((1, 1), (1, 2), (2, 1), (2, 2), (1, 3), (3, 1))
#: Symbols after the last word, so that a triple can begin at each of its letters.
REACH = 5
SYMBOLS, EDGE = 32, 31
#: Letters of a stem, and the margin of a text without words.
STEM, NO_WORDS = 5, -3.0


def _symbols() -> np.ndarray:
    """For every character: letters as 1 to 30, white space as a word's edge, and 0 to leave it out."""
    alphabet = np.fromiter((chr(code).isalpha() for code in range(0x110000)), bool, 0x110000)
    table_ = np.where(alphabet, 27 + np.arange(0x110000) % 4, 0).astype(np.int32)
    for i in range(26):
        table_[[65 + i, 97 + i]] = i + 1
    table_[[9, 10, 11, 12, 13, 32, 0xA0]] = EDGE
    return table_


_SYMBOLS = _symbols()


@dataclass
class Words:
    """All words of some texts: symbols of the texts, and each word's start, end and text."""

    symbols: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    owner: np.ndarray
    joined: str

    @classmethod
    def of(cls, texts: list[str]) -> Words:
        codes = np.frombuffer(f" {' '.join(texts)} ".encode("utf-32-le"), np.uint32)
        begins = 1 + np.cumsum([0, *[len(text) + 1 for text in texts]])
        border = np.zeros(len(codes) + 1, bool)
        border[begins - 1] = True
        symbols = _SYMBOLS[codes]
        place = np.flatnonzero(symbols)
        edge = symbols[place] == EDGE
        place = place[~edge | border[place] | ~np.concatenate([[False], edge[:-1]])]
        letter = np.concatenate([[False], symbols[place] != EDGE, [False]])
        single = np.concatenate([[False], letter[1:-1] & ~letter[:-2] & ~letter[2:], [False]])
        place = place[letter[1:-1] | border[place] | ~(single[:-2] & single[2:])]
        symbols = np.concatenate([symbols[place], np.full(REACH, EDGE, np.int32)])
        change = np.flatnonzero(np.diff(symbols != EDGE))
        starts, ends = change[::2] + 1, change[1::2] + 1
        return cls(symbols, starts, ends, np.searchsorted(begins, place[starts], "right") - 1,
                   codes[place].tobytes().decode("utf-32-le"))

    def triples(self) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the triples that begin at each character, and their weights by column."""
        s, inside = self.symbols, self.symbols != EDGE
        n = len(s) - REACH
        rows = []
        for a, b in STEPS:
            row = (s[:n] * SYMBOLS + s[a:n + a]) * SYMBOLS + s[a + b:n + a + b]
            for skipped in (*range(1, a), *range(a + 1, a + b)):
                row = row * inside[skipped:n + skipped]
            rows.append(row)
        return np.stack(rows, axis=1), np.array([GAP_DECAY ** (a + b - 2) for a, b in STEPS], np.float32)

    def sizes(self) -> np.ndarray:
        letters = np.concatenate([[0], np.cumsum(self.symbols > 0)])
        return np.sqrt(letters[self.ends] - letters[self.starts] + 1).astype(np.float32)

    def texts(self) -> list[str]:
        return [self.joined[a:b].lower() for a, b in zip(self.starts.tolist(), self.ends.tolist())]


def counted() -> np.ndarray:
    """Which triples count: those of letters, with a word's edge at their first or last place only."""
    number = np.arange(SYMBOLS ** 3)
    first, middle, last = number // SYMBOLS ** 2, number // SYMBOLS % SYMBOLS, number % SYMBOLS
    return ((first > 0) & (middle > 0) & (last > 0) & (middle != EDGE) & ~((first == EDGE) & (last == EDGE))).astype(np.float32)


def word_sums(words: Words, weights: np.ndarray) -> np.ndarray:
    """For each word, the weights of its triples, scaled by the word's length; one row per word."""
    numbers, decay = words.triples()
    per_place = np.zeros((len(numbers), *weights.shape[1:]), np.float32)
    for column in range(len(STEPS)):
        per_place += decay[column] * weights[numbers[:, column]]
    bounds = np.stack([words.starts - 1, words.ends - 1], axis=1).ravel()
    sums = np.add.reduceat(per_place, bounds, axis=0)[::2] if len(bounds) else per_place[:0]
    return sums / words.sizes().reshape(-1, *[1] * (weights.ndim - 1))


def describe(words: list[str]) -> np.ndarray:
    """The kernel's triples of each word as rows, to serve as landmarks."""
    rows = np.zeros((SYMBOLS ** 3, len(words)), np.float32)
    for i, word in enumerate(words):
        own = Words.of([word])
        numbers, decay = own.triples()
        places = slice(own.starts[0] - 1, own.ends[-1] - 1)
        np.add.at(rows[:, i], numbers[places].ravel(), np.tile(decay, len(numbers[places])) / own.sizes()[0])
    return rows * counted()[:, None]


def support_vector(features: np.ndarray, signs: np.ndarray, weight: np.ndarray, steps: int = 400,
                   penalty: float = 1e-4) -> tuple[np.ndarray, float]:
    """A linear machine with squared hinge loss, by accelerated gradient steps."""
    x = np.concatenate([features, np.ones((len(features), 1), np.float32)], axis=1)
    beta, ahead, pace = np.zeros(x.shape[1], np.float32), np.zeros(x.shape[1], np.float32), 1.0
    rate = 1 / (2 * np.linalg.norm(x * np.sqrt(weight)[:, None], 2) ** 2 + penalty)
    for _ in range(steps):
        short = np.maximum(1 - signs * (x @ ahead), 0) * weight * signs
        after = ahead + rate * (2 * (short @ x) - penalty * ahead)
        following = (1 + np.sqrt(1 + 4 * pace ** 2)) / 2
        ahead = (after + (pace - 1) / following * (after - beta)).astype(np.float32)
        beta, pace = after, following
    return beta[:-1], float(beta[-1])


def document_margins(words: Words, weights: np.ndarray, offset: float, n: int) -> np.ndarray:
    """Each text's highest word margin, and a low one for a text without words."""
    out = np.full(n, NO_WORDS)
    np.maximum.at(out, words.owner, word_sums(words, weights) + offset)
    return out


def scores_of(names: list[str], weights: np.ndarray, at_once: int = 20_000) -> np.ndarray:
    """``word_sums`` of single words, a bounded number at a time."""
    parts = [word_sums(Words.of(names[at:at + at_once]), weights) for at in range(0, len(names), at_once)]
    return np.concatenate(parts) if parts else word_sums(Words.of([]), weights)


def fit(texts: list[str], toxic: np.ndarray, rounds: int = 3) -> tuple[np.ndarray, float, float, float]:
    """Learn from labelled texts: triple weights, and the offset, slope and level of scores.

    A toxic text need hold only one toxic word. The first guess is its word whose stem is most
    typical of toxic texts; later rounds take the word that the machine itself scores highest.
    """
    number: dict[str, int] = {}
    of_text = [np.fromiter({number.setdefault(name, len(number)) for name in Words.of([text]).texts()}, np.int32)
               for text in texts]
    names = list(number)
    owner = np.repeat(np.arange(len(texts)), [len(one) for one in of_text])
    word = np.concatenate([*of_text, np.zeros(0, np.int32)])
    counts = [np.bincount(word[toxic[owner] == side], minlength=len(names)) for side in (False, True)]
    seen: tuple[Counter, Counter] = (Counter(), Counter())
    for side in (0, 1):
        for at in np.flatnonzero(counts[side]).tolist():
            seen[side][names[at][:STEM]] += int(counts[side][at])
    share = max(toxic.sum(), 1) / max((~toxic).sum(), 1)
    guess = np.array([np.log((seen[1][name[:STEM]] + 0.5) / (seen[0][name[:STEM]] * share + 0.5)) for name in names])
    usual = counts[1] <= 4 * share * counts[0]
    common = [names[at] for at in np.argsort(-counts[0], kind="stable")[:WORDS_LEARNED] if counts[0][at] and usual[at]]
    least = 1.5
    for _ in range(rounds):
        best = np.full(len(texts), -np.inf)
        np.maximum.at(best, owner, guess[word])
        chosen = word[(guess[word] == best[owner]) & toxic[owner] & (guess[word] > least)]
        witnesses = [names[at] for at, _ in Counter(chosen.tolist()).most_common() if not usual[at]]
        if not witnesses or not common:
            return np.zeros(SYMBOLS ** 3, np.float32), 0.0, 0.0, float(np.log(share))
        stride = max(1, len(common) // (LANDMARKS // 3))
        marks = describe(witnesses[:LANDMARKS * 2 // 3] + common[::stride][:LANDMARKS // 3])
        values, vectors = np.linalg.eigh(marks.T @ marks)
        root = vectors / np.sqrt(np.maximum(values, 1e-3))
        learned = witnesses + common
        features = scores_of(learned, marks, 500) @ root
        signs = np.where(np.arange(len(learned)) < len(witnesses), 1, -1).astype(np.float32)
        weight = np.where(signs > 0, 0.5 / len(witnesses), 0.5 / len(common)).astype(np.float32)
        beta, offset = support_vector(features, signs, weight)
        weights = (marks @ (root @ beta)).astype(np.float32)
        guess, least = scores_of(names, weights) + offset, 0.0
    margins = np.full(len(texts), NO_WORDS)
    np.maximum.at(margins, owner, guess[word])
    return weights, offset, *logistic(margins, toxic)


def logistic(margins: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and level that turn margins into probabilities, by damped Newton steps."""
    x = np.stack([margins, np.ones_like(margins)], axis=1)
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        curve = x.T @ (x * (p * (1 - p))[:, None]) + 0.05 * np.eye(2)
        beta = beta + np.linalg.solve(curve, x.T @ (toxic - p) - 0.05 * beta)
    return float(beta[0]), float(beta[1])


def learn(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float, float, float]:
    """Train on at most ``LEARNED_FROM`` labelled documents of each label, chosen by a hash."""
    mixed = F.xxhash64("doc_id", F.lit("toxicity"))
    drawn = [labels.where(F.col("toxic") == label).select("doc_id", "toxic").orderBy(mixed).limit(LEARNED_FROM)
             for label in (0, 1)]
    rows = (docs.select("doc_id", "text").where("text is not null")
            .join(F.broadcast(drawn[0].union(drawn[1])), "doc_id").orderBy("doc_id").collect())
    return fit([row.text for row in rows], np.array([row.toxic == 1 for row in rows], bool))


def score(docs: DataFrame, learned: tuple[np.ndarray, float, float, float]) -> DataFrame:
    """``(doc_id, score)``: how likely each text is toxic, from 0 to 1; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(learned)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, offset, slope, level = shared.value
        for batch in blocks(batches, limit=1 << 20):
            words = Words.of(batch.column(1).fill_null("").to_pylist())
            margins = document_margins(words, weights, offset, len(batch))
            yield pa.record_batch([batch.column(0), pa.array(1 / (1 + np.exp(-slope * margins - level)))],
                                  ["doc_id", "score"])

    return map_arrow(docs.select("doc_id", "text"), run, "doc_id long, score double")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; one document in five is held out from learning."""
    docs = table(spark, folder, "documents")
    learned = learn(docs, table(spark, folder, "labels").where(~held_out(5, 0)))
    return score(docs, learned).select("doc_id", held_out(5, 0).alias("held_out"), "score",
                                       (F.col("score") >= 0.5).cast("int").alias("predicted"))
