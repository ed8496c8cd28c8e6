"""Language identification of code-switched text with a linear-chain conditional random field.

Every word is labelled with a language. Its features are affixes, letter n-grams and, for
frequent words, the word itself as a lexicon entry; learned transitions say how likely the
language changes between words. Forward-backward gives each word's probabilities, and a
document's language is the one with the highest mean over its words.

The model is fitted on at most ``SAMPLE`` different labelled texts of each language, whose snippets
are strung together so that the language changes within a sequence. A text that is null or
has no letter is ``und`` with score 0; so is everything when no labels exist. Repeated rows
are labelled alike; an empty table gives an empty result.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoutlake.llm.tables import documents

#: Different training texts of each language, at most, and the words taken from each snippet on average.
SAMPLE, SNIPPET = 200, 10
_LENGTH, _STEPS, _BLOCK = 40, 80, 32
#: Number signs such as fractions, which regular expressions take for letters.
_SIGNS = "".join(c for c in map(chr, range(sys.maxunicode + 1)) if c.isalnum() and not (c.isalpha() or c.isdecimal()))
_runs, _between = re.compile(r"[^\W\d_]+").findall, re.compile(f"[{re.escape(_SIGNS)}]+").split


def _letters(text: str) -> list[str]:
    """The runs of letters in a text."""
    words = _runs(text)
    if all(map(str.isalpha, words)):
        return words
    # Searching for the many signs is slow, so only words that hold one are cut there.
    return [part for word in words for part in ([word] if word.isalpha() else _between(word)) if part]


def features(word: str) -> list[str]:
    """Affixes and letter n-grams of a word, and the word itself."""
    marked = f"^{word[:40]}$"
    return [f"p{word[:k]}" for k in (1, 2, 3)] + [f"s{word[-k:]}" for k in (1, 2, 3)] + [
        marked[i:i + n] for n in (2, 3) for i in range(len(marked) - n + 1)] + [f"w{word}"]


class Tagger:
    """The fitted model: weights of features for each language, and of language changes."""

    def __init__(self, languages: list[str], places: dict[str, int], weights: np.ndarray, changes: np.ndarray):
        self.languages, self.places, self.weights = languages, places, weights
        self.changes = np.exp(changes - changes.max())

    def emissions(self, words: list[str]) -> np.ndarray:
        """How well each word fits each language by its features alone; all alike for a word without known ones."""
        lists = [[self.places[f] for f in features(w) if f in self.places] or [len(self.places)] for w in words]
        sizes = np.array([len(x) for x in lists])
        flat = np.fromiter(chain.from_iterable(lists), np.int64, sizes.sum())
        scores = np.add.reduceat(self.weights[flat], np.cumsum(sizes) - sizes, axis=0)
        return np.exp(np.clip(scores - scores.max(axis=1, keepdims=True), -30, 0))


def posteriors(emissions: np.ndarray, first: np.ndarray, changes: np.ndarray) -> np.ndarray:
    """Probability of each label for each word of many sequences, by forward-backward.

    Sequences are cut into blocks. The product of the steps inside each block is found for
    all blocks at once, carried over the blocks of each sequence, and then refined inside them.
    """
    labels, counts = emissions.shape[1], np.diff(first)
    blocks = -(-counts // _BLOCK)
    start = np.concatenate(([0], np.cumsum(blocks)))
    at = np.arange(len(emissions)) + np.repeat(start[:-1] * _BLOCK - first[:-1], counts)
    padded = np.ones((start[-1] * _BLOCK, labels))
    padded[at] = emissions
    real = np.zeros(len(padded), bool)
    real[at] = True
    padded, real = padded.reshape(-1, _BLOCK, labels), real.reshape(-1, _BLOCK)
    norm = lambda x: x / x.sum(axis=-1, keepdims=True)
    product = np.broadcast_to(np.eye(labels), (len(padded), labels, labels)).copy()
    for t in range(_BLOCK):
        step = (product @ changes) * padded[:, t, None, :]
        product = np.where(real[:, t, None, None], step / step.sum(axis=(1, 2), keepdims=True), product)
    forward, backward = np.ones((2, len(padded), labels))
    order = np.argsort(-blocks, kind="stable")
    for k in range(1, int(blocks.max(initial=0))):
        on = order[:np.searchsorted(-blocks[order], -k)]  # sequences with more than k blocks
        now = start[on] + k
        forward[now] = norm(np.einsum("ni,nij->nj", forward[now - 1], product[now - 1]))
        last = start[on + 1] - 1 - k
        backward[last] = norm(np.einsum("nij,nj->ni", product[last + 1], backward[last + 1]))
    ahead = np.empty_like(padded)
    for t in range(_BLOCK):
        forward = np.where(real[:, t, None], norm((forward @ changes) * padded[:, t]), forward)
        ahead[:, t] = forward
    for t in range(_BLOCK - 1, -1, -1):
        ahead[:, t] *= backward
        backward = np.where(real[:, t, None], norm((padded[:, t] * backward) @ changes.T), backward)
    return norm(ahead.reshape(-1, labels)[at])


def train(rows: list[tuple[str, str]], seed: int = 3) -> Tagger | None:
    """Fit on (text, language) samples by gradient ascent on the likelihood of spliced sequences."""
    rng = np.random.default_rng(seed)
    texts = [(words, lang) for text, lang in rows if (words := _letters(text.lower()))]
    languages = sorted({lang for _, lang in texts})
    if not languages:
        return None
    vocabulary: dict[str, int] = {}
    total = 2000 * _LENGTH
    words, labels = [], []
    by_language = {lang: [w for w, own in texts if own == lang] for lang in languages}
    while len(words) < total:
        label = int(rng.integers(len(languages)))
        own = by_language[languages[label]]
        text = own[int(rng.integers(len(own)))]
        at, n = int(rng.integers(len(text))), 1 + int(rng.exponential(SNIPPET))
        snippet = text[at:at + n]
        words += [vocabulary.setdefault(w, len(vocabulary)) for w in snippet]
        labels += [label] * len(snippet)
    words, labels = np.array(words[:total]), np.array(labels[:total])
    seen = Counter(f for w in vocabulary for f in features(w))
    frequent = {w for w, n in Counter(words.tolist()).items() if n >= 5}
    kept = [f for f, n in seen.items() if (n >= 3 if f[0] != "w" else vocabulary.get(f[1:]) in frequent)]
    places = {f: i for i, f in enumerate(kept)}
    lists = [[places[f] for f in features(w) if f in places] or [len(places)] for w in vocabulary]
    flat, begin = np.concatenate(lists), np.concatenate(([0], np.cumsum([len(x) for x in lists])[:-1]))
    owner = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    k = len(languages)
    weights, changes = np.zeros((len(places) + 1, k)), np.zeros((k, k))
    first = np.arange(0, total + 1, _LENGTH)
    inner = np.arange(total) % _LENGTH > 0
    truth = np.eye(k)[labels]
    pairs = np.zeros((k, k))
    np.add.at(pairs, (labels[:-1][inner[1:]], labels[1:][inner[1:]]), 1)
    moments = [np.zeros_like(weights), np.zeros_like(changes)]
    for _ in range(_STEPS):
        scores = np.add.reduceat(weights[flat], begin, axis=0)[words]
        emitted = np.exp(np.clip(scores - scores.max(axis=1, keepdims=True), -30, 0))
        odds = np.exp(changes - changes.max())
        found = posteriors(emitted, first, odds)
        # Expected changes: how the previous word's and this word's probabilities combine.
        joint = found[:-1, :, None] * odds * found[1:, None, :]
        joint = (joint / joint.sum(axis=(1, 2), keepdims=True))[inner[1:]].sum(axis=0)
        missing = np.stack([np.bincount(words, (truth - found)[:, c], len(vocabulary)) for c in range(k)], axis=1)
        slopes = [np.stack([np.bincount(flat, missing[owner, c], len(weights)) for c in range(k)], axis=1) - 0.5 * weights, pairs - joint - changes]
        for value, moment, slope in zip((weights, changes), moments, slopes, strict=True):
            moment += slope ** 2
            value += 0.3 * slope / np.sqrt(moment + 1e-6)
    weights[-1] = 0
    return Tagger(languages, places, weights, changes)


def _samples(labelled: DataFrame) -> list[tuple[str, str]]:
    """At most ``SAMPLE`` different texts of each language, picked by their hash; copies count once."""
    texts = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("lang", "text", F.xxhash64("text").alias("hash"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    lowest = texts.select("lang", "hash").distinct().withColumn("n", place).where(F.col("n") <= SAMPLE).select("lang", "hash")
    picked = texts.join(lowest, ["lang", "hash"]).groupBy("lang", "hash").agg(F.min("text").alias("text"))
    return [(r["text"], r["lang"]) for r in picked.orderBy("lang", "hash").collect()]


def identify(docs: DataFrame, tagger: Tagger | None, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of each document with lang_pred and score; ``docs`` has a column text."""
    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, table = {}, np.ones((0, len(tagger.languages) if tagger else 0))  # words met before, and their emissions
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [_letters((t or "").lower()) for t in part.column(len(keep)).to_pylist()]
                first = np.concatenate(([0], np.cumsum([len(t) for t in texts])))
                names, scores = ["und"] * len(texts), np.zeros(len(texts))
                if tagger and first[-1]:
                    if len(known) > 300_000:
                        known, table = {}, table[:0]
                    new = list({w for t in texts for w in t if w not in known})
                    if new:
                        table = np.concatenate((table, tagger.emissions(new)))
                        known.update(zip(new, range(len(known), len(table)), strict=True))
                    places = np.fromiter((known[w] for t in texts for w in t), np.int64, first[-1])
                    found = np.concatenate((np.zeros((1, len(tagger.languages))), np.cumsum(posteriors(table[places], first, tagger.changes), axis=0)))
                    mean = (found[first[1:]] - found[first[:-1]]) / np.maximum(np.diff(first), 1)[:, None]
                    scores = np.clip(mean.max(axis=1), 0, 1)
                    names = [tagger.languages[i] if n else "und" for i, n in zip(mean.argmax(axis=1), np.diff(first), strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns[:len(keep)], pa.array(names, pa.string()), pa.array(scores)], names=[*keep, "lang_pred", "score"])

    chosen = docs.select(*keep, "text")
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in chosen.schema.fields[:-1])
    return chosen.mapInArrow(tag, f"{kinds}, lang_pred string, score double")


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's predicted language; a fixed quarter of them is never learned from."""
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = documents(spark, tables_dir).select("doc_id", "text", "lang", held.alias("held_out"))
    return identify(docs, train(_samples(docs.where("NOT held_out"))), ["doc_id", "held_out"])
