"""Language-model scores of documents: word frequencies, and a small causal attention model.

The attention model reads subword ids of a public tokenizer and predicts the first subword of each word
among all ids; that probability times the word's share among the words that begin so is the word's probability.
Each id has a vector of its own, and a word enters the model as the sum of its subwords' vectors. The ``HEAD`` most
frequent ids and all others together share one softmax; the others are told apart by two-way choices on the way to
them in a Huffman tree. All words
never seen in training that begin with the same subword count as one word, as all unseen words do for the
word frequencies, so both scores can be compared. Each position attends to the ``SPAN`` to ``2 * SPAN - 1``
words before it in overlapping windows, and each word is scored once, all windows of a step
together under one causal mask.

Word and subword counts cover all training documents. The model's weights are trained in numpy
inside Spark tasks on all training documents, each in one of ``ROUNDS`` rounds; after each round the
tasks' weights are averaged on the cluster. Words are runs without white space, A to Z lower-cased.

A null text counts as empty: it has one token, its end. Repeated rows are scored alike;
an empty table gives an empty result.
"""

from __future__ import annotations

import base64
import heapq
import math
import os
from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutlake.llm.tables import documents
from scoutlake.llm.textarrays import blocks
from scoutlake.sources.tables import materialize

SPAN, WIDTH, HEAD = 32, 16, 127
#: Training: rounds that share out the documents, windows in a step, learning rate.
ROUNDS, STEP, RATE = 3, 32, 0.05
#: Words whose counts every task holds; the others are looked up by a join.
FREQUENT = 50_000
REMEMBERED = 150_000
_END = b"\n"  # no word holds white space
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_encodings: dict[int, object] = {}


def tokens(text: str | None) -> list[bytes]:
    """The words of a text and its end."""
    return [*(text or "").encode().lower().split(), _END]  # on bytes, both know ASCII only


class Lexicon(dict):
    """Numbers words as they come, the end of a text 0, and keeps their subword ids one after the other."""

    def __init__(self, ranks: dict[bytes, int]):
        import tiktoken

        if id(ranks) not in _encodings:
            _encodings.clear()
            _encodings[id(ranks)] = tiktoken.Encoding("words", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.encoding, self.end = _encodings[id(ranks)], len(ranks)
        self.renew()

    def renew(self) -> None:
        self.clear()
        self._ids, self._starts = array("i", [self.end]), array("q", [0, 1])
        self[_END] = 0

    def __missing__(self, word: bytes) -> int:
        self._ids.extend(self.encoding.encode_ordinary(" " + word.decode()))
        self._starts.append(len(self._ids))
        number = self[word] = len(self)
        return number

    def read(self, texts: list[list[bytes]]) -> list[np.ndarray]:
        """The numbers of each text's words. They hold until the next call."""
        if len(self) > REMEMBERED:
            self.renew()
        found = [np.fromiter(map(self.__getitem__, words), np.int64, len(words)) for words in texts]
        self.ids, self.starts = np.array(self._ids), np.array(self._starts)
        self.first, self.last = self.ids[self.starts[:-1]], np.empty(len(self), np.int64)  # ``last`` is room for notes on each word
        return found


def load_ranks(file: str) -> dict[bytes, int]:
    """A byte-level vocabulary of under 65,536 entries: one base64 token and its rank a line."""
    with open(file, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n) over all texts, words as bytes; the end of a text counts as a word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        table = lambda: pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())], names=["word", "n"])
        for batch in batches:
            for text in batch.column("text"):
                seen.update(tokens(text.as_py()))
                if len(seen) > 400_000:
                    yield table()
                    seen.clear()
        yield table()

    return docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def count_subwords(words: DataFrame, ranks: dict[bytes, int]) -> np.ndarray:
    """How many of all counted words begin with each subword."""
    size = len(ranks) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, total = Lexicon(ranks), np.zeros(size)
        for batch in batches:
            found, = lexicon.read([batch.column("word").to_pylist()])
            total += np.bincount(lexicon.first[found], batch.column("n").to_numpy(), size)
        there = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(total[there].astype(np.int64))], names=["id", "n"])

    out = np.zeros(size)
    for i, n in words.mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n")).collect():  # at most one row for each subword
        out[i] = n
    return out


def _slices(starts: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of all members of the chosen slices, where each slice begins among them, and each slice's length."""
    lengths = starts[which + 1] - starts[which]
    begins = np.cumsum(lengths) - lengths
    return np.repeat(starts[which] - begins, lengths) + np.arange(lengths.sum()), begins, lengths


def _sums(table: np.ndarray, ids: np.ndarray, starts: np.ndarray, which: np.ndarray) -> np.ndarray:
    """For each chosen slice of ``ids``, the sum of their rows of ``table``."""
    begins, lengths = starts[which], starts[which + 1] - starts[which]
    total = np.take(table, ids[begins], axis=0)
    for i in range(1, 4):  # few words have more than four subwords
        more = np.flatnonzero(lengths > i)
        total[more] += np.take(table, ids[begins[more] + i], axis=0)
    if len(more := np.flatnonzero(lengths > 4)):
        at, begins, _ = _slices(starts, which[more])
        total[more] = np.add.reduceat(np.take(table, ids[at], axis=0), begins)
    return total


def _gather(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different rows, and the sum of the values of each."""
    order = np.argsort(rows.astype(np.uint16), kind="stable")
    rows = rows[order]
    new = np.flatnonzero(np.append(True, rows[1:] != rows[:-1])[:len(rows)])
    return rows[new], np.add.reduceat(np.take(values, order, axis=0), new)


class Tree:
    """How ids are chosen; every id counts once more than it was seen.

    ``place`` has an id's column in the softmax, ``HEAD`` for all but the most frequent, and ``shares`` the logarithms of
    the columns' shares. The way to another id i takes the steps ``starts[i]`` to ``starts[i + 1]``: at the fork ``forks[step]``
    to the side ``sides[step]``, 1 or -1. ``odds`` has each fork's log odds for side 1 by the counts.
    """

    def __init__(self, counts: np.ndarray):
        size, mass, order = len(counts), counts + 1.0, np.argsort(-counts, kind="stable")
        self.place = np.full(size, HEAD)
        self.place[order[:HEAD]] = np.arange(HEAD)
        self.shares = np.log(np.bincount(self.place, mass) / mass.sum()).astype(np.float32)
        others = order[HEAD:]
        above, side = np.full(2 * len(others) - 1, -1), np.ones(2 * len(others) - 1, np.float32)
        self.odds = np.zeros(len(others) - 1, np.float32)
        heap = [(m, i) for i, m in enumerate(mass[others].tolist())]
        heapq.heapify(heap)
        for fork in range(len(self.odds)):
            (less, a), (more, b) = heapq.heappop(heap), heapq.heappop(heap)
            above[[a, b]], side[a] = fork, -1
            self.odds[fork] = math.log(more / less)
            heapq.heappush(heap, (less + more, len(others) + fork))
        ids, at, steps = others, np.arange(len(others)), []
        while (there := above[at] >= 0).any():
            ids, at = ids[there], at[there]
            steps.append((ids, above[at], side[at]))
            at = above[at] + len(others)
        owner, forks, sides = map(np.concatenate, zip(*steps, strict=True))
        order = np.argsort(owner, kind="stable")
        self.forks, self.sides = forks[order], sides[order]
        self.starts = np.append(0, np.cumsum(np.bincount(owner, minlength=size)))


#: Rows of weights that every step changes: the softmax, the places in a window and three matrices.
_DENSE = HEAD + 1 + 2 * SPAN + 3 * WIDTH


def _split(flat: np.ndarray) -> dict[str, np.ndarray]:
    """Views of all weights, which are rows of ``WIDTH`` numbers: first one for each id and one for each fork."""
    size = (len(flat) - _DENSE + HEAD + 1) // 2
    ends = np.cumsum([size, size - HEAD - 1, HEAD + 1, 2 * SPAN, WIDTH, WIDTH])
    return dict(zip(("embed", "fork", "head", "place", "query", "key", "value"), np.split(flat, ends), strict=True))


def initial(tree: Tree) -> np.ndarray:
    """Small random weights; those that choose ids are zero, so that the ids have their frequencies."""
    flat = np.random.default_rng(5).normal(0, 0.2, (len(tree.place) + len(tree.odds) + _DENSE, WIDTH)).astype(np.float32)
    p = _split(flat)
    p["fork"][:] = p["head"][:] = 0
    return flat


def windows(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Inputs (window, 2 * SPAN), targets (window, SPAN) and each window's sequence; -1 where there is nothing."""
    inputs, targets, owner = [], [], []
    for i, own in enumerate(sequences):
        n = -(-len(own) // SPAN)
        padded = np.full((n + 1) * SPAN + 1, -1)
        padded[SPAN] = 0  # a text begins after the end of another
        padded[SPAN + 1:SPAN + 1 + len(own)] = own
        rows = padded[:-1].reshape(n + 1, SPAN)
        inputs.append(np.concatenate((rows[:-1], rows[1:]), axis=1))
        targets.append(padded[SPAN + 1:].reshape(n, SPAN))
        owner.append(np.full(n, i))
    return np.concatenate(inputs), np.concatenate(targets), np.concatenate(owner)


_CAUSAL = (np.arange(2 * SPAN) <= np.arange(SPAN)[:, None] + SPAN).astype(np.float32)


def _attend(p: dict[str, np.ndarray], vectors: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, ...]:
    """What the model knows at the last SPAN positions of each window, and what led to it."""
    inner = vectors + p["place"]
    q, k = inner[:, SPAN:] @ (p["query"] * np.float32(WIDTH ** -0.5)), inner @ p["key"]
    v = np.ones((*there.shape, WIDTH + 1), inner.dtype)  # the last column adds up the weights
    v[..., :WIDTH] = inner @ p["value"]
    v *= there[..., None]
    weight = q @ k.transpose(0, 2, 1)
    np.exp(np.minimum(weight, 20, out=weight), out=weight)
    weight *= _CAUSAL
    mixed = weight @ v
    total = mixed[..., WIDTH:] + np.float32(1e-15)
    mixed = mixed[..., :WIDTH] / total
    return inner[:, SPAN:] + mixed, inner, q, k, v, weight, mixed, total


def _choose(p: dict[str, np.ndarray], tree: Tree, hidden: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """The log-probability of each id after its row of ``hidden``, and what led to it."""
    place, each = tree.place[ids], np.arange(len(ids))
    share = hidden @ p["head"].T
    share += tree.shares
    np.minimum(share, 40, out=share)
    logs = share[each, place]
    np.exp(share, out=share)
    total = share @ np.ones(HEAD + 1, share.dtype) + np.float32(1e-15)
    logs -= np.log(total)
    rare = np.flatnonzero(place == HEAD)
    at, begins, lengths = _slices(tree.starts, ids[rare])
    forks, sides, known = tree.forks[at], tree.sides[at], np.take(hidden, np.repeat(rare, lengths), axis=0)
    ways = np.take(p["fork"], forks, axis=0)
    against = np.exp(np.minimum(-sides * (np.einsum("ij,ij->i", known, ways) + tree.odds[forks]), 60))
    logs[rare] -= np.add.reduceat(np.log1p(against), begins)
    return logs, place, share, total, rare, begins, forks, known, ways, (sides * against / (1 + against))[:, None]


def gradient(flat: np.ndarray, tree: Tree, lexicon: Lexicon, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of weights and their slopes of the targets' summed log-probability; all other rows have none."""
    p, there, every = _split(flat), y >= 0, np.maximum(x, 0).ravel()
    lexicon.last[every] = np.arange(len(every))
    last = lexicon.last[every]
    new = last == np.arange(len(every))
    words, number = every[new], (np.cumsum(new) - 1)[last]  # each word once, and where it is among them
    vectors = np.take(_sums(p["embed"], lexicon.ids, lexicon.starts, words), number, axis=0).reshape(*x.shape, WIDTH)
    hidden, inner, q, k, v, weight, mixed, total = _attend(p, vectors, x >= 0)
    own = hidden[there]
    _, place, slope, whole, rare, begins, forks, known, ways, turn = _choose(p, tree, own, lexicon.first[y[there]])
    slope *= (-1 / whole)[:, None]
    slope[np.arange(len(own)), place] += 1
    d_own = slope @ p["head"]
    d_own[rare] += np.add.reduceat(turn * ways, begins)
    d_hidden = np.zeros_like(hidden)
    d_hidden[there] = d_own
    d_mixed = np.concatenate((d_hidden, -(d_hidden * mixed).sum(axis=2, keepdims=True)), axis=2) / total
    d_score = d_mixed @ v.transpose(0, 2, 1)
    d_score *= weight
    d_q, d_k = d_score @ k * np.float32(WIDTH ** -0.5), d_score.transpose(0, 2, 1) @ q
    d_v = weight.transpose(0, 2, 1) @ d_mixed[..., :WIDTH] * (x >= 0)[..., None]
    d_inner = d_k @ p["key"].T + d_v @ p["value"].T
    d_inner[:, SPAN:] += d_q @ p["query"].T + d_hidden
    level = lambda a: a.reshape(-1, WIDTH)
    _, d_words = _gather(number, level(d_inner))
    at, _, lengths = _slices(lexicon.starts, words)
    ids, d_embed = _gather(lexicon.ids[at], np.repeat(d_words, lengths, axis=0))
    forks, d_fork = _gather(forks, turn * known)
    return (np.concatenate((ids, forks + len(p["embed"]), np.arange(len(flat) - _DENSE, len(flat)))),
            np.concatenate((d_embed, d_fork, slope.T @ own, d_inner.sum(axis=0), level(inner[:, SPAN:]).T @ level(d_q),
                            level(inner).T @ level(d_k), level(inner).T @ level(d_v))))


class Learner:
    """Weights that follow their slopes, each by steps that get smaller the more it has moved (Adagrad)."""

    def __init__(self, flat: np.ndarray):
        self.flat, self.moved, self.steps = flat.copy(), np.full_like(flat, 1e-2), np.zeros(len(flat), np.int64)

    def improve(self, tree: Tree, lexicon: Lexicon, x: np.ndarray, y: np.ndarray) -> None:
        """One pass over windows in a fixed random order."""
        order = np.random.default_rng(1).permutation(len(x))
        for at in range(0, len(x), STEP):
            rows, slopes = gradient(self.flat, tree, lexicon, x[order[at:at + STEP]], y[order[at:at + STEP]])
            moved = self.moved[rows] + slopes ** 2
            self.moved[rows] = moved
            self.flat[rows] += np.float32(RATE) * slopes / np.sqrt(moved)
            self.steps[rows] += 1


def train(sample: DataFrame, ranks: dict[bytes, int], tree: Tree) -> np.ndarray:
    """The weights after ``ROUNDS`` rounds; ``sample`` has a text and the number of its round."""
    flat, names = initial(tree), [f"w{i}" for i in range(WIDTH)]

    def trainer(flat: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            lexicon, own = Lexicon(ranks), Learner(flat)
            for batch in batches:
                for part in blocks(batch, "text", 1 << 20):
                    x, y, _ = windows(lexicon.read([tokens(t) for t in part.column("text").to_pylist()]))
                    own.improve(tree, lexicon, x, y)
            rows = np.flatnonzero(own.steps)
            sums = own.flat[rows].astype(float) * own.steps[rows, None]
            yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(own.steps[rows]), *map(pa.array, sums.T.copy())], names=["i", "steps", *names])

        return run

    for number in range(ROUNDS):
        found = sample.where(F.col("round") == number).select("text").mapInArrow(trainer(flat), f"i long, steps long, {', '.join(f'{n} double' for n in names)}")
        mean = found.groupBy("i").agg(*[(F.sum(n) / F.sum("steps")).alias(n) for n in names]).toArrow()  # at most one row for each row of weights
        flat[mean.column("i").to_numpy()] = np.column_stack([mean.column(n).to_numpy() for n in names])
    return flat


def frequent_words(words: DataFrame) -> dict[bytes, int]:
    """The counts of the most frequent words: at most ``FREQUENT``, and none without all others of the same count."""
    least, room = None, FREQUENT
    for n, size in sorted(words.groupBy("n").agg(F.count("*")).collect(), reverse=True):  # the different counts are few
        if size > room:
            break
        least, room = n, room - size
    return {} if least is None else {bytes(word): n for word, n in words.where(F.col("n") >= least).select("word", "n").collect()}


def score(docs: DataFrame, words: DataFrame, ranks: dict[bytes, int], counts: np.ndarray, tree: Tree, flat: np.ndarray, keep: list[str]) -> DataFrame:
    """The columns ``keep`` with n_tokens, n_known, train_tokens, base_score and score."""
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = frequent_words(words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, p = Lexicon(ranks), _split(flat)
        for batch in batches:
            for part in blocks(pa.RecordBatch.from_arrays(batch.columns, names=[*map(str, range(len(keep))), "text"]), "text", 1 << 20):
                texts = [tokens(t) for t in part.column("text").to_pylist()]
                found = lexicon.read(texts)
                spelled = list(lexicon)
                seen = np.fromiter((common.get(w, 0) for w in spelled), float, len(spelled))
                vectors = _sums(p["embed"], lexicon.ids, lexicon.starts, np.arange(len(spelled)))
                shares = np.log(np.maximum(seen, 1)) - np.log(counts[lexicon.first] + 1)
                x, y, owner = windows(found)
                scores = np.zeros(len(texts))
                for w in range(0, len(x), STEP):
                    own, goal = x[w:w + STEP], y[w:w + STEP]
                    there = goal >= 0
                    logs = _choose(p, tree, _attend(p, np.take(vectors, own, axis=0), own >= 0)[0][there], lexicon.first[goal[there]])[0] + shares[goal[there]]
                    scores += np.bincount(np.repeat(owner[w:w + STEP], there.sum(axis=1)), logs, len(texts))
                lengths, every = np.array([len(t) for t in texts]), np.concatenate(found)
                begins, rare = np.cumsum(lengths) - lengths, seen[every] == 0
                unknown = np.add.reduceat(rare, begins, dtype=np.int64)
                yield pa.RecordBatch.from_arrays([
                    *part.columns[:len(keep)], pa.array(lengths), pa.array(lengths - unknown), pa.array(np.add.reduceat(np.log10(seen + 1)[every], begins)),
                    pa.array(scores / math.log(10)),
                    pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(unknown)), pa.int32()), pa.array([spelled[i] for i in every[rare]], pa.binary()))],
                    names=[*keep, "n_tokens", "n_known", "logs", "score", "rare"])

    chosen = docs.select(*keep, "text")
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in chosen.schema.fields[:-1])
    scored = chosen.mapInArrow(run, f"{kinds}, n_tokens long, n_known long, logs double, score double, rare array<binary>")
    scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()), "scored")
    rare = scored.select("row", F.explode("rare").alias("word")).join(words, "word").groupBy("row").agg(
        F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1.0)).alias("more_logs"), F.sum(F.log10("n")).alias("more_score"))
    whole = F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) - F.col("n_tokens") * math.log10(total + distinct + 1)
    return scored.join(rare, "row", "left").select(
        *keep, "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        whole.alias("base_score"), (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score"))


def default_ranks() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def scored_documents(spark: SparkSession, tables_dir: str, ranks_file: str | None = None) -> DataFrame:
    """Every document's log10 probabilities; a fixed seventh of them is never learned from."""
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    docs = documents(spark, tables_dir).select("doc_id", held.alias("held_out"), "text")
    learned, ranks = docs.where("NOT held_out"), load_ranks(ranks_file or default_ranks())
    words = materialize(count_words(learned), "words")
    counts = count_subwords(words, ranks)
    tree = Tree(counts)
    sample = learned.select("text", F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS)).alias("round"))
    return score(docs, words, ranks, counts, tree, train(sample, ranks, tree), ["doc_id", "held_out"])
