"""SentencePiece encoding by streaming Viterbi, and decoding back to the exact text.

The best segmentation is found while reading. Only a window of the text is retained: as soon
as the best paths to all positions that a further piece could start from pass through one
boundary, everything before it is final and its ids are committed.

No piece of the usual vocabularies holds a space after another character, so all paths meet
at every word. Words not met before are searched side by side, each within its own window; the
ids of the others are looked up. Longer stretches without a space are searched one by one.
Characters outside the vocabulary become byte pieces, so every text comes back
exactly. A null text gives null ids, an empty one no ids. Repeated rows are encoded alike;
an empty table gives an empty result.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

from scoutlake.llm.tables import documents, free_name

SPACE = "▁"
#: Words whose ids a task remembers.
REMEMBERED = 200_000
#: Characters from which on a stretch is searched by itself and not remembered.
SHORT = 64
_BYTE_SCORE = -25.0


class Pieces:
    """A vocabulary: the id and score of each piece, and the id of each byte."""

    def __init__(self, pieces: dict[str, tuple[int, float]], byte_ids: list[int]):
        self.pieces, self.byte_ids = pieces, byte_ids
        self.longest = max(map(len, pieces), default=1)
        #: Score and ids of each piece, and of each beginning of one, which is no choice by itself.
        self.starts: dict[str, tuple[float, tuple[int, ...]]] = {p[:n]: (-math.inf, ()) for p in pieces for n in range(1, len(p))}
        self.starts |= {p: (score, (i,)) for p, (i, score) in pieces.items()}
        #: The same as arrays: (beginning, next character) in order, where each leads, and scores and ids by beginning.
        number = {"": 0} | {p: n for n, p in enumerate(self.starts, 1)}
        keys = np.array([number[p[:-1]] << 21 | ord(p[-1]) for p in self.starts], np.int64)
        order = np.argsort(keys)
        self.steps = (keys[order], order + 1, np.array([-math.inf, *(score for score, _ in self.starts.values())]),
                      np.array([0, *(ids[0] if ids else 0 for _, ids in self.starts.values())]))

    @classmethod
    def load(cls, model_file: str) -> Pieces:
        """Read a SentencePiece model with byte fallback.

        Models built by merging pairs score a piece by its rank alone; ranks are turned into
        log-probabilities that fall off as the inverse of the rank.
        """
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        normal = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        scores = [model.get_score(i) for i in normal]
        if all(s == int(s) for s in scores):
            scores = [-math.log(10 - s) - math.log(math.log(len(normal) + 10)) for s in scores]
        byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        return cls({model.id_to_piece(i): (i, s) for i, s in zip(normal, scores, strict=True)}, byte_ids)


class Encoder(dict):
    """Maps a stretch of text to the bytes of its 32-bit ids, searching only what it has not met."""

    def __init__(self, vocabulary: Pieces):
        self.vocabulary = vocabulary
        inner = [p.lstrip(SPACE) for p in vocabulary.pieces]
        whole = any(SPACE in p for p in inner)
        lines = any("\n" in p for p in inner)
        self.stretches = re.compile("(?s).+" if whole else " *[^ ]+| +" if lines else "\n| *[^ \n]+| +").findall
        self.mark = np.array([vocabulary.byte_ids[b] for b in SPACE.encode()], np.int32).tobytes()

    def __missing__(self, stretch: str) -> bytes:
        return np.fromiter(segment(stretch.replace(" ", SPACE), self.vocabulary), np.int32).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as bytes. A literal space mark is written as bytes, to tell it from a space."""
        parts = [[self.stretches(part) for part in (" " + text).split(SPACE)] if text else [] for text in texts]
        if len(self) >= REMEMBERED:
            self.clear()
        new = [s for s in {s for text in parts for part in text for s in part} if len(s) < SHORT and s not in self]
        self.update(zip(new, segment_short([s.replace(" ", SPACE) for s in new], self.vocabulary), strict=True))
        return [self.mark.join(b"".join(map(self.__getitem__, part)) for part in text) for text in parts]


def segment_short(texts: list[str], vocabulary: Pieces) -> list[bytes]:
    """What ``segment`` finds for each of many short texts, searched side by side."""
    if not texts:
        return []
    keys, children, scores, ids = vocabulary.steps
    chars = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.int64)
    sizes = np.array([len(t) for t in texts])
    owner = np.repeat(np.arange(len(texts)), sizes)
    first = np.cumsum(sizes) - sizes
    begin, state, edges = np.arange(len(chars)), np.zeros(len(chars), np.int64), []
    odd = np.zeros(len(texts), bool)  # with characters that are no piece
    for length in range(1, vocabulary.longest + 1):
        wanted = state << 21 | chars[begin + length - 1]
        slot = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        known = keys[slot] == wanted
        if length == 1:
            odd[owner[~known | (scores[children[slot]] == -math.inf)]] = True
        begin, state = begin[known], children[slot[known]]
        piece = scores[state] > -math.inf
        edges.append((begin[piece], np.full(piece.sum(), length), state[piece]))
        inside = begin + length < (first + sizes)[owner[begin]]
        begin, state = begin[inside], state[inside]
    begin, length, state = map(np.concatenate, zip(*edges, strict=True))
    place = begin - first[owner[begin]]
    order = np.argsort(place, kind="stable")
    cuts = np.searchsorted(place[order], np.arange(sizes.max() + 1))
    # A text has one position more than characters.
    start, end, state = (begin + owner[begin])[order], (begin + owner[begin] + length)[order], state[order]
    origin = first + np.arange(len(texts))
    best = np.full(len(chars) + len(texts), -math.inf)
    best[origin] = 0
    back, last = np.zeros((2, len(best)), np.int64)
    for low, high in zip(cuts[:-1], cuts[1:], strict=True):  # all texts advance by one character
        total = best[start[low:high]] + scores[state[low:high]]
        better = total > best[end[low:high]]
        at = end[low:high][better]
        best[at], back[at], last[at] = total[better], start[low:high][better], state[low:high][better]
    on_path = np.zeros(len(best), bool)
    at, of = (origin + sizes)[~odd], origin[~odd]
    while len(at):
        on_path[at] = True
        at = back[at]
        at, of = at[at > of], of[at > of]
    found = ids[last[on_path]].astype(np.int32).tobytes()
    cut = 4 * np.concatenate(([0], np.cumsum(on_path)))[np.append(origin, len(best))]
    return [np.fromiter(segment(text, vocabulary), np.int32).tobytes() if strange else found[low:high]
            for text, strange, low, high in zip(texts, odd.tolist(), cut[:-1].tolist(), cut[1:].tolist(), strict=True)]


def segment(text: str, vocabulary: Pieces) -> Iterator[int]:
    """The ids of the highest-scoring segmentation, committed soon after they are certain.

    The paths are followed back only when the window has doubled since the last time. So the time stays
    in proportion to the length, even where they never meet, as in a long run of one letter.
    """
    starts, longest, size = vocabulary.starts, vocabulary.longest, len(text)
    base, score, back = 0, [0.0], [(0, ())]  # back: where the last piece began, and its ids
    retained = 0
    for at in range(0, size, 2 * longest):
        stop = min(size, at + 2 * longest)
        new = min(size, stop + longest) + 1 - base - len(score)
        score += [-math.inf] * new
        back += [(0, ())] * new
        for begin in range(at, stop):
            reached = score[begin - base]
            for end in range(begin + 1, min(size, begin + longest) + 1):
                found = starts.get(text[begin:end])
                if found is None:  # no piece begins like this
                    break
                if reached + found[0] > score[end - base]:
                    score[end - base], back[end - base] = reached + found[0], (begin, found[1])
            if text[begin] not in vocabulary.pieces:
                raw = text[begin].encode()
                if reached + _BYTE_SCORE * len(raw) > score[begin + 1 - base]:
                    score[begin + 1 - base] = reached + _BYTE_SCORE * len(raw)
                    back[begin + 1 - base] = begin, tuple(vocabulary.byte_ids[b] for b in raw)
        if stop < size and len(score) < 2 * retained:
            continue
        # Every further path goes on from one of these positions.
        alive = {end for end in range(stop, base + len(score)) if score[end - base] > -math.inf}
        while len(alive) > 1:
            last = max(alive)
            alive.remove(last)
            alive.add(back[last - base][0])
        meet = end = alive.pop()
        steps = []
        while end > base:
            end, ids = back[end - base]
            steps.append(ids)
        for ids in reversed(steps):
            yield from ids
        score, back, base = score[meet - base:], back[meet - base:], meet
        retained = len(score)


def decoder(vocabulary: Pieces):
    """A function from ids to text."""
    table = {i: p.replace(SPACE, " ").encode() for p, (i, _) in vocabulary.pieces.items()}
    table |= {i: bytes([b]) for b, i in enumerate(vocabulary.byte_ids)}
    return lambda ids: b"".join(map(table.__getitem__, ids))[1:].decode()


def _append(docs: DataFrame, new: list[StructField], make) -> DataFrame:
    """``docs`` with columns that ``make`` computes from each batch."""
    names = docs.columns + [field.name for field in new]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = make()
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                part = batch.slice(at, 100)
                yield pa.RecordBatch.from_arrays([*part.columns, *made(part)], names=names)

    return docs.mapInArrow(run, StructType([*docs.schema.fields, *new]))


def encode(docs: DataFrame, vocabulary: Pieces, text: str = "text", ids: str = "piece_ids") -> DataFrame:
    """``docs`` with the piece ids of each text."""
    at = docs.columns.index(text)

    def make():
        encoder = Encoder(vocabulary)

        def ids_of(part: pa.RecordBatch) -> list[pa.Array]:
            texts = part.column(at).to_pylist()
            found = encoder.encode([t or "" for t in texts])
            offsets = np.concatenate(([0], np.cumsum([len(f) // 4 for f in found]))).astype(np.int32)
            missing = pa.array([t is None for t in texts], pa.bool_())
            return [pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(found), np.int32)), mask=missing)]

        return ids_of

    return _append(docs, [StructField(free_name(docs, ids), ArrayType(IntegerType(), False))], make)


def decode(docs: DataFrame, vocabulary: Pieces, ids: str = "piece_ids", compare: str | None = None, into: str = "restored") -> DataFrame:
    """``docs`` with the text of its ids, or with whether that equals the column ``compare``."""
    at, other = docs.columns.index(ids), docs.columns.index(compare) if compare else None

    def make():
        text_of = decoder(vocabulary)

        def texts(part: pa.RecordBatch) -> list[pa.Array]:
            lists = part.column(at)
            flat, offsets, there = lists.values.to_numpy(), lists.offsets.to_numpy(), lists.is_valid().to_pylist()
            found = [text_of(flat[offsets[i]:offsets[i + 1]].tolist()) if there[i] else None for i in range(len(there))]
            return [pa.array(found, pa.string()) if other is None else
                    pa.array([a == b for a, b in zip(found, part.column(other).to_pylist(), strict=True)], pa.bool_())]

        return texts

    field = StructField(free_name(docs, into), BooleanType() if compare else StringType())
    return _append(docs, [field], make)


def default_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Every document's piece ids, and whether decoding them restores its text exactly."""
    vocabulary = Pieces.load(model_file or default_model())
    encoded = encode(documents(spark, tables_dir).select("doc_id", "text"), vocabulary)
    return decode(encoded, vocabulary, compare="text").selectExpr("doc_id", "size(piece_ids) AS n_pieces", "piece_ids", "restored")
