"""Sentence pieces with seeded merge dropout: varied segmentations that decode to the same text.

Pieces come from merging neighbours, best-scored merge first.  Here each
candidate merge is also put to a keyed hash, and a share of them is skipped,
so that a word is cut in different ways at different places.  The hash takes
the seed, the document, the word's place in it and the merge itself, never a
random state: a retried task gives the same pieces.  Without dropout the pieces
are those of the model's own encoder.

All words of a step are merged at the same time, one merge a word and round.
Words of about the same length share a table, in which the best merge of every
word is the smallest key of its column.  Nothing is kept from one step to the
next, so memory does not grow with the number of different words.

Every text decodes to itself.  Characters outside the vocabulary, and the
character that stands for a space in pieces, are written as bytes.  A null or
empty text has no pieces and decodes to an empty text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from fleetflow.llm import arrays

DROPOUT = 0.1
SEED = 1
SPACE = "▁"
#: A longer run without white space is merged in parts of this many characters.
PART_CHARACTERS = 4096
#: Bytes of text that one step encodes.
STEP_BYTES = 1 << 18
#: Words times places that are merged together; small enough for a core's cache.
TABLE_PLACES = 1 << 16
#: More than the characters or bytes of any part.
_PLACES = 1 << 16
# The key of a merge: rank of its score, place and piece, so that the smallest is the best and leftmost.
_PLACE_BIT, _RANK_BIT = 22, 38
_NO_MERGE = np.iinfo(np.int64).max


class PieceModel:
    """Vocabulary of a merge-type sentence piece model."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        special = {i for i in ids if model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}
        pieces = {model.id_to_piece(i): i for i in ids if i not in special}
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.size = len(ids)
        self.characters = np.full(0x110000, -1, np.int32)  # by code point
        for p, i in pieces.items():
            if len(p) == 1:
                self.characters[ord(p)] = i
        self.characters[[ord(" "), ord(SPACE)]] = self.characters[ord(SPACE)], -1
        merges = {
            pieces[p[:k]] * self.size + pieces[p[k:]]: i
            for p, i in pieces.items() for k in range(1, len(p)) if p[:k] in pieces and p[k:] in pieces
        }
        self.pairs = np.array(sorted(merges))
        self.merged = np.array([merges[k] for k in self.pairs.tolist()])
        self.scores = np.array([model.get_score(i) for i in ids])
        ranks = np.unique(-self.scores, return_inverse=True)[1]
        self._index_pairs((ranks[self.merged] << _RANK_BIT) + self.merged)
        self.bytes = [b""] * self.size
        for piece, i in pieces.items():
            self.bytes[i] = piece.replace(SPACE, " ").encode()
        for byte, i in enumerate(self.byte_ids):
            self.bytes[i] = bytes([byte])

    def _index_pairs(self, keys: np.ndarray) -> None:
        """Put the pairs and the keys of their merges into a hash table with open addressing."""
        bits = max(4 * len(keys), 2).bit_length()
        self.shift = np.uint64(64 - bits)
        self.slots, self.keys = np.full(1 << bits, -1), np.full(1 << bits, _NO_MERGE)
        left, slot = np.arange(len(keys)), self._slot(self.pairs)
        while len(left):
            free = self.slots[slot] < 0
            self.slots[slot[free]] = self.pairs[left[free]]  # of several pairs for one slot the last stays
            placed = self.slots[slot] == self.pairs[left]
            self.keys[slot[placed]] = keys[left[placed]]
            left, slot = left[~placed], (slot[~placed] + 1) & (len(self.slots) - 1)

    def _slot(self, pairs: np.ndarray) -> np.ndarray:
        return ((pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).view(np.int64)

    def merge_keys(self, pairs: np.ndarray) -> np.ndarray:
        """The key of each pair's merge (at place 0), or that of no merge."""
        slot = self._slot(pairs)
        there = self.slots[slot]
        keys = self.keys[slot]
        other = np.flatnonzero(there != pairs)
        keys[other] = _NO_MERGE
        other = other[there[other] >= 0]
        while len(other):
            slot = (slot[other] if len(slot) == len(pairs) else slot) + 1 & (len(self.slots) - 1)
            there = self.slots[slot]
            same = there == pairs[other]
            keys[other[same]] = self.keys[slot[same]]
            go_on = ~same & (there >= 0)
            other, slot = other[go_on], slot[go_on]
        return keys

    def first_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """A piece for each character of the words, or for each of its bytes; and the words' bounds."""
        points = _code_points(words)
        return self.spelled(points, np.concatenate([[0], np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))]))

    def spelled(self, points: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A piece for each code point, or for each of its bytes; and where the bounds are then."""
        ids = self.characters[points]
        unknown = np.flatnonzero(ids < 0)
        if len(unknown):
            spelled = [chr(c).encode() for c in points[unknown].tolist()]
            sizes = np.ones(len(ids), np.int64)
            sizes[unknown] = list(map(len, spelled))
            ids = np.repeat(ids, sizes)
            ids[ids < 0] = np.array(self.byte_ids)[np.frombuffer(b"".join(spelled), np.uint8)]
            bounds = np.concatenate([[0], np.cumsum(sizes)])[bounds]
        return ids, bounds


def _code_points(texts: list[str]) -> np.ndarray:
    return np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)


def part_starts(points: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Where the parts begin that are merged on their own; ``texts`` are the starts of the texts.

    Pieces never cross from other characters to a space, nor contain a line end.
    """
    kind = (points == ord(" ")) + 2 * (points == ord("\n")).astype(np.int8)
    fresh = np.ones(len(points), bool)
    fresh[1:] = (kind[1:] != kind[:-1]) | (kind[1:] == 2)
    fresh[texts] = True
    runs = np.flatnonzero(fresh)
    begins = fresh.copy()
    # Characters after spaces belong to these.
    after_space = runs[1:][(kind[runs[1:]] == 0) & (kind[runs[1:] - 1] == 1)]
    begins[after_space] = False
    begins[texts] = True
    lengths = np.diff(runs, append=len(points))
    for run in np.flatnonzero(lengths > PART_CHARACTERS).tolist():
        begins[runs[run] + PART_CHARACTERS : runs[run] + lengths[run] : PART_CHARACTERS] = True
    return np.flatnonzero(begins)


class Encoder:
    """Encodes texts with a share of the merges skipped."""

    def __init__(self, path: str, dropout: float, seed: int):
        self.model, self.seed = PieceModel(path), seed
        self.limit = np.uint64(int(dropout * 2**63)) * np.uint64(2)

    def __call__(self, docs: np.ndarray, texts: list[str | None]) -> list[list[int]]:
        """Piece ids of each text as lists."""
        ids, bounds = self.encode(docs, texts)
        return [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])]

    def encode(self, docs: np.ndarray, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All piece ids and each text's bounds; the document's id and the word's place seed the dropout."""
        texts = [" " + t if t else "" for t in texts]
        points = _code_points(texts)
        bounds = np.concatenate([[0], np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))])
        starts = part_starts(points, bounds[:-1][np.diff(bounds) > 0])
        first = np.searchsorted(starts, bounds)
        counts = np.diff(first)
        place = np.arange(len(starts)) - np.repeat(first[:-1], counts)
        seeded = arrays.mix(place.astype(np.uint64) + arrays.mix(np.array([self.seed], np.uint64)))
        drawn = arrays.mix(np.repeat(docs.astype(np.int64).view(np.uint64), counts) + seeded)
        ids, edges = self.model.spelled(points, np.append(starts, len(points)))
        lengths = np.diff(edges)
        order = np.argsort(lengths, kind="stable")
        order = order[np.searchsorted(lengths[order], 2) :]
        while len(order):
            areas = lengths[order[: TABLE_PLACES]] * np.arange(1, min(len(order), TABLE_PLACES) + 1)
            size = max(1, int(np.searchsorted(areas, TABLE_PLACES, side="right")))
            words, order = order[:size], order[size:]
            self._merge(ids, edges[words], lengths[words], drawn[words])
        alive = ids >= 0
        return ids[alive], np.concatenate([[0], np.cumsum(alive)])[edges[first]]

    def _merge(self, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray, drawn: np.ndarray) -> None:
        """Merge the pieces of some words in place; each merged piece stands at its first place, -1 at the others."""
        model, n, width = self.model, len(starts), int(lengths[-1])
        # A column for each word.  The two rows below the words stand for what is after and before them.
        places = np.arange(width)[:, None]
        inside = places < lengths
        where = (places + starts)[inside]
        pieces = np.full((width + 2, n), -1, np.int64)
        pieces[:width][inside] = ids[where]
        pieces = pieces.ravel()
        after = np.repeat(np.arange(1, width + 3) * n, n) + np.tile(np.arange(n), width + 2)
        before = after - 2 * n
        before[:n] += (width + 2) * n
        keys = np.full((width + 2) * n, _NO_MERGE)

        def judge(left: np.ndarray, right: np.ndarray) -> None:
            """Note the merge of each two neighbours, if there is one and it is not skipped."""
            a, b = pieces[left], pieces[right]
            found = model.merge_keys(np.where((a < 0) | (b < 0), -2, a * model.size + b))
            some = np.flatnonzero(found != _NO_MERGE)
            place, word = np.divmod(left[some], n)
            if self.limit:
                code = (place * _PLACES + right[some] // n) * model.size + (found[some] & ((1 << _PLACE_BIT) - 1))
                skipped = arrays.mix(drawn[word] + arrays.mix(code.view(np.uint64))) < self.limit
                found[some[skipped]] = _NO_MERGE
                some, place = some[~skipped], place[~skipped]
            found[some] += place << _PLACE_BIT
            keys[left] = found

        every = np.flatnonzero(inside.ravel())
        judge(every, every + n)
        table = keys.reshape(width + 2, n)
        while True:
            best = table.min(axis=0)
            word = np.flatnonzero(best != _NO_MERGE)
            if not len(word):
                break
            best = best[word]
            left = ((best >> _PLACE_BIT) & (_PLACES - 1)) * n + word
            right = after[left]
            follower = after[right]
            pieces[left], pieces[right], keys[right] = best & ((1 << _PLACE_BIT) - 1), -1, _NO_MERGE
            after[left], before[follower] = follower, left
            judge(np.concatenate([left, before[left]]), np.concatenate([follower, left]))
        ids[where] = pieces[: width * n].reshape(width, n)[inside]


@lru_cache(maxsize=1)
def _encoder(path: str, dropout: float, seed: int) -> Encoder:
    return Encoder(path, dropout, seed)


@lru_cache(maxsize=1)
def _model(path: str) -> PieceModel:
    return PieceModel(path)


def encode(documents: DataFrame, model: str, dropout: float = DROPOUT, seed: int = SEED) -> DataFrame:
    """Add ``pieces``, the piece ids of ``text``, to the documents (which have a doc_id).

    ``model`` is a merge-type sentence piece model that every executor can
    read; a column named ``pieces`` is replaced.
    """
    others = [c for c in documents.columns if c != "pieces"]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model, dropout, seed)
        for batch in arrays.chunks(batches, size=STEP_BYTES):
            docs = batch.column("doc_id").cast(pa.int64()).fill_null(-1).to_numpy()
            pieces = arrays.lists(*encoder.encode(docs, batch.column("text").to_pylist()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), pieces], [*others, "pieces"])

    kept = documents.select(*others)
    return kept.mapInArrow(apply, T.StructType([*kept.schema.fields, T.StructField("pieces", T.ArrayType(T.IntegerType()))]))


def _joined(table: pa.Array, pieces: pa.ListArray) -> pa.Array:
    """The text of each list of pieces, without the space that the encoder puts before it."""
    sizes = pc.fill_null(pc.list_value_length(pieces), 0).to_numpy()
    raw, edges = arrays.flat(table.take(pieces.flatten()))
    bounds = edges[np.concatenate([[0], np.cumsum(sizes)])]
    some = np.diff(bounds) > 0
    kept = np.ones(len(raw), bool)
    kept[bounds[:-1][some]] = False
    bounds = (bounds - np.concatenate([[0], np.cumsum(some)])).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(bounds), pa.py_buffer(raw[kept])]).cast(pa.string())


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """Add ``decoded``, the text that ``pieces`` stand for."""
    others = [c for c in encoded.columns if c != "decoded"]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.array(_model(model).bytes, pa.binary())
        for batch in batches:
            texts = _joined(table, batch.column("pieces"))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), texts], [*others, "decoded"])

    kept = encoded.select(*others)
    return kept.mapInArrow(apply, T.StructType([*kept.schema.fields, T.StructField("decoded", T.StringType())]))
