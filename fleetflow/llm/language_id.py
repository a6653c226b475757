"""Language of a text from a small convolutional network over its bytes.

The network looks at windows of fixed length.  Filters of several widths slide
over the bytes of a window, each keeps its strongest response (max pooling),
and a softmax layer turns the responses into probabilities of the languages.
A text's probabilities are the mean over all its windows, so the whole text
counts, however long it is.

``train`` fits the network in numpy on windows of a bounded sample of labelled
texts; every language gets an equal part of the sample.  ``detect`` applies it
where the documents are read, without moving them.

Null texts and texts without a letter are ``und`` with score 0, as is every
text if nothing was learned.  Repeated rows and rows with a null doc_id are
scored like any other; columns other than doc_id and text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetflow.llm import arrays

UNDETERMINED = "und"
#: Bytes that the network sees at once.
WINDOW = 128
WIDTHS = (2, 3, 4)
#: Filters of each width.
FILTERS = 8
#: About this many labelled documents are used to fit, and so many windows of each.
FIT_DOCUMENTS = 4_000
FIT_WINDOWS = 4
EPOCHS = 6
BATCH = 256
RATE = 0.01

#: Places where a filter of any width still ends inside the window.
_PLACES = WINDOW - max(WIDTHS) + 1
#: Windows that one step works on, to bound memory.
_STEP = 2048
_HASHES = 1_000_000


def windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts cut into windows (padded with zeros), each window's text and its number of bytes."""
    raw, bounds = arrays.flat(texts)
    sizes = np.diff(bounds)
    counts = -(-sizes // WINDOW)
    first = np.cumsum(counts) - counts
    cells = np.zeros(int(counts.sum()) * WINDOW, np.uint8)
    cells[np.arange(len(raw)) + np.repeat(first * WINDOW - bounds[:-1], sizes)] = arrays.LOWER[raw]
    owner = np.repeat(np.arange(len(sizes)), counts)
    filled = np.minimum(sizes[owner] - (np.arange(len(owner)) - first[owner]) * WINDOW, WINDOW)
    return cells.reshape(-1, WINDOW), owner, filled


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


@dataclass
class ByteNetwork:
    """Filter weights by width, place and byte, and the layer from responses to languages."""

    languages: list[str]
    filters: dict[int, np.ndarray]
    layer: np.ndarray
    bias: np.ndarray

    def __post_init__(self) -> None:
        """Add up the weights of neighbouring bytes, so that a place needs two look-ups for all widths."""
        two, three, four = (self.filters[w] for w in WIDTHS)
        pair = lambda a, b: (a[:, None] + b[None, :]).reshape(-1, FILTERS)
        self._here = np.hstack([pair(f[0], f[1]) for f in (two, three, four)])
        self._ahead = np.hstack([pair(three[2], np.zeros_like(three[2])), pair(four[2], four[3])])

    def responses(self, cells: np.ndarray) -> np.ndarray:
        """Each filter's strongest response in each window."""
        pairs = cells[:, :-1].astype(np.uint16) * np.uint16(256) + cells[:, 1:]
        found = self._here[pairs[:, :_PLACES]]
        found[:, :, FILTERS:] += self._ahead[pairs[:, 2 : 2 + _PLACES]]
        return np.maximum(found.max(axis=1), 0)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Probability of each language for each text; zeros for empty texts."""
        cells, owner, filled = windows(texts)
        total = np.zeros((len(texts), len(self.languages)))
        for at in range(0, len(cells), _STEP):
            part = slice(at, at + _STEP)
            found = softmax(self.responses(cells[part]) @ self.layer + self.bias)
            np.add.at(total, owner[part], found * filled[part, None])
        return total / np.maximum(np.bincount(owner, filled, minlength=len(texts)), 1)[:, None]


def fit(cells: np.ndarray, labels: np.ndarray, languages: list[str]) -> ByteNetwork:
    """Train on windows and the number of each one's language, by gradient steps with momentum."""
    random = np.random.default_rng(0)
    weights = [random.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    weights.append(random.normal(0, 0.3, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32))
    weights.append(np.zeros(len(languages), np.float32))
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    column, step = np.arange(FILTERS), 0
    for order in (random.permutation(len(cells)) for _ in range(EPOCHS)):
        for at in range(0, len(cells), BATCH):
            x, y = cells[order[at : at + BATCH]], labels[order[at : at + BATCH]]
            pooled, places = [], []
            for width, table in zip(WIDTHS, weights):
                found = sum(table[k][x[:, k : k + _PLACES]] for k in range(width))
                places.append(found.argmax(axis=1))
                pooled.append(np.take_along_axis(found, places[-1][:, None], axis=1)[:, 0])
            hidden = np.maximum(np.hstack(pooled), 0)
            error = softmax(hidden @ weights[-2] + weights[-1])
            error[np.arange(len(y)), y] -= 1
            error /= len(y)
            back = np.split((error @ weights[-2].T) * (hidden > 0), len(WIDTHS), axis=1)
            gradients = []
            for width, place, part in zip(WIDTHS, places, back):
                seen = [x[np.arange(len(x))[:, None], place + k].astype(np.int64) * FILTERS + column for k in range(width)]
                sums = [np.bincount(s.ravel(), part.ravel(), 256 * FILTERS) for s in seen]
                gradients.append(np.reshape(sums, (width, 256, FILTERS)))
            gradients += [hidden.T @ error, error.sum(axis=0)]
            step += 1
            for w, g, m, s in zip(weights, gradients, mean, square):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                w -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return ByteNetwork(languages, dict(zip(WIDTHS, weights)), weights[-2], weights[-1])


def train(labelled: DataFrame, documents: int = FIT_DOCUMENTS) -> ByteNetwork | None:
    """Learn from rows with doc_id, text and lang; None if no row has both a text and a language.

    About ``documents`` rows, picked by a hash of doc_id, give a few windows
    each, spread over the whole text; only these windows reach the driver.
    """
    usable = labelled.where(F.col("lang").isNotNull() & (F.length("text") > 0)).select("doc_id", "text", "lang")
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not counts:
        return None
    languages = sorted(counts)
    shares = [(F.lit(lang), F.lit(documents / len(counts) / n)) for lang, n in counts.items()]
    place = F.pmod(F.xxhash64("doc_id"), F.lit(_HASHES)) / _HASHES
    picked = usable.where(place <= F.create_map(*[c for pair in shares for c in pair])[F.col("lang")])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.chunks(batches):
            cells, owner, _ = windows(batch.column("text"))
            first, n = np.searchsorted(owner, np.arange(batch.num_rows)), np.bincount(owner, minlength=batch.num_rows)
            chosen = np.unique(first[:, None] + n[:, None] * np.arange(FIT_WINDOWS) // FIT_WINDOWS)
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang").take(pa.array(owner[chosen])), pa.array([c.tobytes() for c in cells[chosen]], pa.binary())],
                ["lang", "cells"],
            )

    rows = sorted(picked.mapInArrow(cut, "lang string, cells binary").collect())
    if not rows:
        return None
    cells = np.frombuffer(b"".join(r["cells"] for r in rows), np.uint8).reshape(-1, WINDOW)
    return fit(cells, np.array([languages.index(r["lang"]) for r in rows]), languages)


def detect(documents: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """doc_id, lang_pred and score (the language's probability) of every document."""
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if network is None:
        return documents.select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    names = pa.array([*network.languages, UNDETERMINED])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.chunks(batches):
            found = network.probabilities(batch.column("text"))
            letters = batch.column("has_letter").to_numpy(zero_copy_only=False)
            best = np.where(letters, found.argmax(axis=1), len(network.languages))
            score = np.where(letters, np.minimum(found.max(axis=1), 1), 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), names.take(pa.array(best)), pa.array(score)], ["doc_id", "lang_pred", "score"]
            )

    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double"
    return documents.select("doc_id", "text", has_letter.alias("has_letter")).mapInArrow(apply, schema)
