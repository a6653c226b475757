"""Text quality as a sum of lookup tables, one for each measure and for some pairs of measures.

The model is a generalised additive model with pairwise interactions.  Each
measure of a text (word lengths, repetition, symbols, capitals ...) is cut
into bins.  Boosting goes round the measures and adds a shallow tree's leaf
values to one table at a time, then does the same with two-way tables of the
pairs that still explain most.  A text's score is the sum of its bins' values,
so all texts of a batch are scored with a few array look-ups, and every table
can be read and plotted.

The tables are fitted on a bounded sample of labelled documents; the documents
to score are measured where they are read and never shuffled.  Null and empty
texts have measures of zero and get a score like any other text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetflow.llm import arrays

MEASURES = (
    "log of words", "mean word length", "longest word", "different words", "different 3-word windows",
    "words equal to the one before", "different lines", "symbols per word", "exclamation marks per word",
    "capital letters", "digits", "punctuation per word",
)
BINS = 32
ROUNDS = 150
PAIR_ROUNDS = 40
PAIRS = 6
RATE = 0.15
TREE_DEPTH = 2
_RIDGE = 1.0

_NOT_NEWLINE = ~arrays.byte_set((10, 10))
_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>{}[]\\^~_=+@", np.uint8))
_MARKS = np.isin(np.arange(256), np.frombuffer(b".,;:?!'\"()-", np.uint8))


def _different(hashes: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Number of different hashes of each owner (compared on 40 bits)."""
    keys = np.sort((owner.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24)))
    fresh = np.ones(len(keys), bool)
    fresh[1:] = keys[1:] != keys[:-1]
    return np.bincount((keys[fresh] >> np.uint64(40)).astype(np.int64), minlength=n)


def measure(texts: pa.Array) -> np.ndarray:
    """The measures of each text, one row a text."""
    n = len(texts)
    raw, bounds = arrays.flat(texts)
    words, lines = arrays.split_words(texts), arrays.split_words(texts, _NOT_NEWLINE)
    owner, count = words.owner, words.counts

    def bytes_in(table: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(table[raw], dtype=np.int64)])
        return total[bounds[1:]] - total[bounds[:-1]]

    h = words.hashes
    windows = arrays.mix(h[:-2] + arrays.mix(h[1:-1] + arrays.mix(h[2:]))) if len(h) > 2 else h[:0]
    whole = owner[:-2] == owner[2:] if len(h) > 2 else np.zeros(0, bool)
    same = np.concatenate([[False], (h[1:] == h[:-1]) & (owner[1:] == owner[:-1])]) if len(h) else np.zeros(0, bool)
    longest = np.zeros(n, np.int64)
    np.maximum.at(longest, owner, words.end - words.start)
    some, letters = np.maximum(count, 1), np.maximum(bytes_in(arrays.byte_set((65, 90), (97, 122))), 1)
    return np.column_stack(
        [
            np.log1p(count),
            np.bincount(owner, words.end - words.start, minlength=n) / some,
            np.log1p(longest),
            _different(h, owner, n) / some**0.7,
            _different(windows[whole], owner[:-2][whole] if len(h) > 2 else owner[:0], n) / np.maximum(count - 2, 1),
            np.bincount(owner[same], minlength=n) / some,
            _different(lines.hashes, lines.owner, n) / np.maximum(lines.counts, 1),
            bytes_in(_SYMBOLS) / some,
            bytes_in(arrays.byte_set((33, 33))) / some,
            bytes_in(arrays.byte_set((65, 90))) / letters,
            bytes_in(arrays.byte_set((48, 57))) / np.maximum(np.diff(bounds), 1),
            bytes_in(_MARKS) / some,
        ]
    )


def shallow_tree(gradient: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """Leaf value of every cell of a table whose cells hold summed gradients and weights."""
    total, mass = gradient.sum(), weight.sum()
    best, axis, cut = 1e-6, None, 0
    for k in range(gradient.ndim if depth else 0):
        rest = tuple(i for i in range(gradient.ndim) if i != k)
        left, left_mass = gradient.sum(rest).cumsum()[:-1], weight.sum(rest).cumsum()[:-1]
        gain = left**2 / (left_mass + _RIDGE) + (total - left) ** 2 / (mass - left_mass + _RIDGE) - total**2 / (mass + _RIDGE)
        if len(gain) and gain.max() > best:
            best, axis, cut = gain.max(), k, int(gain.argmax()) + 1
    if axis is None:
        return np.full(gradient.shape, -total / (mass + _RIDGE))
    halves = zip(np.split(gradient, [cut], axis), np.split(weight, [cut], axis))
    return np.concatenate([shallow_tree(g, w, depth - 1) for g, w in halves], axis)


@dataclass
class AdditiveModel:
    """Bin edges of each measure and the lookup tables, by the measures they are for."""

    edges: list[np.ndarray]
    start: float
    tables: dict[tuple[int, ...], np.ndarray]

    def bins(self, measures: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, measures[:, k], side="right") for k, e in enumerate(self.edges)])

    def score(self, measures: np.ndarray) -> np.ndarray:
        """Probability of label 1."""
        at = self.bins(measures)
        total = np.full(len(at), self.start)
        for columns, table in self.tables.items():
            total += table[tuple(at[:, k] for k in columns)]
        return 1 / (1 + np.exp(-total))


def fit(measures: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Boost the lookup tables round by round; without labels every score is a half."""
    steps = np.linspace(0, 1, BINS + 1)[1:-1]
    edges = [np.unique(np.quantile(column, steps)) if len(column) else np.zeros(0) for column in measures.T]
    rate = (labels.sum() + 1) / (len(labels) + 2)
    model = AdditiveModel(edges, float(np.log(rate / (1 - rate))), {})
    if not len(labels):
        return model
    at, total = model.bins(measures), np.full(len(labels), model.start)

    def cells(columns: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        shape = tuple(len(edges[k]) + 1 for k in columns)
        flat = np.ravel_multi_index(tuple(at[:, k] for k in columns), shape)
        p = 1 / (1 + np.exp(-total))
        sums = lambda x: np.bincount(flat, x, minlength=int(np.prod(shape))).reshape(shape)
        return sums(p - labels), sums(p * (1 - p)), flat

    def boost(groups: list[tuple[int, ...]], rounds: int) -> None:
        nonlocal total
        for _ in range(rounds):
            for columns in groups:
                gradient, weight, flat = cells(columns)
                step = RATE * shallow_tree(gradient, weight, TREE_DEPTH)
                model.tables[columns] = model.tables.get(columns, 0) + step
                total = total + step.ravel()[flat]

    boost([(k,) for k in range(measures.shape[1])], ROUNDS)

    def explained(columns: tuple[int, ...]) -> float:
        gradient, weight, _ = cells(columns)
        leaves = shallow_tree(gradient, weight, TREE_DEPTH)
        return float(-(gradient * leaves).sum())

    boost(sorted(combinations(range(measures.shape[1]), 2), key=explained)[-PAIRS:], PAIR_ROUNDS)
    return model


def _measured(documents: DataFrame, others: list[str], types: str, output) -> DataFrame:
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.chunks(batches):
            columns = [batch.column(c) for c in others]
            yield pa.RecordBatch.from_arrays([*columns, output(measure(batch.column("text")))], [*others, "result"])

    return documents.select(*others, "text").mapInArrow(apply, types)


def train(labelled: DataFrame) -> AdditiveModel:
    """Fit on labelled texts (text, label 0 or 1), whose measures must fit the driver."""
    rows = _measured(
        labelled, ["label"], "label int, result array<double>",
        lambda m: arrays.lists(m.ravel(), np.arange(len(m) + 1) * m.shape[1]),
    ).collect()
    measures = np.array([r["result"] for r in rows], float).reshape(len(rows), len(MEASURES))
    return fit(measures, np.array([r["label"] for r in rows], float))


def score(documents: DataFrame, model: AdditiveModel) -> DataFrame:
    """doc_id and score (0 to 1) of every document."""
    scored = _measured(documents, ["doc_id"], "doc_id bigint, result double", lambda m: pa.array(model.score(m)))
    return scored.select("doc_id", F.col("result").alias("score"))
