"""Hard negatives for contrastive training: rows of another label that score almost like a positive.

Vectors become integers (each component times a scale, rounded down), so inner
products are exact.  For every anchor the rows of its own label with the
highest products are its positives.  For every positive, the hard negatives
are the best rows of other labels whose product lies in a window given as
percentages of the positive's: high enough to be hard, low enough not to be a
positive that was labelled otherwise.

All rows are indexed in an R-tree that is packed by sorting and tiling.  The
bounding box of a node gives the interval in which the products with its rows
lie.  Each query visits the box with the highest possible product first and
skips boxes outside its window or strictly below the worst row that it keeps.
The index is cut into slabs; blocks of queries visit every slab, and each
query's best rows are put together at the end.  The result is exact.

Rows with a null id, label or vector, or with a null or non-finite component,
take no part.  An id that occurs more than once counts once, with the smallest
of its labels and vectors.  Vectors of different length compare as if the
shorter one ended in zeros.  Ties go to the smaller id.  Products are exact up
to 2**53, components are held to 32 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetflow.llm import arrays
from fleetflow.llm.tables import stored

SCALE = 256
POSITIVES = 5
NEGATIVES = 3
#: Window of a negative's product, in percent of the positive's.
LOW_PERCENT, HIGH_PERCENT = 50, 95

#: Components in one slab of the index, in one packed tile of it, and in one block of queries.
SLAB_VALUES = 1 << 20
TILE_VALUES = 1 << 19
BLOCK_VALUES = 1 << 16
#: Rows of a tree's leaf, and children of its other nodes.
LEAF_ROWS = 512
CHILDREN = 4
#: About so many rows decide by which components the slabs and tiles are sorted.
SAMPLE_ROWS = 1_000
_PARTS = 1_000_000
_LARGEST = 2**31 - 1


def usable_rows(rows: DataFrame, key: str, label: str, vector: str) -> DataFrame:
    """id, label and integer vector of the rows that take part."""
    wrong = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE))
    held = F.transform(whole, lambda x: F.least(F.greatest(x, F.lit(-_LARGEST)), F.lit(_LARGEST)).cast("int"))
    kept = rows.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & ~wrong)
    kept = kept.select(F.col(key).cast("bigint").alias("id"), F.struct(F.col(label).alias("label"), held.alias("vector")).alias("row"))
    return kept.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.label", "row.vector")


def nodes_of(rows: int) -> tuple[np.ndarray, np.ndarray, list[range]]:
    """First and last row of each node in a tree over so many packed rows, and each node's children."""
    first, last, children = [0], [rows], []
    for node, _ in enumerate(first):
        a, b = first[node], last[node]
        if b - a <= LEAF_ROWS:
            children.append(range(0))
            continue
        cuts = np.linspace(a, b, CHILDREN + 1).astype(int).tolist()
        children.append(range(len(first), len(first) + CHILDREN))
        first += cuts[:-1]
        last += cuts[1:]
    return np.array(first), np.array(last), children


def packed_order(vectors: np.ndarray) -> np.ndarray:
    """Order in which each node's rows stand together, sorted by the component that spreads them most."""
    order = np.arange(len(vectors))
    for a, b, below in zip(*nodes_of(len(vectors))):
        if below:
            here = vectors[order[a:b]]
            order[a:b] = order[a:b][np.argsort(here[:, np.ptp(here, axis=0).argmax()], kind="stable")]
    return order


@dataclass
class Queries:
    """A block of queries: vectors, what the rows must meet, and the best rows found so far."""

    keys: np.ndarray
    labels: np.ndarray
    low: np.ndarray
    high: np.ndarray
    vectors: np.ndarray
    same_label: bool
    scores: np.ndarray
    ids: np.ndarray

    def keep(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge scored rows into the best ones of the queries ``rows``."""
        touched, best = np.unique(rows), self.scores.shape[1]
        rows = np.concatenate([rows, np.repeat(touched, best)])
        scores = np.concatenate([scores, self.scores[touched].ravel()])
        ids = np.concatenate([ids, self.ids[touched].ravel()])
        order = np.lexsort((ids, -scores, rows))
        place = np.arange(len(rows)) - np.searchsorted(rows[order], rows[order])
        kept = order[place < best]
        self.scores[touched], self.ids[touched] = scores[kept].reshape(-1, best), ids[kept].reshape(-1, best)


def visit(queries: Queries, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> int:
    """Search one packed tree for all queries of a block at once; returns how many rows were scored."""
    first, last, children = nodes_of(len(ids))
    spans = np.column_stack([first, last]).ravel()
    padded = np.vstack([vectors, vectors[-1:]])  # reduceat takes no span that starts at the end
    low, high = (f.reduceat(padded, spans, axis=0)[::2] for f in (np.minimum, np.maximum))
    up, down = np.maximum(queries.vectors, 0), np.minimum(queries.vectors, 0)
    ceiling, least = up @ high.T + down @ low.T, up @ low.T + down @ high.T
    inside = (ceiling >= queries.low[:, None]) & (least <= queries.high[:, None])
    bound = np.where(inside, np.minimum(ceiling, queries.high[:, None]), -np.inf)

    everyone, best, scored = np.arange(len(bound)), queries.scores.shape[1], 0
    queue = np.full_like(bound, -np.inf)
    queue[:, 0] = bound[:, 0]
    while True:
        top = queue.argmax(axis=1)
        highest = queue[everyone, top]
        waiting = (highest > -np.inf) & (highest >= queries.scores[:, -1])
        if not waiting.any():
            return scored
        for node in np.unique(top[waiting]):
            rows = np.flatnonzero(waiting & (top == node))
            queue[rows, node] = -np.inf
            if children[node]:
                below = slice(children[node].start, children[node].stop)
                queue[rows, below] = bound[rows, below]
                continue
            leaf = slice(first[node], last[node])
            scores = queries.vectors[rows] @ vectors[leaf].T
            scored += scores.size
            fits = (labels[leaf] == queries.labels[rows, None]) == queries.same_label
            fits &= (scores >= np.maximum(queries.low[rows], queries.scores[rows, -1])[:, None]) & (scores <= queries.high[rows, None])
            fits &= ids[leaf] != queries.keys[rows, None]
            scores[~fits] = -np.inf
            if scores.shape[1] > best:
                fits &= scores >= np.partition(scores, -best, axis=1)[:, -best, None]
            query, row = np.nonzero(fits)
            if len(query):
                queries.keep(rows[query], scores[query, row], ids[leaf][row])


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """A list column as rows of equal width, shorter ones filled up with zeros."""
    bounds, values = column.offsets.to_numpy(), column.values.to_numpy()
    sizes = np.diff(bounds)
    cells = np.zeros((len(column), width), np.int32)
    cells[np.arange(width) < sizes[:, None]] = values[bounds[0] : bounds[-1]]
    return cells


@dataclass
class Index:
    """Packed tiles of all rows by slab, the number of slabs and the vectors' width."""

    tiles: DataFrame
    slabs: int
    width: int


def build_index(rows: DataFrame) -> Index:
    """Pack id, label and integer vector of all rows; equal vectors are spread by their ids."""
    n, width = rows.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    width = max(width or 0, 1)
    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(_PARTS)) <= _PARTS * SAMPLE_ROWS // max(n, SAMPLE_ROWS)).select("vector")
    spread = np.zeros((1, width))
    vectors = [r["vector"] for r in sample.collect()]
    if vectors:
        spread = np.array([v + [0] * (width - len(v)) for v in vectors])
    across, along = [int(c) for c in np.argsort(-spread.var(axis=0), kind="stable")[[0, min(1, width - 1)]]]
    label = rows.schema["label"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = max(TILE_VALUES // width, 1)
        for batch in (b.slice(at, size) for b in batches for at in range(0, b.num_rows, size)):
            cells = _matrix(batch.column("vector"), width)
            order = packed_order(cells)
            whole = np.array([0, len(order)])
            take = pa.array(order)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("slab")[:1],
                    arrays.lists(batch.column("id").to_numpy()[order], whole),
                    pa.ListArray.from_arrays(pa.array(whole.astype(np.int32)), batch.column("label").take(take)),
                    pa.array([cells[order].tobytes()], pa.binary()),
                ],
                ["slab", "ids", "labels", "vectors"],
            )

    slabs = -(-n * width // SLAB_VALUES) + 1
    ordered = rows.repartitionByRange(slabs, F.get("vector", F.lit(across)), "id")
    ordered = ordered.sortWithinPartitions(F.get("vector", F.lit(along)), "id").select(F.spark_partition_id().alias("slab"), "*")
    tiles = stored(ordered.mapInArrow(pack, f"slab int, ids array<bigint>, labels array<{label}>, vectors binary"), "vector-index")
    return Index(tiles, (tiles.agg(F.max("slab")).first()[0] or 0) + 1, width)


def best_rows(queries: DataFrame, index: Index, best: int, same_label: bool) -> DataFrame:
    """The ``best`` rows for each query: anchor, positive, other, score and rank from 1.

    Queries have anchor, positive, label, low, high and vector; rows that count
    have the query's label, or any other if not ``same_label``, and a product
    from ``low`` to ``high`` with the vector.
    """
    label, width = queries.schema["label"].dataType.simpleString(), index.width
    columns = ["anchor", "positive", "label", "low", "high"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = max(BLOCK_VALUES // width, 1)
        for batch in (b.slice(at, size) for b in batches for at in range(0, b.num_rows, size)):
            whole = pa.array([0, batch.num_rows], pa.int32())
            lists = [pa.ListArray.from_arrays(whole, batch.column(c)) for c in columns]
            cells = pa.array([_matrix(batch.column("vector"), width).tobytes()], pa.binary())
            yield pa.RecordBatch.from_arrays([*lists, cells], [*columns, "queries"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, 1) for b in batches for at in range(b.num_rows)):
            anchor, positive, labels, low, high, ids, row_labels = (batch.column(c).flatten() for c in (*columns, "ids", "labels"))
            cells = lambda c: np.frombuffer(batch.column(c)[0].as_py(), np.int32).reshape(-1, width).astype(float)
            found = np.full((len(anchor), best), -np.inf), np.zeros((len(anchor), best), np.int64)
            block = Queries(anchor.to_numpy(), labels.to_numpy(), low.to_numpy(), high.to_numpy(), cells("queries"), same_label, *found)
            visit(block, ids.to_numpy(), row_labels.to_numpy(), cells("vectors"))
            query, place = np.nonzero(block.scores > -np.inf)
            take = pa.array(query)
            yield pa.RecordBatch.from_arrays(
                [anchor.take(take), positive.take(take), pa.array(block.ids[query, place]), pa.array(block.scores[query, place].astype(np.int64))],
                ["anchor", "positive", "other", "score"],
            )

    lists = f"anchor array<bigint>, positive array<bigint>, label array<{label}>, low array<double>, high array<double>"
    blocks = -(-queries.count() * width // BLOCK_VALUES)
    packed = queries.select(*columns, "vector").repartition(max(blocks, 1)).mapInArrow(pack, f"{lists}, queries binary")
    packed = packed.withColumn("slab", F.explode(F.sequence(F.lit(0), F.lit(index.slabs - 1))))
    pairs = packed.join(index.tiles.repartition(index.slabs, "slab"), "slab").drop("slab")
    found = pairs.mapInArrow(search, "anchor bigint, positive bigint, other bigint, score bigint")
    order = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "other")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def hard_negatives(rows: DataFrame, is_anchor: Column, key: str = "vec_id", label: str = "label", vector: str = "embedding") -> DataFrame:
    """For each anchor and positive, the best rows of other labels inside the window.

    ``is_anchor`` is a condition on ``id``.  Columns: anchor_id, positive_id,
    rank (from 1), negative_id, positive_score and negative_score.
    """
    usable = stored(usable_rows(rows, key, label, vector), "vectors")
    index, anchors = build_index(usable), usable.where(is_anchor)
    anything = [F.lit(None).cast("bigint").alias("positive"), F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")]
    positives = best_rows(anchors.select(F.col("id").alias("anchor"), "label", "vector", *anything), index, POSITIVES, True)
    positives = stored(positives.select("anchor", F.col("other").alias("positive"), F.col("score").alias("positive_score")), "positives")
    low, high = F.ceil(F.col("positive_score") * LOW_PERCENT / 100), F.floor(F.col("positive_score") * HIGH_PERCENT / 100)
    queries = positives.select("*", low.cast("double").alias("low"), high.cast("double").alias("high")).where("low <= high")
    found = best_rows(queries.join(anchors.withColumnRenamed("id", "anchor"), "anchor"), index, NEGATIVES, False)
    return found.join(positives, ["anchor", "positive"]).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
        F.col("other").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"),
    )
