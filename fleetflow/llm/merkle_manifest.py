"""A manifest that proves what a dataset held: one root digest, and a short proof for each row.

The rows of each group (a source, say) are the leaves of a tree, in the order
of their ids.  Every three neighbouring nodes make a parent, level by level;
the groups' roots are the leaves of one more tree, whose root stands for the
whole dataset.  A row's proof is the list of its siblings on the way up:
whoever has the root can check a row against it without the other rows.

A tree is kept as an append log: nodes stand in the order in which they become
complete when leaves arrive one after the other, each parent right after its
last child.  Builders work side by side on aligned segments of the log, later
ones on the nodes above the segments.  ``log_place`` computes where any node
stands, so siblings are looked up by place and no tree is ever walked.

Rows with equal ids stay separate leaves, ordered by their digests; a null id
or group comes first and is a value like any other.  An empty table has no
proofs.  Only the named columns are read, whatever others are called.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetflow.llm import arrays
from fleetflow.llm.packing import spans
from fleetflow.llm.tables import stored

ARITY = 3
#: A builder completes the nodes of this many levels above its own leaves.
SEGMENT_LEVELS = 7
SEGMENT = ARITY**SEGMENT_LEVELS

STEPS = "array<struct<before:string,after:string>>"
_HEX = np.frombuffer(b"".join(b"%02x" % i for i in range(256)), np.uint8).reshape(256, 2)
_ROW_BITS = 33


def value_digest(columns: list[str]) -> Column:
    """SHA-256 of the columns' values, each as its length in bytes, a colon and its text; ``-`` for null."""
    texts = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def height(leaves: int) -> int:
    """Levels above the leaves until one node is left."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // ARITY), levels + 1
    return levels


def log_place(level: int, index: np.ndarray, leaves: int) -> np.ndarray:
    """Where the nodes ``index`` of a level stand in the log of a tree with so many leaves.

    A node is complete once its last leaf has arrived.  Before that leaf stand
    all earlier leaves and, for every level, the nodes that these filled;
    after it come its ancestors, lowest first.
    """
    earlier = np.minimum((np.asarray(index, np.int64) + 1) * ARITY**level, leaves) - 1
    place = earlier + level
    while earlier.any():
        earlier = earlier // ARITY
        place = place + earlier
    return place


def complete(digests: list[bytes], levels: int) -> list[list[bytes]]:
    """The nodes of each level over these leaves, digests as hex text."""
    found = [digests]
    for _ in range(levels):
        below = found[-1]
        found.append([sha256(b"".join(below[i : i + ARITY])).hexdigest().encode() for i in range(0, len(below), ARITY)])
    return found


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add each row's ``place`` in its ``tree`` and the tree's number of ``leaves``.

    Rows are sorted over all tasks, so a tree with most of the rows is spread
    like the others; only the rows per task and tree are summed up.
    """
    within = F.monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1)
    ordered = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ordered = stored(ordered.select("*", F.spark_partition_id().alias("part"), within.alias("row")), "leaves")
    parts = ordered.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    earlier = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select(
        F.col("tree").alias("_tree"), F.col("part").alias("_part"),
        (earlier - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("leaves"),
    )
    found = ordered.join(parts, (F.col("part") == F.col("_part")) & F.col("tree").eqNullSafe(F.col("_tree")))
    return found.select(*rows.columns, (F.col("row") + F.col("shift")).alias("place"), "leaves")


@dataclass
class AppendLog:
    """The log in two tables.

    ``segments``: tree, leaves, segment, ids and the segment's part of the log.
    ``nodes``: the nodes on top of segments and all above, by place; ``is_root`` marks each tree's root.
    """

    segments: DataFrame
    nodes: DataFrame


def build(rows: DataFrame) -> AppendLog:
    """Write the logs of all trees: rows have ``tree``, ``id`` and ``digest`` (hex text)."""
    types = {c: rows.schema[c].dataType.simpleString() for c in ("tree", "id")}
    leaves = numbered(rows.select("tree", "id", "digest"), ["id", "digest"])

    def segment(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        total, first = table["leaves"][0].as_py(), table["place"][0].as_py() // SEGMENT
        levels = min(height(total), SEGMENT_LEVELS)
        nodes = complete([d.encode() for d in table["digest"].to_pylist()], levels)
        log = np.empty((sum(map(len, nodes)), 32), np.uint8)
        for level, digests in enumerate(nodes):
            raw = np.frombuffer(bytes.fromhex(b"".join(digests).decode()), np.uint8)
            log[log_place(level, np.arange(len(digests)), len(table))] = raw.reshape(-1, 32)
        return pa.table(
            {
                "tree": table["tree"][:1],
                "leaves": table["leaves"][:1],
                "segment": pa.array([first], pa.int64()),
                "ids": pa.ListArray.from_arrays(pa.array([0, len(table)], pa.int32()), table["id"].combine_chunks()),
                "log": pa.array([log.tobytes()], pa.binary()),
                "top": pa.array([nodes[-1][0].decode()]),
            }
        )

    schema = f"tree {types['tree']}, leaves bigint, segment bigint, ids array<{types['id']}>, log binary, top string"
    groups = leaves.groupBy("tree", F.floor(F.col("place") / SEGMENT))
    segments = stored(groups.applyInArrow(segment, schema), "log-segments")

    def above(table: pa.Table) -> pa.Table:
        """Complete the levels over up to SEGMENT neighbouring nodes of one level."""
        table = table.sort_by("index")
        total, low, index = (table[c][0].as_py() for c in ("leaves", "level", "index"))
        levels = min(height(total) - low, SEGMENT_LEVELS)
        found = complete([d.encode() for d in table["digest"].to_pylist()], levels)[1:]
        rows = [
            (low + up, index // ARITY**up + i, digest.decode())
            for up, digests in enumerate(found, start=1)
            for i, digest in enumerate(digests)
        ]
        return pa.table(
            {
                "tree": table["tree"].take(pa.array([0] * len(rows), pa.int64())),
                "leaves": pa.array([total] * len(rows), pa.int64()),
                "level": pa.array([r[0] for r in rows], pa.int32()),
                "index": pa.array([r[1] for r in rows], pa.int64()),
                "place": pa.array([int(log_place(level, i, total)) for level, i, _ in rows], pa.int64()),
                "digest": pa.array([r[2] for r in rows], pa.string()),
                "is_root": pa.array([r[0] == height(total) for r in rows], pa.bool_()),
            }
        )

    def tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = batch.to_pydict()
            levels = [min(height(n), SEGMENT_LEVELS) for n in table["leaves"]]
            places = [int(log_place(k, s, n)) for k, s, n in zip(levels, table["segment"], table["leaves"])]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("tree"), batch.column("leaves"), pa.array(levels, pa.int32()), batch.column("segment"),
                    pa.array(places, pa.int64()), batch.column("top"),
                    pa.array([k == height(n) for k, n in zip(levels, table["leaves"])], pa.bool_()),
                ],
                ["tree", "leaves", "level", "index", "place", "digest", "is_root"],
            )

    schema = f"tree {types['tree']}, leaves bigint, level int, index bigint, place bigint, digest string, is_root boolean"
    level = stored(segments.select("tree", "leaves", "segment", "top").mapInArrow(tops, schema), "log-nodes")
    nodes, low = level, SEGMENT_LEVELS
    largest = leaves.agg(F.max("leaves")).first()[0] or 0
    while height(largest) > low:
        open_nodes = level.where((F.col("level") == low) & ~F.col("is_root"))
        level = stored(open_nodes.groupBy("tree", F.floor(F.col("index") / SEGMENT)).applyInArrow(above, schema), "log-nodes")
        nodes, low = nodes.unionByName(level), low + SEGMENT_LEVELS
    return AppendLog(segments, nodes)


def _steps_above(log: AppendLog) -> DataFrame:
    """For each segment that is not a whole tree: the steps from its top node to the tree's root."""
    tree = log.segments.schema["tree"].dataType.simpleString()

    def siblings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for at, (leaves, segment) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("leaves", "segment")))):
                index = segment
                for level in range(SEGMENT_LEVELS, height(leaves)):
                    first, width = index // ARITY * ARITY, -(-leaves // ARITY**level)
                    run = range(first, min(first + ARITY, width))
                    rows += [(at, level, i - index, int(log_place(level, i, leaves))) for i in run]
                    index //= ARITY
            take = pa.array([r[0] for r in rows], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("tree").take(take), batch.column("segment").take(take), pa.array([r[1] for r in rows], pa.int32()),
                    pa.array([r[2] for r in rows], pa.int32()), pa.array([r[3] for r in rows], pa.int64()),
                ],
                ["tree", "segment", "level", "side", "place"],
            )

    wanted = log.segments.select("tree", "leaves", "segment").mapInArrow(
        siblings, f"tree {tree}, segment bigint, level int, side int, place bigint"
    )
    nodes = log.nodes.select(F.col("tree").alias("_tree"), F.col("place").alias("_place"), "digest")
    found = wanted.join(nodes, (F.col("place") == F.col("_place")) & F.col("tree").eqNullSafe(F.col("_tree")))

    def joined(side: Column) -> Column:
        nearest = F.array_sort(F.collect_list(F.when(side, F.struct("side", "digest"))))
        return F.array_join(F.transform(nearest, lambda n: n["digest"]), "")

    levels = found.groupBy("tree", "segment", "level").agg(
        joined(F.col("side") < 0).alias("before"), joined(F.col("side") > 0).alias("after")
    )
    steps = F.array_sort(F.collect_list(F.struct("level", "before", "after")))
    return levels.groupBy("tree", "segment").agg(
        F.transform(steps, lambda s: F.struct(s["before"].alias("before"), s["after"].alias("after"))).alias("above")
    )


def leaf_steps(log: np.ndarray, leaves: int, levels: int) -> tuple[pa.Array, pa.Array]:
    """The leaves of one segment and each one's steps up to the segment's top, read from its log."""
    widths = [-(-leaves // ARITY**level) for level in range(levels + 1)]
    places = [log_place(level, np.arange(width), leaves) for level, width in enumerate(widths)]
    nodes = _HEX[log[np.concatenate(places)]].reshape(-1, 64)
    starts = np.cumsum([0, *widths])

    def texts(start: np.ndarray, count: np.ndarray) -> pa.Array:
        offsets = np.concatenate([[0], np.cumsum(count * 64)]).astype(np.int32)
        return pa.StringArray.from_buffers(len(count), pa.py_buffer(offsets), pa.py_buffer(nodes[spans(start, count)].tobytes()))

    level = np.arange(levels)
    index = np.arange(leaves)[:, None] // ARITY**level
    first = index // ARITY * ARITY
    end = np.minimum(first + ARITY, np.array(widths[:levels], np.int64))
    before = texts((starts[:levels] + first).ravel(), (index - first).ravel())
    after = texts((starts[:levels] + index + 1).ravel(), (end - index - 1).ravel())
    steps = pa.StructArray.from_arrays([before, after], ["before", "after"])
    one = np.ones(leaves, np.int64)
    return texts(np.arange(leaves), one), pa.ListArray.from_arrays(pa.array((np.arange(leaves + 1) * levels).astype(np.int32)), steps)


def tree_proofs(log: AppendLog) -> DataFrame:
    """tree, id, leaf, steps to the tree's root, and the root, for every leaf."""
    types = {c: log.segments.schema[c].dataType.simpleString() for c in ("tree", "ids")}
    upper = _steps_above(log).select(F.col("tree").alias("_tree"), F.col("segment").alias("_segment"), "above")
    roots = log.nodes.where("is_root").select(F.col("tree").alias("_root_tree"), F.col("digest").alias("root"))
    segments = (
        log.segments.join(upper, (F.col("segment") == F.col("_segment")) & F.col("tree").eqNullSafe(F.col("_tree")), "left")
        .join(roots, F.col("tree").eqNullSafe(F.col("_root_tree")))
        .select("tree", "leaves", "ids", "log", F.coalesce("above", F.array().cast(STEPS)).alias("above"), "root")
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 1) for b in batches for i in range(b.num_rows)):
            ids = batch.column("ids").flatten()
            levels = min(height(batch.column("leaves")[0].as_py()), SEGMENT_LEVELS)
            log_rows = np.frombuffer(batch.column("log")[0].as_py(), np.uint8).reshape(-1, 32)
            leaves, steps = leaf_steps(log_rows, len(ids), levels)
            rows = pa.StructArray.from_arrays([ids, leaves, steps], ["id", "leaf", "steps"])
            rows = pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("tree"), rows, batch.column("above"), batch.column("root")], ["tree", "rows", "above", "root"]
            )

    one = types["ids"].removeprefix("array<").removesuffix(">")
    schema = f"tree {types['tree']}, rows array<struct<id:{one},leaf:string,steps:{STEPS}>>, above {STEPS}, root string"
    found = segments.mapInArrow(read, schema).select("tree", F.explode("rows").alias("row"), "above", "root")
    return found.select("tree", "row.id", "row.leaf", F.concat("row.steps", "above").alias("steps"), "root")


def proofs(documents: DataFrame, group: str, key: str, columns: list[str]) -> DataFrame:
    """One row for each document: ``group``, ``key``, leaf, subroot, root and steps.

    A step holds the digests before and after the node in its run of three;
    the steps lead over the group's root (subroot) to the root of all.
    """
    leaves = documents.select(F.col(group).alias("tree"), F.col(key).alias("id"), value_digest(columns).alias("digest"))
    log = build(leaves)
    subroots = log.nodes.where("is_root").select(F.lit(0).alias("tree"), F.col("tree").alias("id"), "digest")
    groups = tree_proofs(build(subroots)).select(F.col("id").alias("_group"), F.col("steps").alias("last"), F.col("root").alias("whole"))
    rows = tree_proofs(log).join(groups, F.col("tree").eqNullSafe(F.col("_group")))
    return rows.select(
        F.col("tree").alias(group), F.col("id").alias(key), "leaf", F.col("root").alias("subroot"),
        F.col("whole").alias("root"), F.concat("steps", "last").alias("steps"),
    )


def folded(leaf: Column, steps: Column) -> Column:
    """The root that a leaf's digest leads to over the steps of a proof."""
    return F.aggregate(steps, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def proof_digest(steps: Column) -> Column:
    """SHA-256 of all siblings of a proof, from the leaf up and left to right."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def verify(received: DataFrame, proven: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Check rows that were received against their proofs: all columns of ``proven``, folded_root and verified.

    Rows are matched by ``key``; several rows with one key are matched in the
    order of their digests.  A row that is missing from ``received`` has a
    null folded_root and is not verified.
    """
    def copies(rows: DataFrame, digest: str) -> DataFrame:
        return rows.withColumn("_copy", F.row_number().over(Window.partitionBy(key).orderBy(digest)))

    digests = copies(received.select(key, value_digest(columns).alias("_received")), "_received")
    digests = digests.select(F.col(key).alias("_key"), F.col("_copy").alias("_nth"), "_received")
    matched = copies(proven, "leaf").join(
        digests, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_copy") == F.col("_nth")), "left"
    )
    found = folded(F.col("_received"), F.col("steps"))
    return matched.select(*proven.columns, found.alias("folded_root")).withColumn(
        "verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))
    )
