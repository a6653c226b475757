"""Near-duplicate documents through an inverted join of signature coordinates.

A document's signature is the smallest hash of its shingles under each of
``COORDINATES`` hash functions; two documents agree in a coordinate as often
as their shingle sets overlap.  Documents are posted under the values of the
first ``POSTED`` coordinates, two at a time; the remaining coordinates are only
compared, not posted.  Pairs of a posting list that agree in at least
``MATCHES`` coordinates are confirmed on their full shingle sets.

Documents with equal sets are joined first and go on as one.  Then every
posting list names one of its documents as its hub, and the others are compared
with it alone, which connects groups of near copies with a link each.  This is
repeated with other hubs for the lists that still hold several components.
Only documents that are in different components after that are compared with
each other, so thousands of near copies never make all their pairs, yet no link
between different groups is lost.  These documents get a long sketch, a bit for
each of ``SKETCH_BITS`` hash functions, which tells documents that are just under
the threshold from those above it: large families of loosely similar texts leave
few pairs to confirm.  With these figures a pair at a similarity of 0.8 has a
chance of about one in ten thousand to be missed.

Texts that are null, empty or without words have no shingles and are linked
with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetflow.llm import arrays
from fleetflow.llm.components import connected_components
from fleetflow.llm.tables import stored

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
COORDINATES = 64
POSTED = 32
MATCHES = 39
# Each turn picks the hub whose id, combined with the turn's number by XOR, is smallest.
HUB_TURNS = (0, 0x2545F4914F6CDD1D)
#: Hash functions of a sketch, and how many standard deviations below the expected agreement a pair may be.
SKETCH_BITS = 2048
SKETCH_DEVIATIONS = 4.5
_DIGESTS = COORDINATES // 8
_SKETCH_COLUMNS = [f"s{i}" for i in range(SKETCH_BITS // 64)]
_LOW_BITS = 0x0101010101010101

SIGNATURE_SCHEMA = (
    "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, keys array<bigint>, "
    + ", ".join(f"d{i} bigint" for i in range(_DIGESTS))
)


def _columns(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")


def signatures(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Per document: its number of shingles, a key of the set, posting keys and packed coordinates."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = arrays.mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)
        for batch in arrays.chunks(batches):
            found, bounds = arrays.distinct(*arrays.shingles(arrays.split_words(batch.column("text")), shingle_words))
            sizes = np.diff(bounds)
            some, begins = sizes > 0, bounds[:-1][sizes > 0]
            values = np.zeros((batch.num_rows, COORDINATES), np.uint64)
            sets = np.zeros((2, batch.num_rows), np.uint64)
            if len(begins):
                for k, factor in enumerate(factors):
                    values[some, k] = np.minimum.reduceat(found * factor, begins)
                sets[0, some] = np.add.reduceat(found, begins)
                sets[1, some] = np.add.reduceat(arrays.mix(found), begins)
            values = arrays.mix(values)
            posted = arrays.mix(values[:, :POSTED:2] + arrays.mix(values[:, 1:POSTED:2] + np.arange(POSTED // 2, dtype=np.uint64)))
            packed = values.astype(np.uint8).view(np.int64)
            width = posted.shape[1]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(sizes.astype(np.int64)),
                    *(pa.array(x.view(np.int64)) for x in sets),
                    arrays.lists(posted.ravel().view(np.int64), np.arange(batch.num_rows + 1) * width),
                    *(pa.array(np.ascontiguousarray(packed[:, i])) for i in range(_DIGESTS)),
                ],
                ["doc_id", "n_shingles", "set_a", "set_b", "keys", *(f"d{i}" for i in range(_DIGESTS))],
            )

    return _columns(documents).mapInArrow(sign, SIGNATURE_SCHEMA)


def _shingle_sets(documents: DataFrame, shingle_words: int) -> DataFrame:
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.chunks(batches):
            found, bounds = arrays.distinct(*arrays.shingles(arrays.split_words(batch.column("text")), shingle_words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), arrays.lists(found.view(np.int64), bounds)], ["doc_id", "shingles"]
            )

    return documents.mapInArrow(sets, "doc_id bigint, shingles array<bigint>")


def _sketches(documents: DataFrame, shingle_words: int) -> DataFrame:
    """Per document: the last bit of its smallest shingle hash under each of many hash functions."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = arrays.mix(np.arange(1, SKETCH_BITS + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
        for batch in arrays.chunks(batches):
            found, bounds = arrays.distinct(*arrays.shingles(arrays.split_words(batch.column("text")), shingle_words))
            some, found = np.diff(bounds) > 0, (found >> np.uint64(32)).astype(np.uint32)
            bits = np.zeros((SKETCH_BITS, batch.num_rows), np.uint8)
            if len(found):
                for k, factor in enumerate(factors):
                    bits[k, some] = arrays.mix(np.minimum.reduceat(found * factor, bounds[:-1][some]).astype(np.uint64)) & np.uint64(1)
            packed = np.packbits(bits, axis=0).T.copy().view(np.int64)
            columns = [pa.array(np.ascontiguousarray(packed[:, i])) for i in range(packed.shape[1])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", *_SKETCH_COLUMNS])

    return documents.mapInArrow(sketch, "doc_id bigint, " + ", ".join(f"{c} bigint" for c in _SKETCH_COLUMNS))


def _sketches_alike(percent: int) -> Column:
    """Whether the sketches of x and y agree about as often as those of similar enough documents do."""
    agree = (1 + percent / 100) / 2  # equal smallest hashes have equal bits, and half of the others do
    least = SKETCH_BITS * agree - SKETCH_DEVIATIONS * (SKETCH_BITS * agree * (1 - agree)) ** 0.5
    differ = F.lit(0)
    for c in _SKETCH_COLUMNS:
        differ = differ + F.bit_count(F.col(f"x.{c}").bitwiseXOR(F.col(f"y.{c}")))
    return differ <= SKETCH_BITS - int(least)


def _agreeing(a: str, b: str) -> Column:
    """In how many coordinates two packed signatures agree (a byte each)."""
    differ = F.lit(0)
    for i in range(_DIGESTS):
        x = F.col(f"{a}.d{i}").bitwiseXOR(F.col(f"{b}.d{i}"))
        for shift in (4, 2, 1):
            x = x.bitwiseOR(F.shiftrightunsigned(x, shift))
        differ = differ + F.bit_count(x.bitwiseAND(F.lit(_LOW_BITS)))
    return F.lit(COORDINATES) - differ


def _sizes_alike(percent: int) -> Column:
    """Whether the sizes of the sets x and y allow the similarity."""
    sizes = F.col("x.n_shingles"), F.col("y.n_shingles")
    return 100 * F.least(*sizes) >= percent * F.greatest(*sizes)


def _alike(percent: int) -> Column:
    """Whether the signatures x and y, and the sizes of their sets, allow the similarity."""
    return _sizes_alike(percent) & (_agreeing("x", "y") >= MATCHES)


def _confirmed(pairs: DataFrame, documents: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    pairs = stored(pairs, "candidates")
    needed = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = stored(_shingle_sets(_columns(documents).join(needed, "doc_id"), shingle_words), "shingles")
    one = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a"))
    two = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    all_of_them = F.size("set_a") + F.size("set_b") - common
    return pairs.join(one, "a").join(two, "b").where(100 * common >= percent * all_of_them).select("a", "b")


def _undecided(posts: DataFrame, turn: int) -> DataFrame:
    """The posting lists that hold several components, with the turn's hub, its component and the smallest of all.

    Both come with the list: a hub that leads very many lists is no key that one task has to join.
    """
    place = F.col("id").bitwiseXOR(F.lit(turn))
    lists = posts.groupBy("key").agg(
        F.min(place).bitwiseXOR(F.lit(turn)).alias("hub"),
        F.min_by("part", place).alias("hub_part"),
        F.min("part").alias("first_part"),
        F.max("part").alias("last_part"),
    )
    return stored(posts.join(lists.where("first_part < last_part").drop("last_part"), "key"), "posts")


def near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """Per document (doc_id, text): n_shingles, and component_id, the smallest doc_id that links lead to.

    A link joins documents whose shingle sets share ``percent`` of a hundred
    of all their shingles.
    """
    signed = stored(signatures(documents, shingle_words), "signatures")
    filled = signed.where("n_shingles > 0")
    classes = filled.groupBy("set_a", "set_b", "n_shingles").agg(F.min("doc_id").alias("first_id"))
    members = filled.select("doc_id", "set_a", "set_b", "n_shingles").join(classes, ["set_a", "set_b", "n_shingles"])
    members = stored(members.select("doc_id", "first_id"), "classes")
    firsts = signed.join(members.where("doc_id = first_id").select("doc_id"), "doc_id")

    signature = firsts.select("doc_id", "n_shingles", *(f"d{i}" for i in range(_DIGESTS)))
    posts = firsts.select(F.col("doc_id").alias("id"), F.posexplode("keys").alias("nth", "key"), F.col("doc_id").alias("part"))
    links = parts = None
    for turn in HUB_TURNS:
        posts = _undecided(posts, turn)
        spokes = posts.where("part <> hub_part").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct()
        near = (
            spokes.join(signature.alias("x"), F.col("a") == F.col("x.doc_id"))
            .join(signature.alias("y"), F.col("b") == F.col("y.doc_id"))
            .where(_alike(percent))
            .select("a", "b")
        )
        found = _confirmed(near, documents, shingle_words, percent)
        links = stored(found if links is None else links.unionByName(found), "links")
        parts = stored(connected_components(links), "parts")
        placed = posts.select("id", "nth", "key").join(parts, "id", "left")
        posts = placed.select("id", "nth", "key", F.coalesce("component", "id").alias("part"))

    # What the hubs left apart: pairs of which one at least is outside its list's first component.
    posts = _undecided(posts, 0).select(F.col("id").alias("doc_id"), "nth", "key", "part", "first_part")
    crowded = _columns(documents).join(stored(posts.select("doc_id").distinct(), "crowded"), "doc_id")
    sketched = signed.select("doc_id", "n_shingles", "keys").join(_sketches(crowded, shingle_words), "doc_id")
    placed = stored(posts.join(sketched, "doc_id"), "placed")
    outside = placed.where("part <> first_part").alias("x")
    apart = F.col("x.part") != F.col("y.part")
    once = (F.col("y.part") == F.col("y.first_part")) | (F.col("x.doc_id") < F.col("y.doc_id"))
    # A pair that shares several keys is made at the first of them only.
    earlier = F.arrays_overlap(F.slice("x.keys", 1, F.col("x.nth")), F.slice("y.keys", 1, F.col("x.nth")))
    alike = _sizes_alike(percent) & _sketches_alike(percent)
    rest = outside.join(placed.alias("y"), (F.col("x.key") == F.col("y.key")) & apart & once & alike & ~earlier)
    rest = rest.select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"))
    parts = connected_components(links.unionByName(_confirmed(rest, documents, shingle_words, percent)))

    found = members.join(parts.withColumnRenamed("id", "first_id"), "first_id", "left")
    found = found.select("doc_id", F.coalesce("component", "first_id").alias("component_id"))
    return signed.select("doc_id", "n_shingles").join(found, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_one_of_each(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """The documents without those that are near copies of one with a smaller doc_id; all columns stay."""
    found = near_duplicates(documents, shingle_words, percent)
    copies = found.where("component_id <> doc_id").select(F.col("doc_id").alias("_copy"))
    return documents.join(copies, documents["doc_id"] == copies["_copy"], "left_anti")
