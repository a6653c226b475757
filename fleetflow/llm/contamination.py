"""Find passages of benchmark items in training documents with a positional inverted index.

``positional_index`` turns documents into segments, each a small inverted
index of its own: the distinct terms, and for each term the places where it
occurs.  The index can be stored and searched again.  ``search`` sends a block
of benchmark windows to every segment.  There a window starts from the places
of its rarest term and is intersected, term by term, with the places of the
others shifted by their offset in the window, so most windows end after one or
two lookups.  Documents are never shuffled, however often a term occurs.

A text that is null, empty or without words has no terms: as a document it is
returned without matches, as an item it matches nothing.  Repeated documents
are searched each on its own; repeated item ids count as one item.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetflow.llm import arrays
from fleetflow.llm.tables import stored

WINDOW_WORDS = 10
#: Bytes of benchmark text that are sent to the executors at a time.
BLOCK_BYTES = 8 << 20

INDEX_SCHEMA = "docs array<bigint>, first array<int>, terms array<bigint>, counts array<int>, places array<int>"
MATCH_SCHEMA = "doc_id bigint, n_words bigint, matches array<struct<start:int,end:int,item_id:string,exact:boolean>>"


def positional_index(documents: DataFrame) -> DataFrame:
    """Segments with the places of every word of every document (doc_id, text)."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.chunks(batches):
            words = arrays.split_words(batch.column("text"), arrays.ALPHANUMERIC)
            places = np.argsort(words.hashes, kind="stable").astype(np.int32)
            terms, counts = np.unique(words.hashes, return_counts=True)
            one = lambda x: arrays.lists(x, np.array([0, len(x)]))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column("doc_id")),
                    one(words.first.astype(np.int32)),
                    one(terms.view(np.int64)),
                    one(counts.astype(np.int32)),
                    one(places),
                ],
                ["docs", "first", "terms", "counts", "places"],
            )

    columns = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return columns.mapInArrow(build, INDEX_SCHEMA)


class _Windows:
    """Windows of a block of items: a row of term hashes each, shorter ones filled up."""

    def __init__(self, ids: list[str], texts: list[str], size: int):
        words = arrays.split_words(pa.array(texts, pa.string()), arrays.ALPHANUMERIC)
        windows = np.where(words.counts >= size, words.counts - size + 1, np.minimum(words.counts, 1))
        self.ids = ids
        self.item = np.repeat(np.arange(len(ids)), windows)
        begin = np.cumsum(windows) - windows
        start = words.first[:-1][self.item] + np.arange(windows.sum()) - begin[self.item]
        self.length = np.minimum(words.counts[self.item], size)
        place = np.minimum(start[:, None] + np.arange(size), max(len(words.hashes) - 1, 0))
        self.terms = words.hashes[place] if len(words.hashes) else np.zeros((0, size), np.uint64)


def _occurrences(segment: dict, windows: _Windows, slop: int) -> tuple[np.ndarray, ...]:
    """(window, first place, last place, exact) of each occurrence in a segment."""
    terms, counts, places = (segment[k] for k in ("terms", "counts", "places"))
    none = tuple(np.zeros(0, np.int64) for _ in range(4))
    if not len(terms) or not len(windows.terms):
        return none
    width = windows.terms.shape[1]
    used = np.arange(width) < windows.length[:, None]
    at = np.minimum(np.searchsorted(terms, windows.terms), len(terms) - 1)
    known = terms[at] == windows.terms
    alive = np.flatnonzero((known | ~used).all(axis=1))
    at, used = at[alive], used[alive]
    often = np.where(used, counts[at], np.iinfo(np.int32).max)
    order = np.argsort(often, axis=1, kind="stable")  # rarest term first, filling last
    begins = np.cumsum(counts) - counts
    span = len(places) + 2 * (slop + width) + 1
    keys = np.repeat(np.arange(len(terms)), counts) * span + places  # sorted by term, then place

    # Every place of the rarest term proposes one occurrence of its window.
    rarest = order[:, 0]
    lead = at[np.arange(len(alive)), rarest]
    row = np.repeat(np.arange(len(alive)), counts[lead])
    nth = np.arange(len(row)) - np.repeat(np.cumsum(counts[lead]) - counts[lead], counts[lead])
    anchor = places[begins[lead[row]] + nth].astype(np.int64)
    low, high, exact = anchor.copy(), anchor.copy(), np.ones(len(row), bool)
    for k in range(1, width):
        offset = order[row, k]
        wanted = anchor + offset - rarest[row]
        active = used[row, offset]
        base = at[row, offset] * span
        hit = np.minimum(np.searchsorted(keys, base + np.maximum(wanted - slop, 0)), len(keys) - 1)
        found = keys[hit] - base
        near = (keys[hit] >= base) & (found <= wanted + slop) & (found >= wanted - slop)
        if slop:
            there = np.minimum(np.searchsorted(keys, base + np.maximum(wanted, 0)), len(keys) - 1)
            precise = keys[there] == base + wanted
            found = np.where(precise, wanted, found)
            exact &= precise | ~active
        low = np.where(active & near, np.minimum(low, found), low)
        high = np.where(active & near, np.maximum(high, found), high)
        keep = near | ~active
        row, anchor, low, high, exact = (x[keep] for x in (row, anchor, low, high, exact))
    owner = np.searchsorted(segment["first"], low, side="right")
    same = owner == np.searchsorted(segment["first"], high, side="right")  # not across documents
    return alive[row[same]], low[same], high[same], exact[same]


def _search_block(index: DataFrame, ids: list[str], texts: list[str], size: int, slop: int) -> DataFrame:
    sent = index.sparkSession.sparkContext.broadcast((ids, texts))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = _Windows(*sent.value, size)
        names = np.array([*windows.ids, ""], object)
        for batch in batches:
            for i in range(batch.num_rows):
                row = {k: batch.column(k)[i].values for k in batch.schema.names if k != "segment"}
                segment = {k: row[k].to_numpy(zero_copy_only=False) for k in ("first", "terms", "counts", "places")}
                segment["terms"] = segment["terms"].view(np.uint64)
                first = segment["first"]
                window, low, high, exact = _occurrences(segment, windows, slop)
                owner = np.searchsorted(first, low, side="right") - 1
                order = np.lexsort((high, low, owner))
                window, low, high, exact, owner = (x[order] for x in (window, low, high, exact, owner))
                matches = pa.StructArray.from_arrays(
                    [
                        pa.array((low - first[owner]).astype(np.int32)),
                        pa.array((high - first[owner] + 1).astype(np.int32)),
                        pa.array(names[windows.item[window]] if len(window) else [], pa.string()),
                        pa.array(exact.astype(bool)),
                    ],
                    ["start", "end", "item_id", "exact"],
                )
                bounds = np.searchsorted(owner, np.arange(len(first))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([batch.column("segment")[i].as_py()] * (len(first) - 1), pa.int64()),
                        pa.array(np.arange(len(first) - 1, dtype=np.int32)),
                        row["docs"],
                        pa.array(np.diff(first).astype(np.int64)),
                        pa.ListArray.from_arrays(pa.array(bounds), matches),
                    ],
                    ["segment", "nth", "doc_id", "n_words", "matches"],
                )

    return index.mapInArrow(look_up, f"segment bigint, nth int, {MATCH_SCHEMA}")


def search(
    index: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS, slop: int = 0, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """All occurrences of the items' windows in every indexed document.

    A window is ``window_words`` consecutive words of an item; a shorter item
    is one window.  With ``slop`` above 0 each word may stand that many places
    away from where the phrase has it; ``exact`` tells phrase matches from
    such proximity matches.  Returns a row per document: doc_id, n_words and
    matches (first word, word after the last, item_id, exact).

    The items are sent to the executors in blocks of about ``block_bytes``;
    each block passes over the index once.  With several blocks the index is
    stored first, so that a document is the same row in every pass.
    """
    items = items.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / block_bytes))
    if blocks == 1:
        index = index.withColumn("segment", F.lit(0).cast("bigint"))
    else:
        index = stored(index.withColumn("segment", F.monotonically_increasing_id()), "index")
    found = None
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        part = _search_block(index, [r[0] for r in rows], [r[1] for r in rows], window_words, slop)
        found = part if found is None else found.unionByName(part)
    if blocks == 1:
        return found.drop("segment", "nth")
    joined = found.groupBy("segment", "nth", "doc_id", "n_words").agg(F.flatten(F.collect_list("matches")).alias("matches"))
    return joined.select("doc_id", "n_words", F.array_sort("matches").alias("matches"))


def covered(matches: Column) -> Column:
    """Number of words inside any match; the matches are sorted by their start."""
    step = lambda so_far, m: F.struct(
        (so_far["n"] + F.greatest(m["end"] - F.greatest(m["start"], so_far["reach"]), F.lit(0))).cast("bigint").alias("n"),
        F.greatest(so_far["reach"], m["end"]).alias("reach"),
    )
    zero = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).alias("reach"))
    return F.aggregate(matches, zero, step, lambda x: x["n"])


def contamination_report(documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Per document: its words, those inside a benchmark window, and the items they come from."""
    found = search(positional_index(documents), benchmark, window_words)
    items = F.array_sort(F.array_distinct(F.filter(F.col("matches")["item_id"], lambda x: x.isNotNull())))
    return found.select(
        "doc_id", "n_words", covered(F.col("matches")).alias("n_hit"), items.alias("items"), "matches"
    )


def remove_contamination(documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """The documents without those that hold a benchmark window; all columns stay."""
    found = contamination_report(documents, benchmark, window_words)
    hit = found.where("n_hit > 0").select(F.col("doc_id").alias("_hit")).distinct()
    return documents.join(hit, documents["doc_id"] == hit["_hit"], "left_anti")
