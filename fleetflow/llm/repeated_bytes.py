"""Remove every byte of long strings that already occurred earlier in the corpus.

A string of ``LENGTH`` bytes is a repeat if it also starts at an earlier place:
in a document with a smaller id, or earlier in the same document.  All bytes
inside a repeat go.  Matches never cross documents.

Each string has an anchor, the 32 bytes inside it with the smallest hash, so
equal strings have equal anchors.  Neighbouring strings mostly share their
anchor and form a piece.  Pieces are gathered by anchor:

1. A piece that is equal to an earlier one is a repeat as a whole.
2. Of anchors that occur in different pieces the texts are fetched.  They are
   taken in batches in document order.  Every batch gets a suffix array, cut off
   at ``LENGTH`` bytes, which is merge-scanned against an index family for
   strings seen before and then joins the family as a new level; levels of equal
   size merge, so that there are never more than a few.
3. The repeats go back to their documents, which are cut.

Anchors that occur once, most of a corpus, cost a few bytes in the first step
and nothing later.  Null and empty texts, and those shorter than ``LENGTH``,
stay as they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetflow.llm import arrays, packing
from fleetflow.llm.tables import stored

LENGTH = 100
ANCHOR = 32
#: Strings that get a suffix array together.
BATCH_STRINGS = 100_000
_SPAN_TYPES = "docs array<bigint>, starts array<int>, counts array<int>"
_INVERSE = np.uint64(pow(int(arrays._ODD), -1, 2**64))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    return arrays.powers(size), arrays.powers(size, _INVERSE)


def _pieces(raw: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of strings with one anchor: (text, start in it, strings, hash of the anchor, hash of the piece)."""
    strings = np.maximum(np.diff(bounds) - length + 1, 0)
    at = packing.spans(bounds[:-1], strings)
    if not len(at):
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    up, down = _powers(1 << int(len(raw)).bit_length())
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(arrays.BYTE_CODES[raw] * up[: len(raw)], out=sums[1:])
    span = lambda a, b: (sums[b] - sums[a]) * down[a]
    grams = (sums[ANCHOR:] - sums[:-ANCHOR]) * down[: len(raw) - ANCHOR + 1]
    # The smallest hash, and of equal ones the first place.
    key = ((grams * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(32) << np.uint64(32)) | np.arange(len(grams), dtype=np.uint64)
    width, reach = length - ANCHOR + 1, 1
    while 2 * reach <= width:
        key = np.minimum(key[:-reach], key[reach:])
        reach *= 2
    key = np.minimum(key[: len(key) - (width - reach)], key[width - reach :])
    anchor = (key[at] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    owner = np.repeat(np.arange(len(strings)), strings)
    cuts = np.flatnonzero(np.diff(anchor, prepend=-1) | np.diff(owner, prepend=-1))
    count = np.diff(cuts, append=len(at))
    start, anchor, owner = at[cuts], anchor[cuts], owner[cuts]
    whole = arrays.mix(span(start, start + count + length - 1) + count.astype(np.uint64))
    # The anchor's place in the piece counts: equal pieces have it at the same place anyway.
    return owner, start - bounds[owner], count, arrays.mix(grams[anchor]), whole


def _by_group(group: np.ndarray, groups: int, name: str, columns: dict[str, np.ndarray], **same) -> pa.RecordBatch:
    """A row for each group that has entries, with a list for each column."""
    order = np.argsort(group, kind="stable")
    cuts = np.searchsorted(group[order], np.arange(groups + 1))
    used = np.flatnonzero(np.diff(cuts))
    cuts = np.append(cuts[used], len(group))
    arrays_ = [pa.array(used.astype(np.int32)), *(arrays.lists(v[order], cuts) for v in columns.values())]
    return pa.RecordBatch.from_arrays(
        [*arrays_, *(pa.array([v] * len(used), pa.int32()) for v in same.values())], [name, *columns, *same]
    )


def _values(table: pa.Table, *names: str) -> list[np.ndarray]:
    """The lists of each column, joined."""
    return [np.concatenate([c.flatten().to_numpy() for c in table[n].chunks] or [np.zeros(0, np.int64)]) for n in names]


def _anchored(documents: DataFrame, length: int, groups: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.chunks(batches):
            owner, start, count, anchor, whole = _pieces(*arrays.flat(batch.column("text")), length)
            columns = {
                "docs": batch.column("doc_id").to_numpy()[owner],
                "starts": start.astype(np.int32),
                "counts": count.astype(np.int32),
                "anchors": anchor.view(np.int64),
                "wholes": whole.view(np.int64),
            }
            yield _by_group((anchor % np.uint64(groups)).astype(np.int64), groups, "bucket", columns)

    columns = documents.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-1)).alias("doc_id"), "text")
    return columns.mapInArrow(find, f"bucket int, {_SPAN_TYPES}, anchors array<bigint>, wholes array<bigint>")


def _compared(anchored: DataFrame, chunks: int) -> DataFrame:
    """By chunk of documents: pieces that are repeats (bucket is null), and pieces whose text is needed."""

    def compare(bucket: pa.Table) -> pa.Table:
        docs, starts, counts, anchors, wholes = _values(bucket, "docs", "starts", "counts", "anchors", "wholes")
        order = np.lexsort((starts, docs, wholes, anchors))
        docs, starts, counts, anchors, wholes = (x[order] for x in (docs, starts, counts, anchors, wholes))
        new_anchor = np.diff(anchors, prepend=~anchors[:1]) != 0
        new_piece = new_anchor | (np.diff(wholes, prepend=~wholes[:1]) != 0)
        different = np.bincount(np.cumsum(new_anchor) - 1, new_piece)[np.cumsum(new_anchor) - 1]
        out = []
        for kept, wanted in ((~new_piece, None), (new_piece & (different > 1), bucket["bucket"][0].as_py())):
            columns = {"docs": docs[kept], "starts": starts[kept], "counts": counts[kept]}
            out.append(_by_group(packing.chunk_of(docs[kept], chunks), chunks, "chunk", columns, bucket=wanted))
        return pa.Table.from_batches(out)

    return anchored.groupBy("bucket").applyInArrow(compare, f"chunk int, {_SPAN_TYPES}, bucket int")


def _fetched(packs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The texts of the wanted pieces, by bucket."""

    def fetch(chunk: pa.Table, asked: pa.Table) -> pa.Table:
        out = []
        texts = list(packing.unpack(chunk)) if len(asked) else []
        docs = np.concatenate([d for d, _, _ in texts] or [np.zeros(0, np.int64)])
        raw = np.concatenate([r for _, r, _ in texts] or [np.zeros(0, np.uint8)])
        sizes = np.concatenate([np.diff(b) for _, _, b in texts] or [np.zeros(0, np.int64)])
        begin, order = np.cumsum(sizes) - sizes, np.argsort(docs, kind="stable")
        for row in range(len(asked)):
            of, starts, counts = (asked[c][row].values.to_numpy() for c in ("docs", "starts", "counts"))
            first = begin[order[np.searchsorted(docs[order], of)]] + starts
            text = raw[packing.spans(first, counts.astype(np.int64) + length - 1)]
            out.append((asked["bucket"][row].as_py(), of, starts, counts, pa.compress(text.tobytes(), "zstd", asbytes=True)))
        lists = lambda k, t: pa.array([x[k] for x in out], pa.list_(t))
        return pa.table(
            {
                "bucket": pa.array([x[0] for x in out], pa.int32()),
                "docs": lists(1, pa.int64()),
                "starts": lists(2, pa.int32()),
                "counts": lists(3, pa.int32()),
                "texts": pa.array([x[4] for x in out], pa.binary()),
            }
        )

    return packs.groupBy("chunk").cogroup(wanted.groupBy("chunk")).applyInArrow(
        fetch, f"bucket int, {_SPAN_TYPES}, texts binary"
    )


class IndexFamily:
    """Sorted strings in levels that double in size, so that adding and looking up stay cheap."""

    def __init__(self) -> None:
        self.levels: list[np.ndarray] = []

    def add(self, strings: np.ndarray) -> np.ndarray:
        """Take a batch in; tells which of its strings occurred before, in the batch or any level."""
        suffixes, first, at = np.unique(strings, return_index=True, return_inverse=True)
        repeat = np.ones(len(strings), bool)
        repeat[first] = False
        known = np.zeros(len(suffixes), bool)
        for level in self.levels:
            place = np.minimum(np.searchsorted(level, suffixes), len(level) - 1)
            known |= level[place] == suffixes
        if not known.all():
            self.levels.append(suffixes[~known])
        while len(self.levels) > 1 and len(self.levels[-2]) <= len(self.levels[-1]):
            merged = np.concatenate([self.levels.pop(), self.levels.pop()])
            merged.sort(kind="stable")  # both parts are sorted: a merge
            self.levels.append(merged)
        return repeat | known[at]


def _repeats(fetched: DataFrame, length: int, chunks: int) -> DataFrame:
    """By chunk: runs of strings that occur earlier in another piece."""

    def scan(bucket: pa.Table) -> pa.Table:
        docs, starts, counts = _values(bucket, "docs", "starts", "counts")
        sizes = counts.astype(np.int64) + length - 1
        per_row = [int((c.values.to_numpy().astype(np.int64) + length - 1).sum()) for c in bucket["counts"]]
        texts = [pa.decompress(t.as_py(), n, "zstd", asbytes=True) for t, n in zip(bucket["texts"], per_row)]
        raw, begin = np.frombuffer(b"".join(texts), np.uint8), np.cumsum(sizes) - sizes
        windows = np.lib.stride_tricks.sliding_window_view(raw, length)
        order = np.lexsort((starts, docs))
        family, found = IndexFamily(), []
        ends = np.cumsum(counts[order])
        at = 0
        while at < len(order):
            end = max(int(np.searchsorted(ends, (ends[at - 1] if at else 0) + BATCH_STRINGS, side="right")), at + 1)
            piece = order[at:end]
            strings = windows[packing.spans(begin[piece], counts[piece].astype(np.int64))].view(f"V{length}").ravel()
            repeat = family.add(strings.view(f"S{length}"))
            owner = np.repeat(piece, counts[piece])
            place = packing.spans(starts[piece].astype(np.int64), counts[piece].astype(np.int64))[repeat]
            owner = owner[repeat]
            cuts = np.flatnonzero((np.diff(place, prepend=-9) != 1) | (np.diff(owner, prepend=-1) != 0))
            found.append((docs[owner[cuts]], place[cuts].astype(np.int32), np.diff(cuts, append=len(place)).astype(np.int32)))
            at = end
        docs, starts, counts = (np.concatenate(x) for x in zip(*found))
        columns = {"docs": docs, "starts": starts, "counts": counts}
        return pa.Table.from_batches([_by_group(packing.chunk_of(docs, chunks), chunks, "chunk", columns)])

    return fetched.groupBy("bucket").applyInArrow(scan, f"chunk int, {_SPAN_TYPES}")


def without_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per document (doc_id, text): n_bytes, the removed spans (first byte, byte after the last) and the bytes kept."""
    chunks = packing.chunks_for(documents)
    compared = stored(_compared(_anchored(documents, length, chunks), chunks), "pieces")
    packs = packing.packed(documents, chunks)
    fetched = _fetched(packs, compared.where("bucket is not null"), length)
    repeats = compared.where("bucket is null").drop("bucket").unionByName(_repeats(fetched, length, chunks))

    def cut(chunk: pa.Table, repeats: pa.Table) -> pa.Table:
        of, starts, counts = _values(repeats, "docs", "starts", "counts")
        order = np.argsort(of, kind="stable")
        of, starts, ends = of[order], starts[order].astype(np.int64), (starts + counts)[order].astype(np.int64) + length - 1
        out = []
        for docs, raw, bounds in packing.unpack(chunk):
            low, high = np.searchsorted(of, docs), np.searchsorted(of, docs, side="right")
            row = np.repeat(np.arange(len(docs)), high - low)
            span = packing.spans(low, high - low)
            depth = np.zeros(len(raw) + 1, np.int32)
            np.add.at(depth, bounds[row] + starts[span], 1)
            np.add.at(depth, bounds[row] + ends[span], -1)
            gone = np.cumsum(depth[:-1]) > 0
            fresh = np.diff(gone.astype(np.int8), prepend=0) == 1
            edge = bounds[:-1][np.diff(bounds) > 0]
            fresh[edge] = gone[edge]
            last = np.diff(gone.astype(np.int8), append=0) == -1
            edge = bounds[1:][np.diff(bounds) > 0] - 1
            last[edge] = gone[edge]
            first, after = np.flatnonzero(fresh), np.flatnonzero(last) + 1
            runs = np.searchsorted(first, bounds)
            owner = np.repeat(np.arange(len(docs)), np.diff(runs))
            removed = pa.StructArray.from_arrays(
                [pa.array((x - bounds[owner]).astype(np.int32)) for x in (first, after)], ["start", "end"]
            )
            kept = raw[~gone]
            cuts = np.concatenate([[0], np.cumsum(~gone)])[bounds].astype(np.int32)
            text = pa.Array.from_buffers(pa.binary(), len(docs), [None, pa.py_buffer(cuts), pa.py_buffer(kept)])
            out.append(
                pa.RecordBatch.from_arrays(
                    [pa.array(docs), pa.array(np.diff(bounds)), pa.ListArray.from_arrays(pa.array(runs.astype(np.int32)), removed), text],
                    ["doc_id", "n_bytes", "removed", "kept"],
                )
            )
        spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("removed", spans_type), ("kept", pa.binary())])
        return pa.Table.from_batches([b.cast(schema) for b in out], schema)

    return packs.groupBy("chunk").cogroup(repeats.groupBy("chunk")).applyInArrow(
        cut, "doc_id bigint, n_bytes bigint, removed array<struct<start:int,end:int>>, kept binary"
    )
