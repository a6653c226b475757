"""Passages of one document that nearly repeat a passage of an earlier one.

A passage is a run of words at least ``PASSAGE_WORDS`` long; two are near
duplicates if their sets of five-word shingles are similar enough.

For one hash function, the smallest shingle hash of a run decides which runs
can match.  All runs with the same smallest shingle form a compact window: the
stretch around it up to the next smaller hash on either side.  A Cartesian tree
over the hashes gives the windows, and few are long enough to hold a passage.
Windows of different documents with the same smallest shingle are joined, lined
up on it.  Where the windows of ``MIN_AGREEING`` of the ``FUNCTIONS`` hash
functions overlap, the texts of both sides are fetched and compared shingle by
shingle, which gives the passage's exact ends and its similarity.

A window is joined with the earliest one of its smallest shingle and with the
one just before it.  Where more than three windows have that shingle, their texts
around it are compared as well.  Shingles that no other window has cannot match,
so windows that differ only there are one class, and a passage copied into a
million documents is one text.  The classes are compared with each other.  Each is
linked with as many earlier ones as it takes to cover all its passages that have
a near copy, and with one of each family of near copies that it belongs to.
Null, empty and short texts have no passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetflow.llm import arrays, packing
from fleetflow.llm.repeated_bytes import _by_group, _values
from fleetflow.llm.tables import stored

PASSAGE_WORDS = 50
SHINGLE_WORDS = 5
SIMILARITY = 0.8
FUNCTIONS = 4
MIN_AGREEING = 2
#: Words that a passage may have shifted by insertions on one side.
SLACK_WORDS = 16
#: Two passages of n shingles with a share s in common have similarity s / (2 - s).
SHARE = 2 * SIMILARITY / (1 + SIMILARITY)
#: How far matches may lie from a common shift, and the share that must match: loose first, exact copies last.
_ALIGNMENTS = ((SLACK_WORDS, SHARE), (SLACK_WORDS // 4, SHARE), (0, SHARE), (0, 1.0))

_WINDOW_TYPES = "docs array<bigint>, keys array<bigint>, lows array<int>, centres array<int>, highs array<int>"
_LINK_TYPES = "docs array<bigint>, others array<bigint>, functions array<int>, lows array<int>, highs array<int>, shifts array<int>"
#: Windows of one smallest shingle up to which the earliest and the previous one are all there is to compare.
_FEW_WINDOWS = 3
#: Shingles on either side of the smallest one that a shortest passage can reach.
_REACH = PASSAGE_WORDS - SHINGLE_WORDS
_REGIONS = "chunk int, doc_id bigint, low int, high int, other_chunk int, other_id bigint, other_low int, other_high int"
_PASSAGES = (
    "doc_id bigint, start_word int, end_word int, source_id bigint, source_start int, source_end int, similarity double"
)


def compact_windows(hashes: np.ndarray, bounds: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first, smallest, last) place of each window of at least ``least`` hashes inside one text.

    A window is the longest stretch whose smallest hash, the first of equal
    ones, is at its place.
    """
    none = np.zeros(0, np.int64)
    if len(hashes) < least:
        return none, none, none
    # Only a place that is smallest in some stretch of the least length has such a window.
    key, reach = (hashes >> np.uint64(32) << np.uint64(32)) | np.arange(len(hashes), dtype=np.uint64), 1
    values = key
    while 2 * reach <= least:
        key = np.minimum(key[:-reach], key[reach:])
        reach *= 2
    key = np.minimum(key[: len(key) - (least - reach)], key[least - reach :])
    runs = np.maximum(np.diff(bounds) - least + 1, 0)
    smallest = (key[packing.spans(bounds[:-1], runs)] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    places = np.unique(smallest)
    owner = np.searchsorted(bounds, places, side="right") - 1
    lows, highs = bounds[owner].copy(), bounds[owner + 1] - 1
    # Cartesian tree: a node's window ends at the next smaller hash on either side.
    stack: list[int] = []
    at, of, key_at, low, high = places.tolist(), owner.tolist(), values[places].tolist(), lows.tolist(), highs.tolist()
    for i, k in enumerate(key_at):
        while stack and (of[stack[-1]] != of[i] or key_at[stack[-1]] > k):
            top = stack.pop()
            if of[top] == of[i]:
                high[top] = at[i] - 1
        if stack:
            low[i] = at[stack[-1]] + 1
        stack.append(i)
    return np.array(low, np.int64), places, np.array(high, np.int64)


def _windows(documents: DataFrame, groups: int) -> DataFrame:
    least = PASSAGE_WORDS - SHINGLE_WORDS + 1
    factors = _factors()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.chunks(batches):
            docs = batch.column("doc_id").to_numpy()
            hashes, bounds = arrays.shingles(arrays.split_words(batch.column("text")), SHINGLE_WORDS)
            parts = []
            for k, factor in enumerate(factors):
                mixed = arrays.mix(hashes * factor)
                low, centre, high = compact_windows(mixed, bounds, least)
                owner = np.searchsorted(bounds, centre, side="right") - 1
                keys = (mixed[centre] & ~np.uint64(FUNCTIONS - 1)) | np.uint64(k)
                parts.append((docs[owner], keys, *((x - bounds[owner]).astype(np.int32) for x in (low, centre, high))))
            of, keys, low, centre, high = (np.concatenate(x) for x in zip(*parts))
            columns = {"docs": of, "keys": keys.view(np.int64), "lows": low, "centres": centre, "highs": high}
            yield _by_group(((keys >> np.uint64(8)) % np.uint64(groups)).astype(np.int64), groups, "bucket", columns)

    columns = documents.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-1)).alias("doc_id"), "text")
    return columns.mapInArrow(find, f"bucket int, {_WINDOW_TYPES}")


def _factors() -> np.ndarray:
    return arrays.mix(np.arange(1, FUNCTIONS + 1, dtype=np.uint64)) | np.uint64(1)


def _link_columns(mine: tuple[np.ndarray, ...], other: tuple[np.ndarray, ...]) -> dict[str, np.ndarray]:
    """Links between windows (docs, keys, lows, centres, highs): the stretch that both cover."""
    (docs, keys, low, centre, high), (others, _, other_low, other_centre, other_high) = mine, other
    shift = centre - other_centre
    return {
        "docs": docs, "others": others, "functions": (keys & (FUNCTIONS - 1)).astype(np.int32),
        "lows": np.maximum(low, other_low + shift), "highs": np.minimum(high, other_high + shift), "shifts": shift,
    }


def _links(windows: DataFrame, chunks: int) -> DataFrame:
    """Windows of two documents lined up on their smallest shingle, by the later document's chunk.

    Rows marked as crowded hold the windows themselves where more than a few
    have one smallest shingle: ``others`` is its key and ``shifts`` its place.
    """
    least = PASSAGE_WORDS - SHINGLE_WORDS + 1

    def link(bucket: pa.Table) -> pa.Table:
        docs, keys, low, centre, high = _values(bucket, "docs", "keys", "lows", "centres", "highs")
        order = np.lexsort((centre, docs, keys))
        docs, keys, low, centre, high = (x[order] for x in (docs, keys, low, centre, high))
        place = np.arange(len(docs))
        new = np.diff(keys, prepend=~keys[:1]) != 0
        first = np.maximum.accumulate(np.where(new, place, 0))
        fresh = new | (np.diff(docs, prepend=~docs[:1]) != 0)
        before = np.maximum(np.maximum.accumulate(np.where(fresh, place, 0)) - 1, first)  # the last of an earlier document
        mine = np.concatenate([place, place[before != first]])
        other = np.concatenate([first, before[before != first]])
        used = docs[mine] != docs[other]
        windows_ = docs, keys, low, centre, high
        columns = _link_columns(*(tuple(x[rows[used]] for x in windows_) for rows in (mine, other)))
        long = columns["highs"] - columns["lows"] + 1 >= least
        group = np.cumsum(new) - 1
        final = np.append(np.flatnonzero(new)[1:] - 1, len(docs) - 1)[group] if len(docs) else group
        many = (final - first >= _FEW_WINDOWS) & (docs[final] != docs[first])
        crowd = {"docs": docs, "others": keys, "functions": np.zeros(len(docs), np.int32), "lows": low, "highs": high, "shifts": centre}
        parts = []
        for found, kept, crowded in ((columns, long, False), (crowd, many, True)):
            found = {k: v[kept] for k, v in found.items()}
            batch = _by_group(packing.chunk_of(found["docs"], chunks), chunks, "chunk", found)
            parts.append(batch.append_column("crowded", pa.array([crowded] * batch.num_rows, pa.bool_())))
        return pa.Table.from_batches(parts)

    return windows.groupBy("bucket").applyInArrow(link, f"chunk int, {_LINK_TYPES}, crowded boolean")


def _with_surroundings(packs: DataFrame, crowded: DataFrame, groups: int) -> DataFrame:
    """The crowded windows by their smallest shingle, with the shingles around it (0 outside the window)."""
    factors = _factors()

    def fetch(chunk: pa.Table, asked: pa.Table) -> pa.Table:
        docs, keys, low, centre, high = _values(asked, "docs", "others", "lows", "shifts", "highs")
        order = np.lexsort((centre, keys, docs))
        docs, keys, low, centre, high = (x[order] for x in (docs, keys.view(np.uint64), low, centre, high))
        out = []
        for of, raw, bounds in packing.unpack(chunk) if len(docs) else ():
            begin, times = np.searchsorted(docs, of), np.searchsorted(docs, of, side="right") - np.searchsorted(docs, of)
            part = np.flatnonzero(times)
            text = pa.Array.from_buffers(pa.large_binary(), len(of), [None, pa.py_buffer(bounds), pa.py_buffer(raw)])
            hashes, first = arrays.shingles(arrays.split_words(text.take(pa.array(part))), SHINGLE_WORDS)
            rows, owner = packing.spans(begin[part], times[part]), np.repeat(np.arange(len(part)), times[part])
            at = first[owner] + centre[rows]
            inside = at < first[owner + 1]
            rows, owner, at = rows[inside], owner[inside], at[inside]
            # Of several texts with one id, the one that the window is from.
            same = (arrays.mix(hashes[at] * factors[keys[rows] & np.uint64(FUNCTIONS - 1)]) ^ keys[rows]) < FUNCTIONS
            rows, owner, at = rows[same], owner[same], at[same]
            short = (hashes >> np.uint64(33)).astype(np.int32) | 1
            for a in range(0, len(rows), 1 << 14):
                some, start = rows[a : a + (1 << 14)], first[owner[a : a + (1 << 14)]]
                places = at[a : a + (1 << 14), None] + np.arange(-_REACH, _REACH + 1)
                used = (places >= (start + low[some])[:, None]) & (places <= (start + high[some])[:, None])
                around = np.where(used, short[np.clip(places, 0, len(short) - 1)], 0)
                # Where words repeat endlessly every place has such a window: one for each stretch is enough.
                text = (arrays.mix(around.astype(np.uint64)) * arrays.powers(around.shape[1])).sum(axis=1, dtype=np.uint64)
                fresh = np.ones(len(some), bool)
                for x in (owner[a : a + (1 << 14)], keys[some], text, centre[some] // _REACH):
                    fresh[1:] &= x[1:] == x[:-1]
                fresh[1:], fresh[:1] = ~fresh[1:], True
                some, around = some[fresh], around[fresh]
                bucket = ((keys[some] >> np.uint64(8)) % np.uint64(groups)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                some, around = some[order], around[order]
                columns = {"docs": docs, "keys": keys.view(np.int64), "lows": low, "centres": centre, "highs": high}
                batch = _by_group(bucket[order], groups, "bucket", {k: v[some] for k, v in columns.items()})
                cuts = np.append(0, np.cumsum(batch.column("docs").value_lengths().to_numpy())) * around.shape[1]
                out.append(batch.append_column("around", arrays.lists(around.ravel(), cuts)))
        names = ["bucket", "docs", "keys", "lows", "centres", "highs", "around"]
        kinds = [pa.int32(), *(pa.list_(t) for t in (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int32()))]
        return pa.Table.from_batches(out, pa.schema(list(zip(names, kinds))))

    schema = f"bucket int, {_WINDOW_TYPES}, around array<int>"
    return packs.groupBy("chunk").cogroup(crowded.groupBy("chunk")).applyInArrow(fetch, schema)


def crowd_links(docs: np.ndarray, around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (later, earlier) between windows with one smallest shingle, in ascending order of their documents.

    ``around`` has a row for each window: the shingles around the smallest one, 0 for none.
    """
    least, width = PASSAGE_WORDS - SHINGLE_WORDS + 1, around.shape[1]
    enough = int(np.ceil(SHARE * least))
    ids = pa.array(around.reshape(-1)).dictionary_encode().indices.to_numpy().reshape(around.shape)
    ids = np.where(around == 0, np.int32(-1), ids)
    left = np.count_nonzero(ids >= 0)
    while left:
        # Only shingles of several windows can match, and only where enough of them stand together.
        row, place = np.nonzero(ids >= 0)
        of = ids[row, place]
        first, last = (np.zeros(ids.max() + 1, np.int64) for _ in range(2))
        last[of] = row
        first[of[::-1]] = row[::-1]
        ids[row, place] = np.where(first[of] != last[of], of, -1)
        total = np.zeros((len(docs), width + 1), np.int16)
        np.cumsum(ids >= 0, axis=1, out=total[:, 1:])
        fits = np.zeros((len(docs), width + 1), np.int16)
        together = (total[:, least:] - total[:, :-least] >= enough).astype(np.int16)
        fits[:, : width - least + 1] += together
        fits[:, least:] -= together
        ids[np.cumsum(fits, axis=1)[:, :-1] == 0] = -1
        before, left = left, np.count_nonzero(ids >= 0)
        if left == before:
            break
    able = np.flatnonzero((ids >= 0).sum(axis=1) >= enough)
    forms = (arrays.mix((ids[able] + 2).astype(np.uint64)) * arrays.powers(width)).sum(axis=1, dtype=np.uint64)
    _, example, form = np.unique(forms, return_index=True, return_inverse=True)
    order = np.argsort(example)
    heads = able[example[order]]
    form = np.argsort(order)[form]

    # Each shingle's windows, once each and in order, so that those before a window come first.
    keys = ids[heads].astype(np.int64) * len(heads)
    posted = np.unique((keys + np.arange(len(heads))[:, None])[keys >= 0])
    begin, end = np.searchsorted(posted, keys), np.searchsorted(posted, keys + np.arange(len(heads))[:, None])
    posted %= max(len(heads), 1)
    family = np.arange(len(heads))
    linked: list[np.ndarray] = []
    for k, head in enumerate(heads):
        used = np.flatnonzero(ids[head] >= 0)
        times = end[k, used] - begin[k, used]
        there, place = posted[packing.spans(begin[k, used], times)], np.repeat(used, times)
        near = np.flatnonzero(np.bincount(there, minlength=k + 1)[:k] >= enough)
        near = near[docs[heads[near]] != docs[head]]
        if not len(near):
            linked.append(near)
            continue
        number = np.full(k + 1, -1)
        number[near] = np.arange(len(near))
        hit = number[there] >= 0
        found = np.zeros((len(near), width + 1), np.int16)
        found[number[there[hit]], place[hit] + 1] = 1
        found = np.cumsum(found, axis=1, dtype=np.int16)
        similar = found[:, least:] - found[:, :-least] >= enough  # by the start of the passage
        some = similar.any(axis=1)
        near, similar = near[some], similar[some]
        families, chosen = np.unique(family[near], return_index=True)
        chosen, open_ = chosen.tolist(), similar.any(axis=0)
        if len(families):
            family[k] = families[0]
        if len(families) > 1:
            family[:k][np.isin(family[:k], families)] = families[0]
        for c in chosen:
            open_ &= ~similar[c]
        while open_.any():
            chosen.append(int(np.argmax(similar[:, open_].sum(axis=1))))
            open_ &= ~similar[chosen[-1]]
        linked.append(heads[near[chosen]])
    # The others of a class: linked with its first window, or as that one if both are in one document.
    mine, other = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    copies = docs[able] != docs[heads[form]]
    mine.append(able[copies])
    other.append(heads[form[copies]])
    for window, k in zip(able[~copies].tolist(), form[~copies].tolist()):
        mine.append(np.full(len(linked[k]), window))
        other.append(linked[k])
    return np.concatenate(mine), np.concatenate(other)


def _links_in_crowds(windows: DataFrame, chunks: int) -> DataFrame:
    """Links between crowded windows whose texts are similar."""
    least = PASSAGE_WORDS - SHINGLE_WORDS + 1

    def link(bucket: pa.Table) -> pa.Table:
        *windows_, around = _values(bucket, "docs", "keys", "lows", "centres", "highs", "around")
        docs, keys, _, centre, _ = windows_
        around = around.reshape(-1, 2 * _REACH + 1)
        order = np.lexsort((centre, docs, keys))
        cuts = np.flatnonzero(np.diff(keys[order], prepend=~keys[order][:1], append=~keys[order][-1:]))
        mine, other = [], []
        for a, b in zip(cuts[:-1], cuts[1:]):
            group = order[a:b]
            later, earlier = crowd_links(docs[group], around[group])
            mine.append(group[later])
            other.append(group[earlier])
        mine, other = np.concatenate(mine), np.concatenate(other)
        columns = _link_columns(*(tuple(x[rows] for x in windows_) for rows in (mine, other)))
        columns["highs"] = np.maximum(columns["highs"], columns["lows"] + np.int32(least - 1))
        # Their texts agree already, so each counts as much as the functions that have to agree.
        columns = {k: np.tile(v, MIN_AGREEING) for k, v in columns.items()}
        columns["functions"] += np.repeat(np.arange(1, MIN_AGREEING + 1, dtype=np.int32) * FUNCTIONS, len(mine))
        return pa.Table.from_batches([_by_group(packing.chunk_of(columns["docs"], chunks), chunks, "chunk", columns)])

    return windows.groupBy("bucket").applyInArrow(link, f"chunk int, {_LINK_TYPES}")


def _regions(links: DataFrame, chunks: int) -> DataFrame:
    """Where enough hash functions agree on two documents: the stretches of both, in words."""
    least = PASSAGE_WORDS - SHINGLE_WORDS + 1

    def overlap(chunk: pa.Table) -> pa.Table:
        links = _values(chunk, "docs", "others", "functions", "lows", "highs", "shifts")
        crowded = links[2] >= FUNCTIONS
        found, more = (stretches(*(x[kind] for x in links)) for kind in (~crowded, crowded))
        # Stretches from crowds count where the others do not have them already.
        ends: dict[tuple[int, int], list[tuple[int, int]]] = {}
        rows = lambda table: zip(*(table[c].to_pylist() for c in ("doc_id", "other_id", "low", "high")))
        for doc, other, a, b in rows(found):
            ends.setdefault((doc, other), []).append((a, b))
        new = [not any(c <= a and b <= d for c, d in ends.get((doc, other), ())) for doc, other, a, b in rows(more)]
        return pa.concat_tables([found, more.filter(pa.array(new, pa.bool_()))])

    def stretches(
        docs: np.ndarray, others: np.ndarray, functions: np.ndarray, low: np.ndarray, high: np.ndarray, shift: np.ndarray
    ) -> pa.Table:
        # Windows of one function count once where they overlap: each ends before the next begins.
        order = np.lexsort((low, functions, others, docs))
        docs, others, functions, low, high, shift = (x[order].astype(np.int64) for x in (docs, others, functions, low, high, shift))
        next_same = np.zeros(len(docs), bool)
        next_same[:-1] = (docs[1:] == docs[:-1]) & (others[1:] == others[:-1]) & (functions[1:] == functions[:-1])
        stop = np.where(next_same, np.minimum(high, np.roll(low, -1) - 1), high) + 1
        some = stop > low
        docs, others, low, high, stop, shift = (x[some] for x in (docs, others, low, high, stop, shift))
        pair = np.cumsum((np.diff(docs, prepend=-9) != 0) | (np.diff(others, prepend=-9) != 0)) - 1
        events = np.concatenate([low, stop])
        change = np.repeat([1, -1], len(low))
        owner = np.tile(pair, 2)
        order = np.lexsort((-change, events, owner))
        depth = np.cumsum(change[order])
        enough = depth >= MIN_AGREEING
        begins = np.flatnonzero(enough & ~np.concatenate([[False], enough[:-1]]))
        ends = np.flatnonzero(~enough & np.concatenate([[False], enough[:-1]]))
        start, end, owner = events[order][begins], events[order][ends], owner[order][begins]
        long = end - start >= least
        start, end, owner = start[long], end[long], owner[long]
        first = np.searchsorted(pair, owner)
        # The shifts of the windows that touch a region tell where its other side lies.
        least_shift, most_shift = (np.zeros(len(start), np.int64) for _ in range(2))
        last = np.searchsorted(pair, owner, side="right")
        for i, (a, b, s, e) in enumerate(zip(first, last, start, end)):
            near = shift[a:b][(low[a:b] < e) & (high[a:b] >= s)]
            least_shift[i], most_shift[i] = near.min(), near.max()
        # A passage can go on where fewer functions agree.
        start, end = np.maximum(start - PASSAGE_WORDS, 0), end + SHINGLE_WORDS - 1 + PASSAGE_WORDS
        return pa.table(
            {
                "chunk": packing.chunk_of(docs[first], chunks),
                "doc_id": docs[first],
                "low": start.astype(np.int32),
                "high": end.astype(np.int32),
                "other_chunk": packing.chunk_of(others[first], chunks),
                "other_id": others[first],
                "other_low": np.maximum(start - most_shift - SLACK_WORDS, 0).astype(np.int32),
                "other_high": (end - least_shift + SLACK_WORDS).astype(np.int32),
            }
        )

    return links.groupBy("chunk").applyInArrow(overlap, _REGIONS)


def _texts(packs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The text of each wanted stretch of words (region, doc_id, low, high)."""

    def fetch(chunk: pa.Table, asked: pa.Table) -> pa.Table:
        regions, of, low, high = (asked[c].to_numpy() for c in ("region", "doc_id", "low", "high"))
        order = np.argsort(of, kind="stable")
        out: tuple[list, list] = ([], [])
        for docs, raw, bounds in packing.unpack(chunk) if len(asked) else ():
            text = pa.Array.from_buffers(pa.large_binary(), len(docs), [None, pa.py_buffer(bounds), pa.py_buffer(raw)])
            begin, end = np.searchsorted(of[order], docs), np.searchsorted(of[order], docs, side="right")
            part = np.flatnonzero(end > begin)
            words = arrays.split_words(text.take(pa.array(part)))
            offset = np.concatenate([[0], np.cumsum(np.diff(bounds)[part])])
            for i, d in enumerate(part):
                for row in order[begin[d] : end[d]]:
                    a = words.first[i] + low[row]
                    b = min(words.first[i] + high[row], words.first[i + 1])
                    out[0].append(regions[row])
                    move = bounds[d] - offset[i]
                    out[1].append(raw[words.start[a] + move : words.end[b - 1] + move].tobytes() if b > a else b"")
        return pa.table({"region": pa.array(out[0], pa.int64()), "words": pa.array(out[1], pa.binary())})

    return packs.groupBy("chunk").cogroup(wanted.groupBy("chunk")).applyInArrow(fetch, "region bigint, words binary")


def _similar_runs(found: np.ndarray, least: int, share: float = SHARE) -> Iterator[tuple[int, int]]:
    """Longest stretches of which at least ``share`` of the shingles are on the other side."""
    open_parts = [(0, len(found))]
    while open_parts:
        a, b = open_parts.pop()
        if b - a < least:
            continue
        total = np.concatenate([[0.0], np.cumsum(np.where(found[a:b], 1 - share, -share))])
        # From each place, the last one up to which the sum is not below zero.
        highest = np.maximum.accumulate(total[::-1])[::-1]
        reach = np.searchsorted(-highest, 1e-9 - total, side="right") - 1
        start = int(np.argmax(reach - np.arange(len(total))))
        hits = np.flatnonzero(found[a + start : a + int(reach[start])]) + a + start
        if len(hits) and hits[-1] + 1 - hits[0] >= least:
            yield int(hits[0]), int(hits[-1]) + 1
            open_parts += [(a, int(hits[0])), (int(hits[-1]) + 1, b)]


def _similarity(one: np.ndarray, two: np.ndarray) -> float:
    one, two = np.unique(one), np.unique(two)
    common = len(np.intersect1d(one, two, assume_unique=True))
    return common / (len(one) + len(two) - common)


def _matching_runs(
    mine: np.ndarray, theirs: np.ndarray, found: np.ndarray, least: int
) -> Iterator[tuple[int, int, int, int, float]]:
    """Similar stretches of two texts: (first, after the last) shingle of mine and of theirs, similarity."""
    covered = np.zeros(len(mine), bool)
    failed = False
    for a, b in _similar_runs(found, least):
        there = np.flatnonzero(np.isin(theirs, mine[a:b]))
        c, d = int(there[0]), int(there[-1]) + 1
        similarity = _similarity(mine[a:b], theirs[c:d])
        if similarity >= SIMILARITY:
            covered[a:b] = True
            yield a, b, c, d, similarity
        else:
            failed = True
    if failed:
        yield from _aligned_runs(mine, theirs, covered, least)


def _aligned_runs(
    mine: np.ndarray, theirs: np.ndarray, covered: np.ndarray, least: int
) -> Iterator[tuple[int, int, int, int, float]]:
    """Similar stretches outside the covered ones, found by the shift between the two texts.

    What is one stretch in mine can come from several places in theirs, and its
    shingles can stand elsewhere as well.  So each shift with enough matches is
    looked at on its own.
    """
    order = np.argsort(theirs, kind="stable")
    begin, end = (np.searchsorted(theirs[order], mine, side=x) for x in ("left", "right"))
    span = len(theirs) + 1
    keys = np.searchsorted(theirs[order], theirs[order]) * span + order  # by shingle, then place

    def shifts(used: np.ndarray) -> np.ndarray:
        """How many matches of the used places have each shift (counted from -len(theirs))."""
        counts = np.zeros(len(mine) + len(theirs), np.int64)
        places = np.flatnonzero(used & (end > begin))
        steps = np.cumsum(end[places] - begin[places]) >> 20  # a repeated shingle has many matches: some at a time
        for part in np.split(places, np.flatnonzero(np.diff(steps)) + 1):
            times = end[part] - begin[part]
            there = order[packing.spans(begin[part], times)]
            counts += np.bincount(np.repeat(part, times) - there + len(theirs), minlength=len(counts))
        return counts

    matches = shifts(np.ones(len(mine), bool))
    total = np.concatenate([[0], np.cumsum(matches)])
    at = np.arange(len(matches))
    around = total[np.minimum(at + SLACK_WORDS + 1, len(matches))] - total[np.maximum(at - SLACK_WORDS, 0)]
    untried = (matches > 0) & (around >= SIMILARITY * least)
    fresh = shifts(~covered) > 0
    while (untried & fresh).any():
        best = int(np.argmax(np.where(untried & fresh, matches, 0)))
        untried[best] = False
        # The match of each shingle that is nearest to this shift.
        wanted = np.arange(len(mine)) - (best - len(theirs))
        after = np.searchsorted(keys, begin * span + np.clip(wanted, 0, len(theirs)))
        after, before = np.clip(after, begin, np.maximum(end - 1, begin)), np.clip(after - 1, begin, np.maximum(end - 1, begin))
        after, before = (order[np.minimum(x, len(order) - 1)] for x in (after, before))
        there = np.where(np.abs(after - wanted) <= np.abs(before - wanted), after, before)
        away = np.where(end > begin, np.abs(there - wanted), span)
        done, more = np.zeros(len(mine), bool), False
        for width, share in _ALIGNMENTS:
            near = (away <= width) & ~done
            for a, b in _similar_runs(near, least, share):
                if covered[a:b].all():
                    continue
                facing = there[a:b][near[a:b]]
                c, d = int(facing.min()), int(facing.max()) + 1
                similarity = _similarity(mine[a:b], theirs[c:d])
                if similarity >= SIMILARITY:
                    done[a:b] = covered[a:b] = more = True
                    yield a, b, c, d, similarity
        if more:
            fresh = shifts(~covered) > 0


def _verified(pairs: DataFrame) -> DataFrame:
    least = PASSAGE_WORDS - SHINGLE_WORDS + 1

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in _PASSAGES.split(", ")]
        kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.float64()]
        for batch in arrays.chunks(batches, "words"):
            mine, bounds = arrays.shingles(arrays.split_words(batch.column("words")), SHINGLE_WORDS)
            other, other_bounds = arrays.shingles(arrays.split_words(batch.column("other_words")), SHINGLE_WORDS)
            row = lambda b: arrays.mix(np.repeat(np.arange(len(b) - 1, dtype=np.uint64), np.diff(b)))
            found = np.isin(mine + row(bounds), other + row(other_bounds))
            doc, low, source, source_low = (batch.column(c).to_numpy() for c in ("doc_id", "low", "other_id", "other_low"))
            out = []
            for i in np.flatnonzero(np.add.reduceat(np.append(found, False), bounds[:-1]) * (np.diff(bounds) > 0) >= 0.8 * least):
                here, there = mine[bounds[i] : bounds[i + 1]], other[other_bounds[i] : other_bounds[i + 1]]
                for a, b, c, d, similarity in _matching_runs(here, there, found[bounds[i] : bounds[i + 1]], least):
                    more = SHINGLE_WORDS - 1
                    out.append((doc[i], low[i] + a, low[i] + b + more, source[i], source_low[i] + c, source_low[i] + d + more, similarity))
            columns = list(zip(*out)) or [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return pairs.mapInArrow(verify, _PASSAGES)


def repeated_passages(documents: DataFrame) -> DataFrame:
    """Passages (doc_id, start_word, end_word) that nearly repeat one of a document with a smaller id.

    ``source_id``, ``source_start`` and ``source_end`` say where the earlier
    passage is; one passage can have several sources.
    """
    chunks = packing.chunks_for(documents)
    links = stored(_links(_windows(documents, chunks), chunks), "passage-links")
    crowded = _with_surroundings(packing.packed(documents, chunks), links.where("crowded"), chunks)
    links = links.where("not crowded").drop("crowded").unionByName(_links_in_crowds(crowded, chunks))
    regions = _regions(links, chunks)
    regions = stored(regions.withColumn("region", F.monotonically_increasing_id()), "regions")
    other = regions.select("region", *(F.col(f"other_{c}").alias(c) for c in ("chunk", "id", "low", "high")))
    other = other.withColumnRenamed("id", "doc_id").withColumn("region", -F.col("region") - 1)
    wanted = regions.select("region", "chunk", "doc_id", "low", "high").unionByName(other)
    texts = stored(_texts(packing.packed(documents, chunks), wanted), "passage-texts")
    theirs = texts.where("region < 0").select((-F.col("region") - 1).alias("region"), F.col("words").alias("other_words"))
    pairs = regions.join(texts.where("region >= 0"), "region").join(theirs, "region")
    return _verified(pairs.select("doc_id", "low", "words", "other_id", "other_low", "other_words")).distinct()


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """The documents with those passages cut from ``text``; all rows and columns stay."""
    spans = repeated_passages(documents).groupBy("doc_id").agg(
        F.array_sort(F.collect_set(F.struct("start_word", "end_word"))).alias("_spans")
    )
    joined = documents.join(spans.withColumnRenamed("doc_id", "_doc"), documents["doc_id"] == F.col("_doc"), "left").drop("_doc")
    names = documents.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.chunks(batches):
            spans = batch.column("_spans")
            rows = np.flatnonzero(spans.is_valid().to_numpy(zero_copy_only=False))
            texts = batch.column("text")
            if len(rows):
                whole = texts.to_pylist()
                words = arrays.split_words(texts.take(pa.array(rows)))
                begin = np.concatenate([[0], np.cumsum([len(whole[r].encode()) for r in rows])])
                for i, r in enumerate(rows):
                    raw, kept, at = whole[r].encode(), [], 0
                    for span in spans[int(r)].as_py():
                        a = int(words.start[words.first[i] + span["start_word"]] - begin[i])
                        b = int(words.end[words.first[i] + span["end_word"] - 1] - begin[i])
                        kept.append(raw[at : max(a, at)])
                        at = max(at, b)
                    whole[r] = b"".join([*kept, raw[at:]]).decode()
                texts = pa.array(whole, pa.string())
            columns = [texts if c == "text" else batch.column(c) for c in names]
            yield pa.RecordBatch.from_arrays(columns, names)

    return joined.select(*names, "_spans").mapInArrow(cut, documents.schema)
