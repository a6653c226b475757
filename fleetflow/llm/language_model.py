"""Scores texts with a probabilistic suffix tree over words.

A state of the tree is a context: the word before, or the two words before.
A context is kept when it is frequent enough and its next words differ
measurably from those of its shorter suffix.  Each word of a text is predicted
by the longest kept context that it follows.  Distributions are smoothed with
that of the shorter suffix, down to the single words, where words never seen
in training share the mass that words seen once suggest.

The tree has all words and grows with the corpus, so it is never gathered in one
place.  Texts are dealt into chunks of bounded size; each chunk asks for the
counts of its own words and gets them back beside its texts.  Then it asks for
the words in their contexts, shorter contexts first: it sends what it counted and
the probabilities from the shorter suffix, and gets back the counts of all chunks.
Texts and numbers travel compressed.

Tokens are the lower-cased (A-Z) words of a text and one end token; a null or
empty text has only the end.  Repeated texts count and are scored each time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetflow.llm import arrays, packing
from fleetflow.llm.tables import stored

#: Text of the documents that are scored together.
CHUNK_TEXT_BYTES = packing.CHUNK_TEXT_BYTES
#: Occurrences in training from which on a context is looked at.
CONTEXT_COUNT = 2
DEPTHS = (1, 2)
#: A context is kept if its next words diverge this much (nats a word) from its suffix's.
MIN_DIVERGENCE = 0.02
#: Weight of the shorter suffix in a context's distribution, in tokens.
SMOOTHING = 20.0

#: Bytes that tell the contexts of one bucket apart, and the tokens after one context.
_CONTEXT_BYTES, _PAIR_BYTES = 6, 5

END, START = np.uint64(1), np.uint64(2)  # stand for a text's end and start among the hashes of words
_PACKS = "chunk int, docs array<bigint>, learn array<boolean>, sizes array<int>, texts binary"
#: ``n`` numbers each, in the order in which the chunk asked; ``sizes`` are those of the contexts, 0 if not kept.
_ANSWERS = "chunk int, depth int, bucket int, n int, counts binary, sizes binary"
_SCORES = "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens with an end after each text, and the texts' bounds."""
    words = arrays.split_words(texts)
    hashes = np.insert(words.hashes, words.first[1:], END)
    return hashes, words.first + np.arange(len(words.first))


def squeezed(values: np.ndarray, cuts: np.ndarray, width: int = 8) -> pa.Array:
    """The numbers between every two cuts, compressed: first all their lowest bytes, then the next up to ``width``."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize)[:, :width]
    return pa.array([pa.compress(planes[a:b].T.tobytes(), "zstd", asbytes=True) for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())


def expanded(rows: pa.Table, name: str, dtype: type = np.int64, width: int = 8) -> np.ndarray:
    """All numbers of a column of squeezed ones; ``n`` says how many each row has."""
    sizes = rows["n"].to_numpy()
    out, at = np.zeros((int(sizes.sum()), np.dtype(dtype).itemsize), np.uint8), 0
    width = min(width, out.shape[1])
    for n, packed in zip(sizes.tolist(), rows[name]):
        if n:
            raw = pa.decompress(packed.as_py(), n * width, "zstd", asbytes=True)
            out[at : at + n, :width] = np.frombuffer(raw, np.uint8).reshape(width, n).T
            at += n
    return out.view(dtype).ravel()


def _packed(texts: DataFrame, chunks: int) -> DataFrame:
    """Rows of many documents each, by chunk, with compressed texts."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.chunks(batches, size=packing.CHUNK_TEXT_BYTES):
            chunk = packing.chunk_of(batch.column("doc_id").fill_null(-1).to_numpy(), chunks)
            order = np.argsort(chunk, kind="stable")
            cuts = np.flatnonzero(np.diff(chunk[order], prepend=-1, append=-1))
            batch = batch.take(pa.array(order))
            raw, bounds = arrays.flat(batch.column("text"))
            packs = [pa.compress(raw[bounds[a] : bounds[b]].tobytes(), "zstd", asbytes=True) for a, b in zip(cuts[:-1], cuts[1:])]
            lists = [batch.column("doc_id"), batch.column("learn"), pa.array(np.diff(bounds).astype(np.int32))]
            lists = [pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), x) for x in lists]
            columns = [pa.array(chunk[order][cuts[:-1]]), *lists, pa.array(packs, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["chunk", "docs", "learn", "sizes", "texts"])

    return texts.mapInArrow(pack, _PACKS)


def _unpacked(packs: pa.Table) -> Iterator[pa.RecordBatch]:
    """The documents (doc_id, learn, text) of a chunk, some at a time."""
    for docs, learn, sizes, packed in zip(*(packs[c] for c in ("docs", "learn", "sizes", "texts"))):
        bounds = np.concatenate([[0], np.cumsum(sizes.values.to_numpy(), dtype=np.int64)])
        raw = pa.py_buffer(pa.decompress(packed.as_py(), int(bounds[-1]), "zstd", asbytes=True))
        texts = pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(bounds), raw])
        yield from arrays.chunks([pa.RecordBatch.from_arrays([docs.values, learn.values, texts], ["doc_id", "learn", "text"])])


def _by_bucket(words: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of ascending words by bucket, and the buckets' bounds in it."""
    bucket = (words % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    return order, np.searchsorted(bucket[order], np.arange(buckets + 1))


def _chunk_words(packs: DataFrame, buckets: int) -> DataFrame:
    """For each chunk and bucket of hashes: the chunk's different words and their training counts."""

    def count(chunk: pa.Table) -> pa.Table:
        seen, used = [], []
        for batch in _unpacked(chunk):
            hashes, bounds = _tokens(batch.column("text"))
            learn = np.asarray(batch.column("learn").to_numpy(zero_copy_only=False), bool)
            seen.append(hashes)
            used.append(np.repeat(learn, np.diff(bounds)))
        words, at = np.unique(np.concatenate(seen), return_inverse=True)
        counts = np.bincount(at, np.concatenate(used), minlength=len(words)).astype(np.int64)
        order, bounds = _by_bucket(words, buckets)
        return pa.table(
            {
                "chunk": pa.array(np.full(buckets, chunk["chunk"][0].as_py(), np.int32)),
                "bucket": pa.array(np.arange(buckets, dtype=np.int32)),
                "n": pa.array(np.diff(bounds).astype(np.int32)),
                "words": squeezed(words[order], bounds),
                "counts": squeezed(counts[order], bounds),
            }
        )

    return packs.groupBy("chunk").applyInArrow(count, "chunk int, bucket int, n int, words binary, counts binary")


def _counts(chunk_words: DataFrame) -> DataFrame:
    """Back to each chunk: its words' counts in all chunks.

    Each bucket adds a row without a chunk that holds its sums.
    """

    def add_up(bucket: pa.Table) -> pa.Table:
        words, at = np.unique(expanded(bucket, "words", np.uint64), return_inverse=True)
        total = np.bincount(at, expanded(bucket, "counts"), minlength=len(words)).astype(np.int64)
        cuts = np.concatenate([[0], np.cumsum(bucket["n"].to_numpy())])
        rows = len(bucket) + 1
        sums = [pa.array([None] * len(bucket) + [int(x)], pa.int64()) for x in (total.sum(), (total > 0).sum(), (total == 1).sum())]
        return pa.table(
            {
                "chunk": pa.array([*bucket["chunk"].to_pylist(), None], pa.int32()),
                "depth": pa.array(np.zeros(rows, np.int32)),
                "bucket": pa.array(np.full(rows, bucket["bucket"][0].as_py(), np.int32)),
                "n": pa.array([*bucket["n"].to_pylist(), 0], pa.int32()),
                "counts": squeezed(total[at], np.append(cuts, cuts[-1])),
                "sizes": pa.nulls(rows, pa.binary()),
                **dict(zip(("tokens", "types", "singles"), sums)),
            }
        )

    schema = f"{_ANSWERS}, tokens bigint, types bigint, singles bigint"
    return chunk_words.groupBy("bucket").applyInArrow(add_up, schema)


def _different(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different values, the first place of each, and which of them stands at every place."""
    found, at = np.unique(values, return_inverse=True)  # asking for places as well would take a slower sort
    first = np.empty(len(found), np.int64)
    first[at[::-1]] = np.arange(len(values) - 1, -1, -1)
    return found, first, at


class _Texts:
    """The texts of a chunk and what the answers so far say about each of their tokens.

    ``logs`` are natural logs of the tokens' probabilities, ``seen`` says how
    often a token follows its context in training.
    """

    def __init__(self, chunk: pa.Table, found: pa.Table, buckets: int, tokens: int, unseen: float, answered: int):
        parts = list(_unpacked(chunk))
        split = [_tokens(b.column("text")) for b in parts]
        self.docs = pa.chunked_array([b.column("doc_id") for b in parts], pa.int64())
        self.hashes = np.concatenate([h for h, _ in split] or [np.zeros(0, np.uint64)])
        self.sizes = np.concatenate([np.diff(b) for _, b in split] or [np.zeros(0, np.int64)])
        self.begins = np.cumsum(self.sizes) - self.sizes
        learn = [np.asarray(b.column("learn").to_numpy(zero_copy_only=False), bool) for b in parts]
        self.learn = np.repeat(np.concatenate(learn or [np.zeros(0, bool)]), self.sizes)
        self.buckets = buckets
        found = found.sort_by([("depth", "ascending"), ("bucket", "ascending")]).combine_chunks()
        depth = found["depth"].to_numpy()
        words, at = np.unique(self.hashes, return_inverse=True)
        count = np.zeros(len(words), np.int64)
        count[_by_bucket(words, buckets)[0]] = expanded(found.filter(pa.array(depth == 0)), "counts")
        self.counts = self.seen = count[at]
        self.logs = np.log(np.where(self.seen > 0, (1 - unseen) * self.seen / max(tokens, 1), unseen))
        self.contexts = np.full(len(self.hashes), START)
        self._go_deeper(1)
        for d in DEPTHS[:answered]:
            rows, place = found.filter(pa.array(depth == d)), np.empty_like(self.order)
            place[self.order] = np.arange(len(place))
            back = place[self.pair]
            logs, seen = self.logs.copy(), np.zeros(len(self.logs), np.int64)
            seen[self.used] = expanded(rows, "counts")[back]
            before = logs[self.used].astype(np.float32).astype(float)  # as sent with the question
            logs[self.used] = _smoothed(seen[self.used], expanded(rows, "sizes")[back], before).astype(np.float32)
            self.logs, self.seen = logs, seen
            if d < DEPTHS[-1]:
                self._go_deeper(d + 1)

    def _go_deeper(self, depth: int) -> None:
        """Take one word more into the contexts, and list the different pairs of a context and a token."""
        often = np.roll(self.seen, 1)
        longer = np.roll(arrays.mix(self.contexts * np.uint64(depth > 1) + arrays.mix(self.hashes)), 1)
        # Every text has a start, but nothing before it.
        often[self.begins] = CONTEXT_COUNT if depth == 1 else 0
        longer[self.begins] = START
        self.contexts = longer
        self.used = np.flatnonzero(often >= CONTEXT_COUNT)
        pairs = arrays.mix(longer[self.used] + arrays.mix(self.hashes[self.used] ^ np.uint64(depth << 8)))
        self.pairs, self.example, self.pair = _different(pairs)
        context = longer[self.used][self.example]
        self.bucket = (context % np.uint64(self.buckets)).astype(np.int32)
        # By bucket, then context: equal contexts side by side take little space.
        bits = np.uint64(int(self.buckets).bit_length())
        self.order = np.argsort(self.bucket.astype(np.uint64) << (np.uint64(64) - bits) | context >> bits, kind="stable")


def _smoothed(n: np.ndarray, size: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Natural logs of the probabilities of tokens seen ``n`` times in contexts of a size, 0 for the shorter suffix alone."""
    whole = size + SMOOTHING
    return np.where(size > 0, np.log(n / whole + SMOOTHING / whole * np.exp(before)), before)


def _in_context(asked: DataFrame, depth: int) -> DataFrame:
    """Back to each chunk: counts of its pairs of a context and a token, and the sizes of the contexts that are kept."""

    def add_up(bucket: pa.Table) -> pa.Table:
        contexts = expanded(bucket, "contexts", np.uint64, _CONTEXT_BYTES)
        pairs = arrays.mix(arrays.mix(contexts) + expanded(bucket, "pairs", np.uint64, _PAIR_BYTES))
        cuts = np.concatenate([[0], np.cumsum(bucket["n"].to_numpy())])
        _, example, pair = _different(pairs)
        _, context = np.unique(contexts[example], return_inverse=True)
        n, before = np.bincount(pair, expanded(bucket, "counts", np.int32)), expanded(bucket, "logs", np.float32)[example].astype(float)
        size = np.bincount(context, n)
        divergence = np.bincount(context, n * (_smoothed(n, size[context], before) - before)) / np.maximum(size, 1)
        kept = (divergence >= MIN_DIVERGENCE) & (size >= CONTEXT_COUNT)
        return pa.table(
            {
                "chunk": bucket["chunk"],
                "depth": pa.array(np.full(len(bucket), depth, np.int32)),
                "bucket": bucket["bucket"],
                "n": bucket["n"],
                "counts": squeezed(n[pair].astype(np.int64), cuts),
                "sizes": squeezed(np.where(kept, size, 0)[context][pair].astype(np.int64), cuts),
            }
        )

    return asked.groupBy("bucket").applyInArrow(add_up, _ANSWERS)


def score_texts(documents: DataFrame, learn: Column) -> DataFrame:
    """Learn from the documents (doc_id, text) where ``learn`` is true and score all of them.

    Returns per document: n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (log10 probability from add-one word counts
    alone) and score (log10 probability from the suffix tree).  Unseen words
    are one outcome in both.
    """
    texts = documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), "text", F.coalesce(learn, F.lit(False)).alias("learn")
    )
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = math.ceil(size / CHUNK_TEXT_BYTES) + 1
    packs = stored(_packed(texts, chunks), "packed-texts", by="chunk", parts=chunks)
    counts = stored(_counts(_chunk_words(packs, chunks)), "word-counts")
    sums = counts.where("chunk is null")
    tokens, types, singles = (int(x or 0) for x in sums.agg(F.sum("tokens"), F.sum("types"), F.sum("singles")).first())
    unseen = (singles + 1) / (tokens + 2)

    def ask(chunk: pa.Table, found: pa.Table) -> pa.Table:
        texts = _Texts(chunk, found, chunks, tokens, unseen, depth - 1)
        order, example = texts.order, texts.used[texts.example]
        counts = np.bincount(texts.pair, texts.learn[texts.used], minlength=len(order)).astype(np.int32)
        buckets, cuts = np.unique(texts.bucket[order], return_index=True)
        cuts = np.append(cuts, len(order))
        number = chunk["chunk"][0].as_py() if len(chunk) else 0
        return pa.table(
            {
                "chunk": pa.array(np.full(len(buckets), number, np.int32)),
                "bucket": pa.array(buckets.astype(np.int32)),
                "n": pa.array(np.diff(cuts).astype(np.int32)),
                "contexts": squeezed(texts.contexts[example][order], cuts, _CONTEXT_BYTES),
                "pairs": squeezed(texts.pairs[order], cuts, _PAIR_BYTES),
                "counts": squeezed(counts[order], cuts),
                "logs": squeezed(texts.logs[example][order].astype(np.float32), cuts),
            }
        )

    def score(chunk: pa.Table, found: pa.Table) -> pa.Table:
        texts = _Texts(chunk, found, chunks, tokens, unseen, len(DEPTHS))
        sums = lambda x: np.add.reduceat(x, texts.begins) if len(texts.begins) else x
        return pa.table(
            {
                "doc_id": texts.docs,
                "n_tokens": texts.sizes,
                "n_known": sums((texts.counts > 0).astype(np.int64)),
                "base_score": sums(np.log10((texts.counts + 1) / (tokens + types + 1))),
                "score": sums(texts.logs) / math.log(10),
            }
        )

    answers = counts.where("chunk is not null").drop("tokens", "types", "singles")
    schema = "chunk int, bucket int, n int, contexts binary, pairs binary, counts binary, logs binary"
    for depth in DEPTHS:
        asked = packs.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(ask, schema)
        answers = answers.unionByName(stored(_in_context(asked, depth), "contexts"))
    scored = packs.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(score, _SCORES)
    return scored.withColumn("train_tokens", F.lit(tokens).cast("bigint"))
