"""Documents in compressed packs, so that moving whole texts between tasks stays cheap."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetflow.llm import arrays

#: Text of the documents that one task works on together.
CHUNK_TEXT_BYTES = 8 << 20
PACK_SCHEMA = "chunk int, docs array<bigint>, sizes array<int>, texts binary"


def chunks_for(documents: DataFrame) -> int:
    """How many chunks of bounded size the texts make."""
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return math.ceil(size / CHUNK_TEXT_BYTES) + 1


def chunk_of(docs: np.ndarray, chunks: int) -> np.ndarray:
    """The chunk that each document is in, by a hash of its id."""
    return (arrays.mix(docs.astype(np.int64).view(np.uint64)) % np.uint64(chunks)).astype(np.int32)


def packed(documents: DataFrame, chunks: int) -> DataFrame:
    """Rows of many documents each, by chunk; null texts are empty."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.chunks(batches, size=8 << 20):
            docs = batch.column("doc_id").to_numpy()
            chunk = chunk_of(docs, chunks)
            order = np.argsort(chunk, kind="stable")
            raw, bounds = arrays.flat(batch.column("text").take(pa.array(order)))
            cuts = np.flatnonzero(np.diff(chunk[order], prepend=-1, append=-1))
            sizes = np.diff(bounds).astype(np.int32)
            texts = [pa.compress(raw[bounds[a] : bounds[b]].tobytes(), "zstd", asbytes=True) for a, b in zip(cuts[:-1], cuts[1:])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(chunk[order][cuts[:-1]]), arrays.lists(docs[order], cuts), arrays.lists(sizes, cuts), pa.array(texts, pa.binary())],
                ["chunk", "docs", "sizes", "texts"],
            )

    columns = documents.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-1)).alias("doc_id"), "text")
    return columns.mapInArrow(pack, PACK_SCHEMA)


def unpack(packs: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(doc ids, bytes, bounds of each text) of every pack."""
    for row in range(len(packs)):
        docs, sizes = (packs[c][row].values.to_numpy() for c in ("docs", "sizes"))
        bounds = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        yield docs, np.frombuffer(pa.decompress(packs["texts"][row].as_py(), int(bounds[-1]), "zstd", asbytes=True), np.uint8), bounds


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All places inside the spans, one span after the other."""
    begins = np.cumsum(lengths) - lengths
    return np.repeat(starts - begins, lengths) + np.arange(int(lengths.sum()))
