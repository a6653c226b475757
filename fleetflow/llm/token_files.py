"""Token ids as directly addressable codes in binary files.

Ids are cut into chunks of eight bits, lowest first, and each chunk goes to
its own level.  A bitmap beside a level marks the ids that go on in the next
level, and a rank directory counts the marks before every 512th place, so the
position of an id's next chunk, and with it any single id, is found without
decoding those before it.  Frequent ids are small in common vocabularies and
take one byte.

A shard is a row of a Parquet table: its documents' ids and sizes, and the
codes of all their tokens.  Each task writes the shards of one range of doc_id
(``part``), in order, and notes how many tokens it wrote before each.
Spark writes and commits them, so a lost executor leaves no half shard.

A null text counts as an empty one and has only the end token; null doc_ids
come first; repeated documents are stored each on its own.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetflow.llm import arrays

END_ID = 0
RANK_BITS = 512
SHARD_SCHEMA = "part int, before bigint, n_tokens bigint, docs array<bigint>, sizes array<int>, codes binary"
TOKEN_SCHEMA = "doc_id bigint, start bigint, tokens array<int>"
#: A word with the white space before it.  Latin letters and digits end at ASCII punctuation,
#: which starts a new word.  (Python also takes \x1c to \x1f for white space, Unicode does not.)
_SPACE, _LATIN = r"[^\S\x1c-\x1f]*+", r"[0-9A-Za-zÀ-ÖØ-öø-ſ]++"
WORDS = rf"{_SPACE}{_LATIN}(?![^\s!-/:-@\[-`{{-~])|{_SPACE}[\S\x1c-\x1f]++|\s+"
#: A word of letters alone, which a byte-level tokenizer does not split before it merges bytes.
LETTERS = r" ?[A-Za-zÀ-ÖØ-öø-ſ]++"
#: Distinct words whose ids a worker remembers; above that it forgets the older ones.
REMEMBERED = 300_000
#: Longer words, in characters, are not remembered.
LONG_WORD = 40


def _byte_characters() -> dict[int, str]:
    """The characters that stand for bytes in byte-level vocabularies: printable ones for themselves."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(others)}


def pack(ids: np.ndarray) -> bytes:
    """Directly addressable codes of non-negative integers below 2**32."""
    rest, parts = ids.astype(np.uint32), []
    while True:
        more = rest > 0xFF
        marks = np.packbits(more, bitorder="little")
        marks = np.pad(marks, (0, -len(marks) % (RANK_BITS // 8)))
        in_block = np.unpackbits(marks).reshape(-1, RANK_BITS).sum(axis=1, dtype=np.uint32)
        ranks = (np.cumsum(in_block) - in_block).astype("<u4")
        parts.append(struct.pack("<I", len(rest)) + rest.astype(np.uint8).tobytes() + marks.tobytes() + ranks.tobytes())
        if not more.any():
            return struct.pack("<I", len(parts)) + b"".join(parts)
        rest = rest[more] >> 8


class Codes:
    """Reads packed ids: any one by its place, or all."""

    def __init__(self, data: bytes):
        (levels,), at = struct.unpack_from("<I", data), 4
        self.levels = []
        for _ in range(levels):
            (n,), at = struct.unpack_from("<I", data, at), at + 4
            blocks = -(-n // RANK_BITS)
            low = np.frombuffer(data, np.uint8, n, at)
            marks = np.frombuffer(data, np.uint8, blocks * RANK_BITS // 8, at + n)
            at += n + len(marks)
            self.levels.append((low, marks, np.frombuffer(data, "<u4", blocks, at)))
            at += 4 * blocks

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def __getitem__(self, place: int) -> int:
        if not 0 <= place < len(self):
            raise IndexError(place)
        value = 0
        for k, (low, marks, ranks) in enumerate(self.levels):
            value |= int(low[place]) << (8 * k)
            if not marks[place // 8] >> (place % 8) & 1:
                break
            block = place // RANK_BITS
            before = np.unpackbits(marks[block * RANK_BITS // 8 : place // 8 + 1], bitorder="little")
            place = int(ranks[block]) + int(before[: place % RANK_BITS].sum())
        return value

    def all(self) -> np.ndarray:
        value = np.zeros(0, np.uint32)
        for low, marks, _ in reversed(self.levels):
            upper, value = value, low.astype(np.uint32)
            if len(upper):
                value[np.unpackbits(marks, count=len(low), bitorder="little").astype(bool)] |= upper << 8
        return value


class Words(dict[str, bytes]):
    """The ids of words as little-endian 32-bit integers; a word is encoded when it is first looked up.

    Words of letters go straight to the tokenizer's merges, which costs a third.
    """

    def __init__(self, tokenizer, special: list[str]):
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer, self.merge = tokenizer, tokenizer.model.tokenize
        self.letters, split = re.compile(LETTERS).fullmatch, tokenizer.pre_tokenizer
        plain = tokenizer.normalizer is None and isinstance(split, ByteLevel) and split.use_regex and not split.add_prefix_space
        if not plain or any(map(self.letters, special)):
            self.letters = re.compile(r"(?!)").fullmatch
        self.characters = _byte_characters()

    def __missing__(self, word: str) -> bytes:
        if self.letters(word):
            ids = [t.id for t in self.merge(word.encode().decode("latin-1").translate(self.characters))]
        else:
            ids = self.tokenizer.encode_batch_fast([word], add_special_tokens=False)[0].ids
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(word) <= LONG_WORD:
            if len(self) >= REMEMBERED:
                for old in list(islice(self, REMEMBERED // 2)):
                    del self[old]
            self[word] = packed
        return packed


class Encoder:
    """A byte-level tokenizer that remembers the ids of words it has seen.

    Such a tokenizer never joins a character with white space after it, nor a
    letter with punctuation, so a text's ids are those of its words in order.
    Texts that contain one of its special tokens go to the tokenizer whole.
    """

    def __init__(self, path: str):
        # Spark already runs a task on every core; threads of the tokenizer's own would only take memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.words = re.compile(WORDS).findall
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)").search
        self.known = Words(self.tokenizer, special)

    def __call__(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        ids_of = self.known.__getitem__
        return [b"".join(map(ids_of, [text] if self.special(text) else self.words(text))) for text in texts]


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    return Encoder(path)


def write_tokens(documents: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encode every document (doc_id, text), add ``end_id`` and write the shards to ``path``.

    ``tokenizer`` is a byte-level tokenizer file that every executor can read.
    """

    end = struct.pack("<I", end_id)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, ids_of = TaskContext.get().partitionId(), 0, encoder(tokenizer)
        for batch in arrays.chunks(batches):
            tokens = [ids + end for ids in ids_of(batch.column("text").fill_null("").to_pylist())]
            sizes = np.fromiter(map(len, tokens), np.int32, len(tokens)) // 4
            ids = np.frombuffer(b"".join(tokens), "<u4")
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([part], pa.int32()),
                    pa.array([before], pa.int64()),
                    pa.array([len(ids)], pa.int64()),
                    pa.ListArray.from_arrays(pa.array([0, len(tokens)], pa.int32()), batch.column("doc_id")),
                    arrays.lists(sizes, np.array([0, len(sizes)])),
                    pa.array([pack(ids)], pa.binary()),
                ],
                ["part", "before", "n_tokens", "docs", "sizes", "codes"],
            )
            before += len(ids)

    columns = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    ordered = columns.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, SHARD_SCHEMA).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Per document: doc_id, the number of ids before it in all files, and its ids."""
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    # One row for each task that wrote, however many tokens there are: small enough for one window and a broadcast.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("n")).select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    placed = shards.join(F.broadcast(parts), "part").select((F.col("offset") + F.col("before")).alias("start"), "docs", "sizes", "codes")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                sizes = batch.column("sizes")[i].values.to_numpy()
                bounds = np.concatenate([[0], np.cumsum(sizes)])
                ids = Codes(batch.column("codes")[i].as_py()).all().view(np.int32)
                start = batch.column("start")[i].as_py() + bounds[:-1]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("docs")[i].values, pa.array(start), arrays.lists(ids, bounds)],
                    ["doc_id", "start", "tokens"],
                )

    return placed.mapInArrow(decode, TOKEN_SCHEMA)
