"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: About this many labelled documents are used to fit a model.
FIT_ROWS = 20_000
_PARTS = 1_000_000


def fold(parts: int) -> Column:
    """Which of ``parts`` folds a document is in, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")), F.lit(0)) % parts


def sample(documents: DataFrame, labels: DataFrame, label: str, allowed: Column, rows: int = FIT_ROWS) -> DataFrame:
    """About ``rows`` documents (text, label) with a label and ``allowed`` true, picked by a hash of doc_id.

    Only the picked ids, at most a little over ``rows``, are broadcast; the
    documents are not shuffled.  Labels that are null are left out.
    """
    usable = labels.where(allowed & F.col(label).isNotNull()).select("doc_id", F.col(label).cast("int").alias("label"))
    share = min(1.0, rows / max(usable.count(), 1))
    picked = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(_PARTS)) < int(share * _PARTS) + 1)
    return documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "label")
