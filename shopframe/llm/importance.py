"""Importance resampling: draw the documents whose word n-grams resemble a target collection."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopframe.functions.ranking import global_rank
from shopframe.llm.storage import cut_lineage

#: Byte by byte, A-Z become a-z, other ASCII signs than letters and digits become blanks, and the bytes of all further letters stay.
_WORD_BYTES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())


def ngram_buckets(text: str | None, longest: int, buckets: int) -> tuple[np.ndarray, int]:
    """Hash buckets of all runs of 1 to ``longest`` words of a text, repeats included, and its number of words.

    The checksum of a run seeds that of the run one word longer.
    """
    words = (text or "").encode("utf-8", "replace").translate(_WORD_BYTES).split()
    codes = list(map(zlib.crc32, words))
    found = codes
    for size in range(1, longest):
        codes = list(map(zlib.crc32, [b" " + word for word in words[size:]], codes))
        found = found + codes
    return np.array(found, np.int64) % buckets, len(words)


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """Number of n-grams of all whole texts in every bucket; only one number per bucket leaves a task."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[int] = Counter()
        for batch in batches:
            for text in batch.column(0):
                found.update(ngram_buckets(text.as_py(), longest, buckets)[0].tolist())
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.int64()), pa.array(found.values(), pa.int64())], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for bucket, n in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).toLocalIterator():
        counts[bucket] = n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """How much likelier each bucket is in the target than in the source: thousandths of the log ratio, rounded down."""
    size, all_source, all_target = len(source), int(source.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_source + size) / ((s + 1) * (all_target + size))))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def _luck(key: str, seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by the seed and the document's key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share)))


def resample_to_target(docs: DataFrame, target: DataFrame, longest: int = 1, buckets: int = 10_000, percent: int = 10,
                       min_words: int = 20, seed: int = 2024, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Draw a share of the documents without replacement, each by how likely the target is to hold its n-grams.

    ``docs`` and ``target`` have their texts in column ``text``. Every whole text
    is counted and weighed. Returns per document ``key``, ``n_features``
    (n-grams), ``weight``, ``score`` (weight plus noise) and ``rank``. Of the
    documents with at least ``min_words`` words, the ``percent`` (rounded down) with the
    highest scores are drawn and ranked from 1, ties by the smaller key; ``rank`` is null for the others.

    A null or empty text has no n-grams and weight 0. A null key counts as empty
    text for the noise and comes after all others in ties. Repeated rows are
    separate documents; other columns are ignored; an empty table gives an empty
    result, and without any target text all buckets are weighed as unseen there.
    """
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    gains = bucket_gains(bucket_counts(texts.select("text"), longest, buckets), bucket_counts(target.select(text), longest, buckets))

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [ngram_buckets(one.as_py(), longest, buckets) for one in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(b) for b, _ in found], pa.int64()),
                 pa.array([int(gains[b].sum()) for b, _ in found], pa.int64()), pa.array([n >= min_words for _, n in found], pa.bool_())],
                ["key", "n_features", "weight", "eligible"])

    kind = texts.schema["key"].dataType.simpleString()
    weighed = texts.mapInArrow(weigh, f"key {kind}, n_features long, weight long, eligible boolean")
    scored = cut_lineage(weighed.withColumn("score", F.col("weight") + _luck("key", seed)))
    # Ranks need an order without nulls: a flag tells a missing key from the smallest.
    order = {"late": ~F.col("eligible"), "lowest": -F.col("score"), "unnamed": F.col("key").isNull(), "tie": F.coalesce("key", F.lit(0).cast(kind))}
    ranked = global_rank(scored.withColumns(order), list(order), "place")
    drawn = scored.where("eligible").count() * percent // 100
    return ranked.select(F.col("key").alias(key), "n_features", "weight", "score",
                         F.when(F.col("eligible") & (F.col("place") <= drawn), F.col("place")).alias("rank"))
