"""Near-duplicate documents by SimHash fingerprints and covering bit masks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopframe.llm.components import connected_components
from shopframe.llm.storage import cut_lineage, materialise

#: For each byte value, its bits from the highest to the lowest.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
_LANES = np.arange(8, dtype=np.int64) * 256

#: Members of one bucket that a task compares at once; larger buckets are compared block by block.
BLOCK = 1024


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash of a text's word shingles, as an unsigned integer.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.
    Repeated shingles count each time. A shorter text is one shingle; a text
    without words, like null, gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda a, n: a + n + 1))
    starts = [0, *(e + 1 for e in ends)]
    size = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], 42) for a, b in zip(starts, ends[size - 1:])], dtype=">u8")
    lanes = hashes.view(np.uint8).reshape(-1, 8) + _LANES
    counts = np.bincount(lanes.ravel(), minlength=2048).reshape(8, 256) @ _BITS
    return int.from_bytes(np.packbits(counts.ravel() * 2 > len(hashes)).tobytes(), "big")


def fingerprint_column(text: str, shingle_words: int) -> Column:
    """Column of signed 64-bit SimHash fingerprints of a text column."""

    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = np.fromiter((text_fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
            yield pd.Series(found.view(np.int64))

    return fingerprints(F.col(text))


def covering_masks(max_distance: int) -> list[int]:
    """Bit masks such that any two words differing in at most ``max_distance`` bits agree under one.

    Every bit position gets a nonzero vector of ``max_distance + 1`` bits. The
    mask of vector v keeps the positions whose vector has an odd product with
    v. The vectors of up to ``max_distance`` differing positions cannot span
    the space, so some v is orthogonal to all of them and its mask drops them.
    """
    vectors = 2 ** (max_distance + 1) - 1
    place = [i % vectors + 1 for i in range(64)]
    return [sum(1 << i for i, p in enumerate(place) if (p & v).bit_count() % 2) for v in range(1, vectors + 1)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _spanning_links(members: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """Links within ``max_distance`` bits that keep all members' connections, at most one per member."""
    waiting, found = members, []
    while len(waiting):
        reached, waiting = waiting[:1], waiting[1:]
        while len(reached) and len(waiting):
            node, reached = reached[0], reached[1:]
            near = np.bitwise_count((waiting ^ node).view(np.uint64)) <= max_distance
            found += [(int(node), int(x)) for x in waiting[near]]
            reached, waiting = np.concatenate([reached, waiting[near]]), waiting[~near]
    return found


def fingerprint_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect distinct fingerprints at most ``max_distance`` bits apart.

    Not every close pair is listed, but any two are connected through listed
    links. ``prints`` holds distinct values in column ``print``. Each goes to
    one bucket per covering mask. Only buckets with company are gathered, in
    blocks of about ``BLOCK`` members, so a crowded bucket becomes many tasks.
    """
    masks = F.array(*[F.lit(_signed(m)) for m in covering_masks(max_distance)])
    entries = (prints.select("print", F.posexplode(masks).alias("mask", "bits"))
               .select("print", "mask", F.col("print").bitwiseAND(F.col("bits")).alias("bucket")))
    crowded = entries.groupBy("mask", "bucket").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = (entries.join(crowded, ["mask", "bucket"]).withColumn("blocks", blocks)
              .withColumn("own", F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int"))
              .select("mask", "bucket", "print", "own", other.alias("other")))
    groups = (placed.groupBy("mask", "bucket", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
              .agg(F.collect_set("print").alias("members")).where("size(members) > 1").select("members"))

    def link(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            pairs = [p for members in frame["members"] for p in _spanning_links(np.asarray(members, np.int64), max_distance)]
            yield pd.DataFrame(pairs, columns=["a", "b"], dtype="int64")

    return groups.mapInPandas(link, "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4,
                          key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every document and group those linked by fingerprints a few bits apart.

    Returns ``key``, ``fingerprint`` (signed long) and ``component_id``, the
    smallest key of the documents reachable over links of at most
    ``max_distance`` bits. Documents without words, null texts included, have
    fingerprint 0 and are linked like any other. Null keys take part but never
    name a group unless it has no other. Other columns of ``docs`` are ignored;
    an empty table gives an empty result. Copies share one fingerprint and are
    compared once.
    """
    prints = cut_lineage(docs.select(F.col(key).alias("key"), fingerprint_column(text, shingle_words).alias("print")))
    distinct = prints.groupBy("print").agg(F.min("key").alias("low"))
    distinct = cut_lineage(distinct)
    groups = connected_components(fingerprint_links(distinct.select("print"), max_distance))
    rooted = (distinct.join(groups, distinct["print"] == groups["node"], "left")
              .select("print", "low", F.coalesce("component", "print").alias("root")))
    lowest = rooted.groupBy("root").agg(F.min("low").alias("component_id"))
    names = rooted.join(lowest, "root").select("print", "component_id")
    return prints.join(names, "print").select(F.col("key").alias(key), F.col("print").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """Keep one row of each near-duplicate group: one with the smallest ``doc_id``, or without any if none has one.

    All columns are returned unchanged. The documents are stored once with a number per
    row that names the kept ones, so different texts that share an id, or have none, all stay.
    """
    stored = materialise(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "near-duplicates")
    key = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), F.col("doc.doc_id").alias("doc_id"), "row")
    groups = near_duplicate_groups(stored.select(key.alias("key"), F.col("doc.text").alias("text")), shingle_words, max_distance, key="key")
    kept = groups.where("key = component_id").select(F.col("key.row").alias("row"))
    return stored.join(kept, "row", "left_semi").select("doc.*")
