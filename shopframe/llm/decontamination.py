"""Benchmark passages in training documents, found by spaced seeds and verified word by word."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Seed masks: 1 is a word that must agree, 0 one that may differ.
MASKS = ("110101011", "101100111")
#: Benchmark rows (seeds or short items, under 100 bytes each) up to which every task holds them all. Beyond, both sides are shuffled by hash.
_BROADCAST_ROWS = 1_000_000


def _word_hashes(text: str) -> Column:
    """Hashes of a text's runs of letters and digits, in lower case."""
    words = F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.transform(F.array_remove(words, ""), lambda w: F.xxhash64(w))


def _seeds(words: DataFrame, masks: tuple[str, ...]) -> DataFrame:
    """One row per mask and position ``at`` of the array ``words``: the hash of the words that the mask keeps."""
    span = len(masks[0])
    places = F.when(F.size("words") >= span, F.sequence(F.lit(0), F.size("words") - span))
    # An outer explode, since Spark puts a filter before a plain one that would split every text twice.
    placed = words.withColumn("at", F.explode_outer(places))
    hashes = [F.xxhash64(F.lit(i), *[F.get("words", F.col("at") + j) for j, keep in enumerate(mask) if keep == "1"])
              for i, mask in enumerate(masks)]
    return placed.withColumn("seed", F.explode_outer(F.array(*hashes))).where("at is not null")


def _small(rows: DataFrame) -> DataFrame:
    return F.broadcast(rows) if rows.count() <= _BROADCAST_ROWS else rows


def _short_items(docs: DataFrame, items: DataFrame, span: int) -> DataFrame:
    """Items of fewer than ``span`` words that texts contain word for word; both have an array ``words``."""
    short = items.where(F.size("words").between(1, span - 1)).select("item_id", F.size("words").alias("item_words"), F.xxhash64("words").alias("run"))
    lengths = sorted(r[0] for r in short.select("item_words").distinct().collect())
    if not lengths:  # no need to read the texts again
        return short.select(F.lit(None).cast(docs.schema["doc_id"].dataType).alias("doc_id"), "item_id", F.col("item_words").alias("matched_words"), "item_words").limit(0)
    placed = docs.withColumn("at", F.explode_outer(F.when(F.size("words") > 0, F.sequence(F.lit(0), F.size("words") - 1))))
    runs = [F.when(F.col("at") + n <= F.size("words"), F.xxhash64(F.slice("words", F.col("at") + 1, n))) for n in lengths]
    placed = placed.withColumn("run", F.explode_outer(F.array(*runs))).where("at is not null")
    found = placed.join(_small(short), "run")
    return found.select("doc_id", "item_id", F.col("item_words").alias("matched_words"), "item_words").distinct()


def _longest_run(places: str) -> Column:
    """Most neighbouring places in an array of distinct ones."""
    start = F.struct(F.lit(-2).alias("last"), F.lit(0).alias("run"), F.lit(0).alias("longest"))

    def step(state: Column, place: Column) -> Column:
        run = F.when(place == state["last"] + 1, state["run"] + 1).otherwise(1)
        return F.struct(place.alias("last"), run.alias("run"), F.greatest(state["longest"], run).alias("longest"))

    return F.aggregate(F.sort_array(places), start, step)["longest"]


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, least_share: float = 0.8, enough_words: int = 50, long_run: int = 20,
                            window: int = 32, masks: tuple[str, ...] = MASKS) -> DataFrame:
    """Benchmark items that whole training texts contain, substituted words allowed.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored. Words are compared without case or
    punctuation. Where a seed of both agrees, the ``window`` words around it are
    compared in place. An item counts as contained if the words found, over
    all seeds, are ``least_share`` of it, or of ``enough_words`` if it is longer.
    So substitutions, and a few inserted or missing words, do not hide it. ``long_run``
    neighbouring words of an item are enough too, however long it is. An item shorter
    than a mask (9 words) counts if a text has all its words in a row.

    Returns one row per document and item: ``doc_id``, ``item_id``, ``matched_words``
    and ``item_words``. Null and empty texts contain nothing, items without words
    are never found, and rows that repeat an id count as one.
    """
    items = benchmark.select("item_id", _word_hashes("text").alias("words"))
    texts = docs.select("doc_id", _word_hashes("text").alias("words"))
    item = F.struct("item_id", F.xxhash64("words").alias("item_hash")).alias("item")
    sought = _seeds(items, masks).select("seed", item, F.col("at").alias("item_at"))
    before = (window - len(masks[0])) // 2
    text_first = F.greatest(F.lit(0), F.col("at") - before)

    def surrounded(places: DataFrame) -> DataFrame:
        """Replace each place's whole text by the words around it."""
        return places.withColumn("words", F.slice("words", text_first + 1, F.lit(window + before)))

    # Whole texts never travel: either the seeds are in every task, or each place takes only its surroundings along.
    if sought.count() <= _BROADCAST_ROWS:
        hits = surrounded(_seeds(texts, masks).join(F.broadcast(sought), "seed"))
    else:
        hits = surrounded(_seeds(texts, masks)).join(sought, "seed")
    hits = hits.select("doc_id", "item", "item_at", "words", (F.col("at") - F.col("item_at") - text_first).alias("beside"))
    first = F.greatest(F.lit(0), F.col("item_at") - before)
    places = F.sequence(first, F.least(F.size("wanted"), first + window) - 1)
    same = F.filter(places, lambda i: F.when(i + F.col("beside") >= 0, F.get("words", i + F.col("beside"))) == F.get("wanted", i))
    found = (hits.join(items.select(item, F.col("words").alias("wanted")).dropDuplicates(["item"]), "item")
             .select("doc_id", "item.item_id", F.size("wanted").alias("item_words"), same.alias("same")).distinct())
    # Outer again: a filter before the explode would join Spark's condition and slow every seed.
    matched = (found.withColumn("place", F.explode_outer("same")).where("place is not null").select("doc_id", "item_id", "item_words", "place").distinct()
               .groupBy("doc_id", "item_id", "item_words").agg(F.count("*").alias("matched_words"), F.collect_list("place").alias("places")))
    enough = F.col("matched_words") >= least_share * F.least(F.col("item_words"), F.lit(enough_words))
    return (matched.where(enough | (_longest_run("places") >= long_run)).drop("places")
            .unionByName(_short_items(texts, items, len(masks[0])))
            .groupBy("doc_id", "item_id").agg(F.max("matched_words").alias("matched_words"), F.max("item_words").alias("item_words")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that contain no benchmark item; all columns stay as they are.

    Texts are judged one by one, so of several rows that share an id, or have none, only the contaminated ones go.
    """
    named = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    found = find_benchmark_passages(named, benchmark).select(F.col("doc_id").alias("text_hash")).distinct()
    whole = docs.select(F.struct("*").alias("doc"), F.xxhash64("text").alias("text_hash"))
    return whole.join(found, "text_hash", "left_anti").select("doc.*")
