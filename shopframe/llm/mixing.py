"""Sampling rates that bring a corpus to target shares of soft domains."""

from __future__ import annotations

from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopframe.llm.linear_text import LinearTextModel, posteriors, score_texts
from shopframe.llm.storage import cut_lineage


def mixture_rates(docs: DataFrame, model: LinearTextModel, targets: dict[str, float], total_tokens: float | None = None,
                  rounds: int = 50) -> DataFrame:
    """Fit a nonnegative rate per document so that expected domain tokens meet ``targets``.

    ``model`` gives each text's probabilities of the domains; ``targets`` are the
    wanted shares of tokens by domain. ``total_tokens`` defaults to the most that can be
    had without repeating the scarcest domain, which then stays whole. Starting
    from rate 1, projected gradient steps lower the squared gap between expected
    and wanted tokens. Each step needs only sums by domain, so the driver holds
    a few numbers and a rate is an expression over its document's row.

    Returns ``doc_id``, ``tokens``, ``domain_shares`` (in the model's order) and
    ``rate``; repeated ids keep a row each. Texts without tokens keep rate 1.
    """
    names = [f"p{k}" for k in range(len(model.classes))]
    scored = score_texts(docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row")), model, ["row", "doc_id"])
    scored = cut_lineage(scored.select("doc_id", "tokens", posteriors("logits").alias("domain_shares")))
    rows = scored.select("doc_id", "tokens", "domain_shares", *[F.col("domain_shares")[k].alias(n) for k, n in enumerate(names)])

    def totals(*values) -> np.ndarray:
        return np.array([x or 0.0 for x in rows.agg(*[F.sum(F.col("tokens") * v) for v in values]).first()])

    if not names:
        return scored.withColumn("rate", F.lit(1.0))
    now = totals(*[F.col(n) for n in names])
    share = np.array([targets.get(c, 0.0) for c in model.classes])
    wanted = share / share.sum()
    if total_tokens is None:
        total_tokens = min((n / w for n, w in zip(now, wanted) if w > 0), default=0.0)
    wanted = wanted * total_tokens
    # The domains' overlap evens out their step sizes, so that a step of 1 is always safe.
    overlap = totals(*[F.col(a) * F.col(b) for a in names for b in names]).reshape(len(names), -1)
    steps = np.linalg.pinv(overlap)
    rate = F.lit(1.0)
    for _ in range(rounds):
        gap = now - wanted
        if np.abs(gap).max() <= 1e-4 * max(1.0, total_tokens):
            break
        move = steps @ gap
        rate = F.greatest(F.lit(0.0), rate - sum(F.col(n) * float(m) for n, m in zip(names, move)))
        now = totals(*[F.col(n) * rate for n in names])
    return rows.select("doc_id", "tokens", "domain_shares", F.when(F.col("tokens") > 0, rate).otherwise(1.0).alias("rate"))


def thinning_rates(docs: DataFrame, model: LinearTextModel, whole: str, targets: dict[str, float], rounds: int = 50) -> DataFrame:
    """Fit a rate of at most 1 per document so that no domain but ``whole`` has more than its share of tokens.

    A text whose likeliest domain is ``whole`` counts as wholly of it and keeps rate
    1, however little there is of the other domains. Their ``targets`` are upper
    limits: a domain below its own stays as it is. Others lose tokens step by step, most from the
    texts that are surest of the domain. Without any text of ``whole`` there is
    nothing to measure shares by, and every rate is 1.

    Returns ``doc_id``, ``text_hash`` and ``rate``, one row per distinct pair of id and text.
    """
    scored = score_texts(docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"), F.monotonically_increasing_id().alias("row")),
                         model, ["row", "doc_id", "text_hash"])
    limited = [k for k, c in enumerate(model.classes) if c != whole]
    scored = scored.select("doc_id", "text_hash", "tokens", posteriors("logits").alias("shares"))
    sure = F.col("shares")[model.classes.index(whole)] >= F.array_max("shares") if whole in model.classes else F.lit(False)
    rows = cut_lineage(scored.select("doc_id", "text_hash", "tokens", sure.alias("sure"),
                                     *[F.when(sure, 0.0).otherwise(F.col("shares")[k]).alias(f"p{k}") for k in limited]))
    total = sum(targets.get(c, 0.0) for c in model.classes)
    most = np.array([targets.get(model.classes[k], 0.0) / total if total else 0.0 for k in limited])
    cuts = np.zeros(len(limited))
    rate = F.lit(1.0)
    if limited and not rows.where("sure and tokens > 0").isEmpty():
        others = sum((F.col(f"p{k}") for k in limited), F.lit(0.0))
        for _ in range(rounds):
            # What a cut can still lower: only texts that are not gone yet.
            left = [F.sum(F.when(rate > 0, F.col("tokens") * F.col(f"p{k}") * others)) for k in limited]
            sums = rows.agg(F.sum(F.col("tokens") * rate), *[F.sum(F.col("tokens") * F.col(f"p{k}") * rate) for k in limited], *left).first()
            now, reach = (np.array([x or 0.0 for x in part]) for part in (sums[1:len(limited) + 1], sums[len(limited) + 1:]))
            gap = np.maximum(0.0, now - most * sums[0])
            if gap.max() <= 1e-4 * sums[0]:
                break
            cuts += np.divide(gap, reach, out=np.zeros(len(limited)), where=reach > 0)
            rate = F.greatest(F.lit(0.0), 1.0 - sum(F.col(f"p{k}") * float(c) for k, c in zip(limited, cuts)))
    return rows.groupBy("doc_id", "text_hash").agg(F.max(F.when(F.col("tokens") > 0, rate).otherwise(1.0)).alias("rate"))


def apply_rates(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """Keep or repeat each document by its rate; all columns stay as they are.

    A document appears as often as its rate's whole part, and once more with the
    probability of the rest, decided by a hash of its id so that reruns agree.
    If ``rates`` has a ``text_hash``, different texts with one id, or without any, have rates of their own.
    """
    keys = {"doc_id": docs["doc_id"]} | ({"text_hash": F.xxhash64(docs["text"])} if "text_hash" in rates.columns else {})
    chance = F.pmod(F.xxhash64(F.lit("mixture"), *map(F.col, keys)), F.lit(1 << 30)) / float(1 << 30)
    copies = (rates.groupBy(*keys).agg(F.avg("rate").alias("rate"))
              .select(F.struct(*keys).alias("rated"), F.floor(F.col("rate") + chance).cast("int").alias("times")).where("times > 0"))
    # The document travels as one column, so that its own columns may have any name.
    whole = docs.select(F.struct("*").alias("doc"), F.struct(*[own.alias(k) for k, own in keys.items()]).alias("key"))
    found = whole.join(copies, reduce(and_, [F.col(f"key.{k}").eqNullSafe(F.col(f"rated.{k}")) for k in keys]))
    return found.select("doc", F.explode(F.sequence(F.lit(1), F.col("times")))).select("doc.*")


def labelled_domains(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts with their domain by label: ``toxic``, else ``clean`` or ``noisy`` by quality."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "clean").when(F.col("quality") == 0, "noisy")
    return docs.select("doc_id", "text").join(labels.select("doc_id", domain.alias("domain")), "doc_id").select("text", "domain")
