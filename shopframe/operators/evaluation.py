"""Evaluation of binary churn predictions and scores.

Curves group rows by distinct score first, then take running sums from the
highest score down with the distributed running-total helper, so no single
task ever sorts all customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopframe.functions import safe_div
from shopframe.functions.ranking import running_totals


def confusion_matrix(pred: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """tn, fp, fn, tp, precision and recall (null on a zero denominator)."""
    a, p = F.col(actual), F.col(predicted)
    agg = pred.agg(F.count_if((a == 0) & (p == 0)).cast("long").alias("tn"),
                   F.count_if((a == 0) & (p == 1)).cast("long").alias("fp"),
                   F.count_if((a == 1) & (p == 0)).cast("long").alias("fn"),
                   F.count_if((a == 1) & (p == 1)).cast("long").alias("tp"))
    return agg.select("tn", "fp", "fn", "tp", safe_div("tp", F.col("tp") + F.col("fp")).alias("precision"),
                      safe_div("tp", F.col("tp") + F.col("fn")).alias("recall"))


def classification_report(pred: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy, macro and weighted means."""
    cm = confusion_matrix(pred, actual, predicted)

    def z(c):
        return F.coalesce(c, F.lit(0.0))

    def measures(hits, false_hits, missed):
        precision, recall = z(safe_div(hits, hits + false_hits)), z(safe_div(hits, hits + missed))
        return precision, recall, z(safe_div(F.lit(2.0) * precision * recall, precision + recall))

    def line(label: str, values, support):
        named = [v.alias(m) for m, v in zip(("precision", "recall", "f1"), values)]
        return F.struct(F.lit(label).alias("label"), *named, support.cast("long").alias("support"))

    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    active, churned = measures(tn, fn, fp), measures(tp, fp, fn)
    n_active, n_churned, total = tn + fp, tp + fn, tn + fp + fn + tp
    none = F.lit(None).cast("double")
    return cm.select(F.inline(F.array(
        line("0", active, n_active), line("1", churned, n_churned),
        line("accuracy", (none, none, z(safe_div(tp + tn, total))), total),
        line("macro avg", [(a + b) / 2.0 for a, b in zip(active, churned)], total),
        line("weighted avg", [z(safe_div(a * n_active + b * n_churned, total)) for a, b in zip(active, churned)], total))))


def _score_cumulants(scores: DataFrame, score: str, actual: str) -> DataFrame:
    per = scores.groupBy(F.col(score).cast("double").alias("threshold")).agg(
        F.count_if(F.col(actual) == 1).alias("_pos"), F.count_if(F.col(actual) == 0).alias("_neg"))
    per = per.withColumn("_desc", -F.col("threshold"))
    cum = running_totals(per, ["_desc"], {"_cum_pos": "_pos", "_cum_neg": "_neg"})
    # Totals from the materialised cumulants, so the scores are not recomputed.
    totals = cum.agg(F.sum("_pos").alias("_P"), F.sum("_neg").alias("_N"))
    return cum.crossJoin(F.broadcast(totals))


def roc_curve(scores: DataFrame, score: str = "score", actual: str = "actual") -> DataFrame:
    """fpr and tpr at every distinct score threshold (s >= t predicted positive),
    with the trapezoid AUC over (0, 0) and the points in descending threshold order."""
    c = _score_cumulants(scores, score, actual)
    fpr = safe_div("_cum_neg", "_N")
    tpr = safe_div("_cum_pos", "_P")
    # Trapezoid from the previous point: its cumulants are this one's minus this group's counts.
    area = safe_div(F.col("_neg") * (F.lit(2.0) * F.col("_cum_pos") - F.col("_pos")),
                    F.lit(2.0) * F.col("_N") * F.col("_P"))
    auc = c.agg(F.sum(area).alias("auc"))
    return c.crossJoin(F.broadcast(auc)).select("threshold", fpr.alias("fpr"), tpr.alias("tpr"), "auc")


def precision_recall_curve(scores: DataFrame, score: str = "score", actual: str = "actual") -> DataFrame:
    """Precision and recall at every distinct score threshold (s >= t predicted positive)."""
    c = _score_cumulants(scores, score, actual)
    return c.select("threshold",
                    safe_div("_cum_pos", F.col("_cum_pos") + F.col("_cum_neg")).alias("precision"),
                    safe_div("_cum_pos", "_P").alias("recall"))
