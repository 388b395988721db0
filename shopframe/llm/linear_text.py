"""Sparse logistic regression over word n-grams, scored through a join.

A model is a small table: one row of class weights per n-gram. Texts are split
into hashed n-grams, joined with that table, and the weights are summed. So
scoring is plain relational work over any number of texts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Tokens as runs of letters and runs of other signs, or as words of letters and digits.
WORDS_AND_SIGNS = r"\p{L}+|[^\p{L}\s]+"
WORDS = r"[\p{L}\p{N}]+"
#: Stands for the intercept, which every text has.
_EVERY_TEXT = 0


@dataclass(frozen=True)
class LinearTextModel:
    """Class names, their intercepts, the class weights of each n-gram, and the pattern of a token."""

    classes: list[str]
    intercepts: list[float]
    weights: dict[str, list[float]]
    token: str = WORDS_AND_SIGNS


def _tokens(text: str, token: str) -> Column:
    return F.regexp_extract_all(F.lower(F.coalesce(F.col(text), F.lit(""))), F.lit(token), F.lit(0))


def _pairs(tokens: Column) -> Column:
    """Neighbouring tokens, joined by a space."""
    following = F.slice(tokens, F.lit(2), F.greatest(F.size(tokens) - 1, F.lit(0)))
    return F.zip_with(F.slice(tokens, F.lit(1), F.greatest(F.size(tokens) - 1, F.lit(0))), following, lambda a, b: F.concat_ws(" ", a, b))


def train_text_model(labelled: DataFrame, label: str, text: str = "text", pairs: bool = False, token: str = WORDS_AND_SIGNS, vocabulary: int = 20_000,
                     least_texts: float = 2.0, penalty: float = 1e-3, max_rows: int = 6_000) -> LinearTextModel:
    """Fit a multinomial model on which n-grams a text has.

    Rows without a label are ignored. Beyond ``max_rows`` labelled rows, an
    evenly hashed sample of about that many is used. An L1 penalty leaves few
    n-grams with a weight. The sample is small, so it is kept in few partitions:
    every step of the solver is then one stage of short tasks.
    """
    rows = labelled.where(F.col(label).isNotNull()).select(F.col(label).cast("string").alias("label"), F.col(text).alias("text"))
    share = min(1.0, max_rows / max(1, rows.count()))
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int(share * (1 << 30)))
    classes = sorted(r.label for r in sample.select("label").distinct().collect())
    if len(classes) < 2:
        return LinearTextModel(classes, [0.0] * len(classes), {}, token)
    grams = _tokens("text", token)
    if pairs:
        grams = F.concat(grams, _pairs(grams))
    index = F.array_position(F.lit(classes), F.col("label")) - 1
    prepared = sample.select(index.cast("double").alias("class"), grams.alias("grams")).repartition(4).cache()
    counted = CountVectorizer(inputCol="grams", outputCol="features", vocabSize=vocabulary, minDF=least_texts, binary=True).fit(prepared)
    fitted = LogisticRegression(labelCol="class", family="multinomial", regParam=penalty, elasticNetParam=1.0, maxIter=60, tol=1e-4,
                                standardization=False).fit(counted.transform(prepared))
    prepared.unpersist()
    table = fitted.coefficientMatrix.toArray().T
    weights = {g: w.tolist() for g, w in zip(counted.vocabulary, table) if w.any()}
    return LinearTextModel(classes, fitted.interceptVector.toArray().tolist(), weights, token)


def score_texts(rows: DataFrame, model: LinearTextModel, keys: list[str], text: str = "text") -> DataFrame:
    """Class logits of every text: ``keys``, ``tokens`` (their number) and ``logits`` (array in class order).

    ``keys`` tell the rows apart. A null or empty text has the intercepts alone.
    The weights, at most a vocabulary's rows, go to every task.
    """
    spark = rows.sparkSession
    table = spark.createDataFrame([(g, w) for g, w in model.weights.items()], "gram string, weights array<double>")
    parts = F.split("gram", " ")
    hashed = F.when(F.size(parts) > 1, F.xxhash64(F.xxhash64(parts[0]), F.xxhash64(F.get(parts, F.lit(1))))).otherwise(F.xxhash64(parts[0]))
    every = spark.createDataFrame([(_EVERY_TEXT, model.intercepts)], "gram long, weights array<double>")
    weights = table.select(hashed.alias("gram"), "weights").unionByName(every)
    hashes = rows.select(*keys, F.transform(_tokens(text, model.token), lambda t: F.xxhash64(t)).alias("hashes"))
    grams = F.col("hashes")
    if any(" " in g for g in model.weights):
        ahead = F.slice("hashes", F.lit(2), F.greatest(F.size("hashes") - 1, F.lit(0)))
        grams = F.concat(grams, F.zip_with("hashes", ahead, lambda a, b: F.xxhash64(a, b)))
    grams = F.array_append(F.array_distinct(grams), F.lit(_EVERY_TEXT).cast("long"))
    # An outer explode, since Spark puts a filter before a plain one that would split every text again.
    found = hashes.select(*keys, F.size("hashes").alias("tokens"), F.explode_outer(grams).alias("gram")).join(F.broadcast(weights), "gram")
    sums = [F.sum(F.col("weights")[k]).alias(f"l{k}") for k in range(len(model.classes))]
    return (found.groupBy(*keys).agg(F.max("tokens").alias("tokens"), *sums)
            .select(*keys, "tokens", F.array(*[f"l{k}" for k in range(len(model.classes))]).alias("logits")))


def posteriors(logits: str) -> Column:
    """Class probabilities from logits."""
    odds = F.transform(logits, lambda x: F.exp(x - F.array_max(logits)))
    return F.transform(odds, lambda x: x / F.aggregate(odds, F.lit(0.0), lambda total, y: total + y))
