"""The stages of the corpus pipeline on small tables made for the tests: odd columns, missing and repeated ids, no rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from shopframe.llm.decontamination import drop_contaminated
from shopframe.llm.language import identify_language, train_language_model
from shopframe.llm.metric_tree import build_index, search_index
from shopframe.llm.mixing import apply_rates

DOC = "doc_id long, text string, lang string, score string, lang_pred string, copies string, text_hash string, doc string"


def _docs(spark, rows):
    return spark.createDataFrame([(key, text, lang, "s", "p", "c", "h", "d") for key, text, lang in rows], DOC)


def test_language_stage_keeps_columns_and_rows(spark):
    rows = [(1, "the cat and the dog", "en"), (1, "le chat et le chien", "fr"), (None, "the dog", None), (None, "½ ²", "en"),
            (2, "12 _ !", "en"), (3, None, "fr"), (1, "the cat and the dog", "en")]
    docs = _docs(spark, rows)
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(kept.collect(), key=str) == sorted(_docs(spark, [rows[i] for i in (0, 1, 2, 6)]).collect(), key=str)
    assert corpus_pipeline.keep_known_languages(spark, docs.limit(0), "").count() == 0


def test_number_signs_are_no_letters(spark):
    docs = _docs(spark, [(1, "the cat", "en"), (2, "½ ² ⅷ", "en")])
    found = identify_language(docs, train_language_model(docs)).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {1: "en", 2: "und"}


def test_a_small_language_keeps_its_words(spark):
    rows = [(i, f"common{chr(97 + i % 26)}{chr(97 + i // 26)} the words", "en") for i in range(300)] + [(999, "seltene wörter", "de")]
    model = train_language_model(_docs(spark, rows), max_words=20)
    assert {"seltene", "wörter", "the", "words"} <= set(model.words) and len(model.words) < 60


def test_small_rates_keep_their_share(spark):
    docs = _docs(spark, [(i, f"text {i}", None) for i in range(20_000)])
    kept = apply_rates(docs, docs.select("doc_id", F.lit(0.019).alias("rate")))
    assert kept.columns == docs.columns and 300 < kept.count() < 460
    assert apply_rates(docs.limit(50), docs.select("doc_id", F.lit(1.0).alias("rate"))).count() == 50


def test_only_contaminated_rows_go(spark):
    item = "which of these four answers names the largest planet that circles our own sun today"
    rows = [(None, f"before {item} after", None), (None, "a clean text without an id", None), (5, item, None), (5, "a clean text", None),
            (6, None, None), (7, "", None)]
    docs = _docs(spark, rows)
    kept = drop_contaminated(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert kept.columns == docs.columns
    assert sorted(r.text or "-" for r in kept.collect()) == ["-", "-", "a clean text", "a clean text without an id"]


def test_search_among_copies_of_the_longest_vector(spark):
    rng = np.random.default_rng(8)
    vectors = rng.integers(-900, 900, (700, 16))
    vectors[200:500] = vectors[(vectors**2).sum(axis=1).argmax()]
    rows = spark.createDataFrame([(int(i), v.tolist()) for i, v in enumerate(vectors)], "vec_id long, vector array<long>")
    found = search_index(build_index(rows, tree_rows=350), rows.where("vec_id % 5 = 0")).collect()
    scores = vectors @ vectors.T
    expected = {(q, rank, i, int(scores[q, i])) for q in range(0, 700, 5)
                for rank, i in enumerate(sorted(set(range(700)) - {q}, key=lambda i: (-scores[q, i], i))[:10], 1)}
    assert {tuple(r) for r in found} == expected
