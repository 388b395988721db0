"""Language, likelihood, licence, mixing and decontamination on small tables with odd rows."""

from __future__ import annotations

import itertools
import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shopframe.llm import hidden_markov as hm
from shopframe.llm.decontamination import drop_contaminated, find_benchmark_passages
from shopframe.llm.language import identify_language, train_language_model
from shopframe.llm.licences import scan_licences, train_licence_model
from shopframe.llm.linear_text import train_text_model
from shopframe.llm.mixing import apply_rates, mixture_rates, thinning_rates

DOC = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def docs(spark, small_dir):
    return spark.read.parquet(os.path.join(small_dir, "documents.parquet")).cache()


def test_language_of_held_out_texts(spark, docs):
    model = train_language_model(docs.where("doc_id % 2 = 0"))
    found = identify_language(docs.where("doc_id % 2 = 1"), model)
    assert found.where("lang_pred <> lang").count() <= 0.03 * found.count()
    odd = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "12 %%", "x"), (4, "the and of " * 50_000, "x")], DOC).withColumn("score", F.lit("old"))
    got = {r.doc_id: r for r in identify_language(odd, model).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3, 4)] == ["und", "und", "und", "en"] and 0 <= got[4].score <= 1
    nobody = train_language_model(docs.limit(0))
    assert identify_language(odd, nobody).where("lang_pred <> 'und'").count() == 0


def _paths(model, sequence):
    for path in itertools.product(range(len(model.start)), repeat=len(sequence)):
        chance = model.start[path[0]] * model.emit[sequence[0], path[0]]
        for a, b, symbol in zip(path, path[1:], sequence[1:]):
            chance *= model.move[a, b] * model.emit[symbol, b]
        yield path, chance


def test_recursions_equal_the_sum_over_all_paths():
    rng = np.random.default_rng(0)
    model = hm.HiddenMarkovModel(rng.dirichlet(np.ones(3)), rng.dirichlet(np.ones(3), 3), rng.dirichlet(np.ones(5), 3).T)
    sequences = [rng.integers(0, 5, n).astype(np.uint16) for n in (1, 4, 3, 4)]
    totals = [sum(c for _, c in _paths(model, s)) for s in sequences]
    assert np.allclose(np.log10(totals), model.log10_likelihood(sequences))
    starts, moves, emissions = np.zeros(3), np.zeros((3, 3)), np.zeros((5, 3))
    for s, total in zip(sequences, totals):
        for path, chance in _paths(model, s):
            starts[path[0]] += chance / total
            for a, b in zip(path, path[1:]):
                moves[a, b] += chance / total
            for state, symbol in zip(path, s):
                emissions[symbol, state] += chance / total
    for expected, found in zip((starts, moves, emissions), hm.expected_counts(model, sequences)):
        assert np.allclose(expected, found)


def test_pieces_of_a_long_text_count_like_the_whole():
    rng = np.random.default_rng(1)
    model = hm.HiddenMarkovModel(rng.dirichlet(np.ones(3)), 0.8 * np.eye(3) + 0.2 / 3, rng.dirichlet(np.ones(5), 3).T)
    texts = [rng.integers(0, 5, n).astype(np.uint16) for n in (2_000, 256, 1, 257, 300)]
    whole = hm.expected_counts(model, texts)
    parts = [hm.expected_counts(model, pieces, own) for pieces, own in hm._pieces([t.tobytes() for t in texts])]
    for k, expected in enumerate(whole):
        assert np.allclose(expected, sum(p[k] for p in parts), rtol=1e-3)
    assert np.isclose(sum(p[1].sum() for p in parts), sum(len(t) - 1 for t in texts))


def test_many_texts_are_trained_on_side_by_side():
    # numpy's cost per step is shared by all sequences of a list, so short lists would multiply it.
    texts = [np.zeros(300, np.uint16).tobytes()] * 2_500
    assert [len(pieces) for pieces, _ in hm._pieces(texts)] == [5_000]


def test_words_are_numbered_in_reading_order():
    # Made-up texts with all kinds of white space, and with signs that only look like it.
    texts = ["", None, " \t", "  The the\x0b\x0cÉT\u00c9 \r\n", "a\x1cb\x85c\u00a0d\x00 e THE", "\u2003x"]
    words, places, rows = hm._number_words(pa.array(texts, pa.string()))
    found = [(int(row), words[int(place)].as_py().encode()) for row, place in zip(rows, places)]
    assert found == [(row, word) for row, text in enumerate(texts) for word in (text or "").encode().lower().split()]


def test_likelihood_beats_word_counts_and_known_words_are_exact(spark, docs):
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "neverseen the"), (-3, "the")], "doc_id long, text string")
    rows = docs.select("doc_id", "text").unionByName(odd)
    found = hm.score_texts(rows, F.col("doc_id") % 5 == 1, frequent_words=300, own_classes=100, endings=16).collect()
    texts = [(r.doc_id, (r.text or "").encode().lower().split() + [None]) for r in rows.collect()]
    counts = Counter(w for i, t in texts if i % 5 != 1 or i < 0 for w in t)
    bottom = counts.total() + len(counts) + 1
    expected = sorted((i, len(t), sum(w in counts for w in t), round(sum(math.log10((counts[w] + 1) / bottom) for w in t), 4)) for i, t in texts)
    assert sorted((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 4)) for r in found) == expected
    assert {r.train_tokens for r in found} == {counts.total()}
    held = [r for r in found if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


@pytest.fixture(scope="module")
def licence_model(docs):
    return train_licence_model(docs)


def test_licence_notices_are_found_and_other_texts_left_alone(spark, licence_model):
    model = licence_model
    rows = [(1, "Some text here.\nReleased under the MIT License.\nMore text."), (2, "Licensed under the Apache License, Version 2.0."), (3, None),
            (4, ""), (5, "the and of it was in"), (6, "All rights reserved."), (7, "x " * 100_000 + "\nLicensed under CC BY-NC 4.0."), (2, "y")]
    found = scan_licences(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()
    assert {(r.doc_id, r.licence) for r in found} == {(1, "mit"), (2, "apache"), (6, "proprietary"), (7, "cc-by-nc")}
    assert next(r.paragraph for r in found if r.doc_id == 1) == 1
    assert scan_licences(spark.createDataFrame([], "doc_id long, text string"), model).count() == 0


def test_mixture_meets_its_targets(spark):
    rows = [(i, f"{'apple pear' if i % 4 else 'iron steel'} common {i}", "fruit" if i % 4 else "metal") for i in range(400)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    model = train_text_model(labelled, "domain")
    rates = mixture_rates(labelled, model, {"fruit": 0.5, "metal": 0.5}).toPandas()
    tokens = (np.stack(rates["domain_shares"]) * (rates["tokens"] * rates["rate"]).to_numpy()[:, None]).sum(axis=0)
    assert (rates["rate"] >= 0).all() and abs(tokens[0] / tokens.sum() - 0.5) < 0.01
    kept = apply_rates(labelled, spark.createDataFrame(rates[["doc_id", "rate"]]))
    assert kept.columns == labelled.columns and kept.where("domain = 'metal'").count() == 100 and 60 < kept.where("domain = 'fruit'").count() < 140
    odd = spark.createDataFrame([(1, None), (1, ""), (None, "apple")], "doc_id long, text string")
    assert mixture_rates(odd, model, {"fruit": 1.0}).count() == 3
    assert mixture_rates(odd.limit(0), model, {"fruit": 1.0}).count() == 0


def test_wrapped_licence_notices_are_found(spark, licence_model):
    header = ("First line.\n# This {} is free software: you can redistribute it and/or modify\n# it under the terms of the GNU {}General Public License as\n"
              "# published by the Free Software Foundation, either version 3 of the\n# License, or (at your option) any later version.\nLast line.")
    rows = [("gpl", header.format("program", "")), ("agpl", header.format("program", "Affero ")), ("lgpl", header.format("library", "Lesser ")),
            ("bsd", "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions\nare met:")]
    found = scan_licences(spark.createDataFrame(rows, "doc_id string, text string"), licence_model).collect()
    assert sorted((r.doc_id, r.licence, r.paragraph) for r in found) == [("agpl", "agpl", 1), ("bsd", "bsd", 0), ("gpl", "gpl", 1), ("lgpl", "lgpl", 1)]


def test_licence_family_needs_its_name_and_one_line_may_have_several(spark, licence_model):
    terms = "This program is free software; you can redistribute it and/or modify it under the terms of the "
    rows = [("mpl", terms + "Mozilla Public License, v. 2.0."), ("other", terms + "CeCILL license."), ("gpl", terms + "GNU General Public License."),
            ("two", "Licensed under the Apache License, Version 2.0. Released under the MIT License.")]
    found = scan_licences(spark.createDataFrame(rows, "doc_id string, text string"), licence_model).collect()
    assert sorted((r.doc_id, r.licence) for r in found) == [("gpl", "gpl"), ("mpl", "mpl"), ("two", "apache"), ("two", "mit")]


@pytest.mark.parametrize(("noisy", "left"), [(4, (4, 4)), (200, (20, 60))])
def test_thinning_keeps_all_of_the_whole_domain(spark, noisy, left):
    rows = [(i if i % 3 else None, f"{'iron steel' if i < noisy else 'apple pear'} common {i}", "noisy" if i < noisy else "clean") for i in range(noisy + 396)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    model = train_text_model(docs, "domain")
    kept = apply_rates(docs, thinning_rates(docs, model, "clean", {"clean": 0.9, "noisy": 0.1}))
    assert kept.columns == docs.columns and kept.where("domain = 'clean'").count() == 396
    assert left[0] <= kept.where("domain = 'noisy'").count() <= left[1]
    assert thinning_rates(docs, model, "absent", {"noisy": 0.1}).where("rate <> 1").count() == 0


def test_benchmark_passages_with_changed_words(spark):
    item = " ".join(f"word{i}" for i in range(30))
    changed = item.upper().replace("WORD7 ", "other ").replace("WORD20", "else!")
    rows = [(1, f"before {item}, after"), (2, f"{'x ' * 50_000}{changed}"), (3, " ".join(item.split()[:12])), (4, None), (5, ""), (6, item), (6, item), (None, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("item_id", F.lit("own"))
    benchmark = spark.createDataFrame([(9, item), (8, "too short"), (7, None)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_benchmark_passages(docs, benchmark).collect()} == {(1, 9), (2, 9), (6, 9)}
    assert {r.doc_id for r in drop_contaminated(docs, benchmark).collect()} == {3, 4, 5, None}
    assert find_benchmark_passages(docs, benchmark.limit(0)).count() == 0


def test_short_benchmark_items_and_long_copied_parts(spark):
    long = [f"word{i}" for i in range(59)]
    rows = [(1, "So: what is the capital of France? Paris"), (2, "what is the capital city of France"), (3, " ".join(long[5:44])), (4, " ".join(long[:15])), (5, None), (6, "why")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, "What is the capital of France?"), (8, " ".join(long)), (9, "Why?"), (10, "")], "item_id long, text string")
    found = find_benchmark_passages(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id, r.matched_words, r.item_words) for r in found} == {(1, 7, 6, 6), (3, 8, 39, 59), (6, 9, 1, 1)}


def test_long_benchmark_items_with_changes_are_matched_whole(spark):
    item = [f"word{i}" for i in range(3_000)]
    changed = ["other" if i % 40 == 0 else w for i, w in enumerate(item)]
    docs = spark.createDataFrame([(1, "so " + " ".join(changed)), (1, " ".join(item[::-1])), (None, " ".join(item[:1_000])), (2, "so")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, " ".join(item[100:120])), (8, None)], "item_id long, text string")
    found = find_benchmark_passages(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id, r.matched_words, r.item_words) for r in found} == {(1, 7, 2_925, 3_000), (None, 7, 1_000, 3_000), (1, 8, 20, 20), (None, 8, 20, 20)}
