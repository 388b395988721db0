"""Importance resampling, secret scan and spelling variants against plain reference code on rows made for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopframe.llm.importance import ngram_buckets, resample_to_target
from shopframe.llm.secret_scan import (SecretModel, best_tags, find_secrets, fit_secret_model, secret_digests,
                                       train_secret_model)
from shopframe.llm.spelling import CountTrie, one_edit_apart, spelling_variants

DOC = "doc_id long, text string"
ODD = [(None, None), (None, "lonely words here"), (7, ""), (7, " \n "), (8, "É½ß_日本 x" * 50)]


def test_ngram_buckets_equal_plain_checksums():
    text = "Ab-c 12 ÉÀ_x y\x00z"
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    assert ngram_buckets(text, 3, 999)[0].tolist() == [zlib.crc32(r.encode()) % 999 for r in runs]
    assert ngram_buckets(text, 3, 999)[1] == len(words)
    assert ngram_buckets(None, 2, 9)[0].tolist() == []


def _resampled(docs, target, buckets=10_000):
    def features(text):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return [zlib.crc32(w.encode()) % buckets for w in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)]

    source = Counter(b for _, text in docs for b in features(text))
    wanted = Counter(b for text in target for b in features(text))
    all_source, all_target = sum(source.values()), sum(wanted.values())
    rows = []
    for key, text in docs:
        found = features(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * (all_source + buckets) / ((source[b] + 1) * (all_target + buckets))))
                     for b in found)
        h = int(hashlib.sha256(f"2024:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        rows.append([key, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
    able = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    for rank, row in enumerate(able[:10 * len(able) // 100], 1):
        row[4] = rank
    return Counter(map(tuple, rows))


def test_resampling_equals_a_plain_loop(spark):
    rng = random.Random(3)
    words = ["alpha", "Beta", "gámma", "delta9", "x", "omega"] + [f"w{i}" for i in range(300)]
    docs = [(i, " ".join(rng.choices(words, k=rng.randrange(1, 60)))) for i in range(-5, 600)]
    docs += docs[:40] + ODD + [(None, docs[9][1] * 2)]
    target = [" ".join(rng.choices(words[:6], k=30)), None]
    frame = spark.createDataFrame(docs, DOC).withColumn("rank", F.lit("an input column of that name"))
    found = resample_to_target(frame, spark.createDataFrame([(t,) for t in target], "text string"))
    assert Counter(map(tuple, found.collect())) == _resampled(docs, target)
    assert resample_to_target(frame.limit(0), frame).count() == 0
    assert resample_to_target(frame, frame.limit(0)).where("rank is not null").count() > 0


def test_best_tags_equal_all_paths():
    rng = np.random.default_rng(5)
    for trial in range(60):
        steps = rng.normal(size=(3, 3)) * 2
        steps[0, 2] = -1e9
        scores = rng.normal(size=(7, 3)) * 4 + [3, 0, 0]
        scores[[0, -1]] = (0, -1e9, -1e9)

        def total(path):
            return sum(scores[i, t] for i, t in enumerate(path)) + sum(steps[a, b] for a, b in zip(path, path[1:]))

        best = max(product(range(3), repeat=7), key=total)
        assert best_tags(scores, SecretModel(frozenset(), {}, np.zeros(0), np.zeros(0), steps)).tolist() == list(best)


#: Invented credentials in the forms that the strict patterns know, and one that they do not.
def _invented_lines(rng, n):
    code = lambda signs, size: "".join(rng.choices(signs, k=size))
    prose = lambda: " ".join(rng.choices("the quick brown fox jumps over lazy dogs near 42 old houses, again.".split(), k=8))
    for i in range(n):
        yield (f"{prose()} password={code('0123456789abcdef', 18)} {prose()}", f"{prose()} AKIA{code('ABCDEFGH234567', 16)} {prose()}",
               f'{prose()} token = "{code("0123456789abcdef", 40)}" {prose()}', prose(), prose())[i % 5]


def test_secrets_of_unlisted_form_are_tagged(spark):
    rng = random.Random(2)
    docs = [(i, line) for i, line in enumerate(_invented_lines(rng, 600))]
    model = train_secret_model(spark.createDataFrame(docs, DOC))
    # Invented: no strict pattern knows this key name or the mixed letters.
    fresh = [(1, "the fox pwd = \"b7QdZ7aa4Xa5fJc78305\" near old houses"), (2, "the lazy dogs jumps over 42 houses, again."), *ODD]
    found = {(r.doc_id, r.n_assign + r.n_access + r.n_hex, r.spans) for r in secret_digests(find_secrets(spark.createDataFrame(fresh, DOC), model)).collect()}
    assert found == {(1, 0, "tagged:15:35"), (2, 0, ""), (None, 0, ""), (7, 0, ""), (8, 0, "")}


def test_strict_secrets_always_stay(spark):
    # Invented strings around the patterns' edges.
    texts = ["é token=token: abcdefghijklmnop", "PassWord : 'abcdefghijkl' api-key=abcdefghijklm apikey=abcdefghijklm", "AKIA" * 5 + "x" + "a1" * 9,
             "passwords=aaaaaaaaaaaaaa ſecret=aaaaaaaaaaaa toKen=aaaaaaaaaaaaaaa", None, "f" * 15 + "g" + "0" * 16]
    patterns = {"assign": (r"(?ia)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 12),
                "access": (r"AKIA[A-Z0-9]+", 0, 18), "hex": (r"[0-9a-f]+", 0, 16)}
    expected = {}
    for i, text in enumerate(texts):
        spans = [(m.start(), at, f"{kind}:{m.start()}:{m.end()}") for at, (kind, (pattern, group, least)) in enumerate(patterns.items())
                 for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
        expected[i] = hashlib.sha256(",".join(s for *_, s in sorted(spans)).encode()).hexdigest()
    docs = spark.createDataFrame(list(enumerate(texts)), DOC)
    found = secret_digests(find_secrets(docs, fit_secret_model([], []))).collect()
    assert {r.doc_id: r.base_sha256 for r in found} == expected
    assert find_secrets(docs.limit(0), train_secret_model(docs.limit(0))).count() == 0


def _one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_trie_finds_every_pair_one_edit_apart():
    rng = random.Random(4)
    words = sorted({bytes(rng.choices(b"etnab\xe9q", k=rng.randrange(1, 7))) for _ in range(1500)})
    expected = {frozenset((a, b)) for i, a in enumerate(words) for b in words[:i] if _one_edit(a, b)}
    found = list(CountTrie(words).near(words))
    assert len(found) == len(expected) and {frozenset(p) for p in found} == expected
    assert one_edit_apart(b"abc", b"abxc") and not one_edit_apart(b"abc", b"acbx")


@pytest.mark.parametrize("branch_words", [50_000, 20])
def test_variants_equal_all_pairs(spark, monkeypatch, branch_words):
    monkeypatch.setattr("shopframe.llm.spelling.BRANCH_WORDS", branch_words)
    rng = random.Random(6)
    base = ["".join(rng.choices("etnaisé", k=rng.randrange(7, 10))) for _ in range(12)]

    def typed():
        word = rng.choice(base[:1] * 60 + base[:4] * 8 + base)
        at = rng.randrange(len(word))
        return word if rng.random() < 0.9 else word[:at] + rng.choice("etÿ") + word[at + rng.randrange(2):]

    docs = [(i, rng.choice([" ", "1", "_×-"]).join(w.upper() if i % 9 == 0 else w for w in (typed() for _ in range(30)))) for i in range(300)]
    docs += docs[:20] + ODD + [(5, "letterses" * 3_000), (6, "letterses" * 3_000)]
    counts = Counter()
    for key, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{'' if key is None else key}:{run}".encode())
            counts[run[:h % len(run)] + run[h % len(run) + 1:] if h % 31 == 0 else run] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = defaultdict(list)
    for a in counts:
        near[a] = [b for b in counts if abs(len(a) - len(b)) < 2 and a != b and _one_edit(a, b)]
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[word] = best if best and counts[best] >= 10 * counts[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    expected = {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}
    frame = spark.createDataFrame(docs, DOC).withColumn("n", F.lit("an input column of that name"))
    found = [tuple(r) for r in spelling_variants(frame).collect()]
    assert len(found) == len(expected) and set(found) == expected
    assert any(form.values()) and spelling_variants(frame.limit(0)).count() == 0
