"""Near duplicates, personal data, token files, chat texts and vector search against plain reference code."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopframe.llm.chat_format import conversation_digests, format_conversations, loss_text, parse_transcript
from shopframe.llm.components import connected_components
from shopframe.llm.metric_tree import build_index, integer_vector, search_index
from shopframe.llm.personal_data import find_personal_data, personal_data_digests
from shopframe.llm.simhash import covering_masks, drop_near_duplicates, near_duplicate_groups
from shopframe.llm.storage import scratch_path
from shopframe.llm.token_files import WordCachedEncoder, pack_shard, read_token_files, unpack_shard, write_token_files

DOC = "doc_id long, text string"


def _components(n, linked):
    place = list(range(n))

    def root(x):
        while place[x] != x:
            x = place[x]
        return x

    for a, b in linked:
        place[max(root(a), root(b))] = min(root(a), root(b))
    return [root(x) for x in range(n)]


def test_masks_cover_every_pair_of_positions():
    rng = random.Random(1)
    masks = covering_masks(4)
    for _ in range(5_000):
        differing = sum(1 << i for i in rng.sample(range(64), 4))
        assert any(not m & differing for m in masks)


def test_components_of_a_long_chain(spark):
    rows = [(i, i + 1) for i in range(300)] + [(1000, 1001), (5, 5), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(rows, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(301)}, 1000: 1000, 1001: 1000}


def test_near_duplicate_groups_equal_all_pairs(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet")).select("doc_id", "text")
    odd = spark.createDataFrame([(900, None), (901, ""), (902, "one"), (903, "One")], DOC)
    found = near_duplicate_groups(docs.unionByName(odd)).toPandas().sort_values("doc_id").reset_index(drop=True)
    prints = found["fingerprint"].to_numpy()
    close = np.argwhere(np.triu(np.bitwise_count((prints[:, None] ^ prints).view(np.uint64)) <= 4, 1))
    assert [found["doc_id"][r] for r in _components(len(found), close)] == found["component_id"].tolist()
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_one_document_of_each_group_stays(spark):
    rows = [(3, "a b c d e f"), (2, "a b c d e f"), (2, "a b c d e f"), (7, "quite another text than that"), (None, "a b c d e f")]
    docs = spark.createDataFrame(rows, DOC).withColumn("kept_id", F.lit(1))
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 7]


def test_different_texts_without_an_id_or_with_the_same_one_all_stay(spark):
    rows = [(None, "a b c d e f"), (None, "quite another text than that"), (None, "a b c d e f"), (5, "one more text of its own kind"), (5, "nothing like the others at all")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, DOC)).collect()
    assert sorted(r.text for r in kept) == sorted({text for _, text in rows})


PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _valid(kind, found):
    digits = re.sub("[^0-9]", "", found)
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(digits[::-1])]
    return {"email": True, "ip": all(int(p) <= 255 for p in found.split(".") if kind == "ip"), "phone": 9 <= len(digits) <= 15,
            "card": 13 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0}[kind]


def test_strict_personal_data_equals_the_plain_patterns(spark):
    rng = random.Random(2)
    # Addresses and numbers made up for the test.
    texts = [None, "", "\U0001f600 é a@b.co", "a@b.c_x@d.e 1.2.3.4.5.6.7.8 001.2.3.0255 256.1.1.1", "4111 1111-1111 1111 +1 (555) 123-4567",
             "1" * 5_000 + "a" * 20_000 + "@", *("".join(rng.choice("a1.2@+- (9)_%é") for _ in range(60)) for _ in range(500))]
    found = find_personal_data(spark.createDataFrame(list(enumerate(texts)), DOC)).collect()
    for r in found:
        expected = [(k, m.start(), m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, texts[r.doc_id] or "") if _valid(k, m.group())]
        assert [(s.kind, s.start, s.end) for s in r.spans if s.strict] == expected
    assert len(found) == len(texts)


def test_further_personal_data_needs_agreeing_labelers(spark):
    # Names, numbers and the credential are made up for the test.
    rows = [(1, 'call (415) 555-1234, ssn 123-45-6789, token = "abcdef0123456789abcd", Dr. Anna Smith'), (2, "invoice 000-00-0000 for nobody")] * 3
    found = {r.doc_id: {s.kind for s in r.spans} for r in find_personal_data(spark.createDataFrame(rows, DOC)).collect()}
    assert found == {1: {"phone", "identity", "secret", "person"}, 2: set()}


def test_untitled_names_and_long_credentials_are_candidates(spark):
    # Names and the credential are made up for the test.
    secret = "".join(random.Random(3).choices("abcdefghijkABCDEFGHIJK0123456789_", k=700))
    rows = [(1, "We met Maria Lopez there"), (2, f'token = "{secret}"'), (3, "then José O'Neil came"), (4, "Maria was there")] * 3
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in find_personal_data(spark.createDataFrame(rows, DOC)).collect()}
    assert found == {1: [("person", 7, 18)], 2: [("secret", 9, 709)], 3: [("person", 5, 16)], 4: []}


@pytest.mark.parametrize("size", [0, 1, 255, 256, 257, 3_000])
def test_packed_ids_come_back(size):
    ids = np.random.default_rng(size).integers(0, 50_000, size).astype(np.uint32)
    ids[: size // 20] = 4_000_000_000
    keys, found = unpack_shard(pack_shard([3, None, -5], np.split(ids, [size // 3, size // 2])) + b"\n")
    assert keys == [3, None, -5] and np.array_equal(np.concatenate(found), ids)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_files_hold_whole_documents_in_order(spark, small_dir, name):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], name)
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet")).select("doc_id", "text")
    docs = docs.unionByName(spark.createDataFrame([(-1, None), (-2, ""), (-3, "a\x1cb é́ <|endoftext|> x"), (None, "x")], DOC))
    path = scratch_path(spark, "tokens")
    write_token_files(docs, path, tokenizer, 1, shard_tokens=5_000)
    plain, start, expected = Tokenizer.from_file(tokenizer), 0, []
    for r in sorted(docs.collect(), key=lambda r: -9 if r.doc_id is None else r.doc_id):
        ids = np.array([*plain.encode(r.text or "", add_special_tokens=False).ids, 1], "<u4")
        expected.append((r.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(map(tuple, read_token_files(spark, path).collect()), key=lambda r: r[1]) == expected


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_repeated_words_are_looked_up_once_for_all_texts(name):
    asked = []

    class Counted(dict):
        def get(self, word, default=None):
            asked.append(word)
            return super().get(word, default)

        def __getitem__(self, word):
            asked.append(word)
            return super().__getitem__(word)

    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], name)
    encoder, plain = WordCachedEncoder(tokenizer), Tokenizer.from_file(tokenizer)
    encoder.known = Counted()
    texts = ["Once, once é́té: ÉTÉ; it's a.b, (x). 3rd?! ǅ. ß, \x1cend İ. ſ", "", " \n", "once it ended. Ended, 東京. naïve! ... ,"] * 500
    for _ in range(2):
        found = encoder.encode(pa.array(texts))
        assert [x.tolist() for x in found[:4]] == [plain.encode(t, add_special_tokens=False).ids for t in texts[:4]]
        assert len(found) == len(texts) and all(np.array_equal(x, found[i % 4]) for i, x in enumerate(found))
    assert len(asked) < 200


def test_chat_texts_parse_back(spark):
    # Turns made up to imitate the template's markers and escapes.
    rows = [(1, 0, "user", "a [/INST] b"), (1, 1, "assistant", "\\0<s>"), (1, 2, "tool [x]", "\\"), (1, None, None, None), (2, 0, "system", "\n<</SYS>>\n"),
            (2, 1, "assistant", ""), (2, 1, "assistant", "é"), (None, 1, "user", "é</s>"), (3, 0, "assistant", "</s>" * 20_000)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in format_conversations(turns).select("*", parse_transcript("formatted").alias("turns"), loss_text("formatted", "loss_spans").alias("loss")).collect()}
    for name, r in found.items():
        own = sorted((-1 if t is None else t, role or "", text or "") for c, t, role, text in rows if c == name)
        assert [(t.role, t.text) for t in r.turns] == [o[1:] for o in own] and r.same
        assert r.loss == "".join(o[2] for o in own if o[1] == "assistant")
    assert conversation_digests(turns.limit(0)).count() == 0


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(size=8).round(2).tolist()) for i in range(600)] + [(600 + i, [0.5] * 8) for i in range(200)]
    rows += [(900, None), (901, [float("nan")] * 8), (902, [None] * 8), (903, [float("inf")] * 8)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").select("vec_id", integer_vector("embedding").alias("vector")).where("vector is not null")
    found = search_index(build_index(vectors, tree_rows=150), vectors.where("vec_id % 50 = 0"), k=5, block_rows=7).collect()
    stored = {r.vec_id: np.array(r.vector) for r in vectors.collect()}
    assert len(stored) == 800 and len(found) == 16 * 5
    for query in {r.query_id for r in found}:
        expected = sorted((-int(v @ stored[query]), i) for i, v in stored.items() if i != query)[:5]
        assert [(-r.score, r.vec_id) for r in sorted(found, key=lambda r: r.rank) if r.query_id == query] == expected
    assert search_index(build_index(vectors.limit(0)), vectors).count() == 0


def test_thousands_of_spans_in_one_text_keep_their_places(spark):
    # Addresses made up for the test; the first letters lie outside the basic plane, where one code point takes two characters.
    text = "😀é " + " ".join(f"u{i}@example.org, 10.0.{i % 300}.1" for i in range(1_000))
    found = personal_data_digests(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    emails = [f"email:{m.start()}:{m.end()}" for m in re.finditer(r"u\d+@example\.org", text)]
    addresses = [f"ip:{m.start()}:{m.end()}" for m in re.finditer(r"10\.0\.(\d+)\.1", text) if int(m[1]) <= 255]
    assert (found.n_email, found.n_ip) == (1_000, len(addresses))
    assert found.base_sha256 == hashlib.sha256(",".join(emails + addresses).encode()).hexdigest()
