"""Runnable jobs over the document tables; each takes ``(spark, data_dir)`` and reads whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.llm.decontamination import find_benchmark_passages
from shopframe.llm.hidden_markov import score_texts
from shopframe.llm.importance import resample_to_target
from shopframe.llm.language import identify_language, train_language_model
from shopframe.llm.licences import scan_licences, train_licence_model
from shopframe.llm.linear_text import train_text_model
from shopframe.llm.metric_tree import build_index, integer_vector, search_index
from shopframe.llm.mixing import labelled_domains, mixture_rates
from shopframe.llm.personal_data import personal_data_digests
from shopframe.llm.secret_scan import find_secrets, secret_digests, train_secret_model
from shopframe.llm.simhash import near_duplicate_groups
from shopframe.llm.spelling import spelling_variants
from shopframe.llm.storage import scratch_path
from shopframe.llm.token_files import read_token_files, write_token_files
from shopframe.sources.tables import table_path

#: Wanted shares of training tokens by kind of document.
DOMAIN_TARGETS = {"clean": 0.88, "noisy": 0.09, "toxic": 0.03}
#: The id that ends each document in the token files.
END_ID = 1


def read_corpus(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _fold(folds: int, fold: int):
    """Whether a document belongs to a fixed fold by its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def tokenizer_file() -> str:
    """The word tokenizer in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence families that documents name, one row per document and family."""
    docs = read_corpus(spark, data_dir)
    return scan_licences(docs, train_licence_model(docs))


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling rate per document that brings clean, noisy and toxic text to their target shares."""
    docs = read_corpus(spark, data_dir)
    model = train_text_model(labelled_domains(docs, read_corpus(spark, data_dir, "labels")), "domain")
    return mixture_rates(docs, model, DOMAIN_TARGETS)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every text, learned from two thirds of the labelled documents."""
    docs = read_corpus(spark, data_dir).withColumn("held_out", _fold(3, 1))
    model = train_language_model(docs.where("not held_out"))
    return identify_language(docs.select("doc_id", "held_out", "text"), model).drop("text")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item."""
    return find_benchmark_passages(read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of personal data in every text."""
    return personal_data_digests(read_corpus(spark, data_dir))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and return each one's place, length and checksum, read from the files."""
    path = scratch_path(spark, "tokens")
    write_token_files(read_corpus(spark, data_dir), path, tokenizer_file(), END_ID)
    return read_token_files(spark, path)


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every text under a model trained on six sevenths of the documents."""
    return score_texts(read_corpus(spark, data_dir), _fold(7, 2))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches among all embeddings for every hundredth one, by integer inner product."""
    vectors = read_corpus(spark, data_dir, "embeddings").select("vec_id", integer_vector("embedding").alias("vector")).where("vector is not null")
    return search_index(build_index(vectors), vectors.where("vec_id % 100 = 0"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_corpus(spark, data_dir))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def target_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight of every document by its likeness to the benchmark texts, and the tenth that is drawn."""
    return resample_to_target(read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of passwords, keys and tokens in every text."""
    docs = read_corpus(spark, data_dir)
    return secret_digests(find_secrets(docs, train_secret_model(docs)))


def vocabulary_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of the corpus with the frequent word that each is a variant of."""
    return spelling_variants(read_corpus(spark, data_dir))
