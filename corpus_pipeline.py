"""From raw documents to token files: the stages of a training corpus, in order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.llm import jobs
from shopframe.llm.decontamination import drop_contaminated
from shopframe.llm.language import UNDETERMINED, identify_language, train_language_model
from shopframe.llm.linear_text import train_text_model
from shopframe.llm.mixing import apply_rates, labelled_domains, thinning_rates
from shopframe.llm.simhash import drop_near_duplicates
from shopframe.llm.storage import scratch_path
from shopframe.llm.token_files import read_token_files, write_token_files


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is in no language: null, or without any letter. Repeated rows stay."""
    found = identify_language(docs.select(F.struct("*").alias("doc"), "text"), train_language_model(docs))
    return found.where(F.col("lang_pred") != UNDETERMINED).select("doc.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every near-duplicate group."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, jobs.read_corpus(spark, sf_dir, "benchmark"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Thin out noisy and toxic documents where they exceed their target shares; clean ones stay."""
    model = train_text_model(labelled_domains(docs, jobs.read_corpus(spark, sf_dir, "labels")), "domain")
    return apply_rates(docs, thinning_rates(docs, model, "clean", jobs.DOMAIN_TARGETS))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the documents as token files and list what they hold."""
    path = scratch_path(spark, "corpus-tokens")
    write_token_files(docs, path, jobs.tokenizer_file(), jobs.END_ID)
    return read_token_files(spark, path)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", keep_uncontaminated),
    ("source mixing", mix_to_targets),
    ("token output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each written to shared storage and read again by the next."""
    docs = jobs.read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
