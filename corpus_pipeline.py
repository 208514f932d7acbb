"""From raw documents to token files, in stages that are written in between.

Every stage takes all documents that the one before has kept and returns their
columns again; the last returns what stands in the token files.  A null text has
no language and goes in the first stage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm import decontaminate, language, mixture, near_duplicates, token_files
from bazaar.session import cut


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose language is not recognised; fill in missing languages."""
    found = language.identify(docs, language.fit(docs)).where("not lang_rejected")
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.first_of_groups(docs, "doc_id")


def without_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    found = decontaminate.find_passages(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    bad = decontaminate.contaminated(decontaminate.hit_words(), F.col("n_words"))
    return found.where(~bad).select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat and thin out the documents of each source to its share of the mix."""
    mixed = mixture.repeat_documents(docs, "text", "source", ["doc_id", "size"])
    return mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def as_token_files(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Write the token files; return each document's place in them, as read back."""
    return token_files.through_files(docs)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("benchmark", without_benchmark),
    ("mixture", mixed_sources),
    ("token files", as_token_files),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Take the documents under ``root`` through all stages."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return reduce(lambda found, stage: cut(stage[1](spark, found, root), "stage"), STAGES, docs)
