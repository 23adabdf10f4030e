"""From raw documents to token ids: the stages of a training corpus.

Each stage takes (spark, docs, data_dir) and returns a DataFrame.  All but the
last return the columns of ``documents``: doc_id, text, lang, source, n_chars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripdemand.llm.bpe import encode_texts, read_ranks
from tripdemand.llm.jobs import vocabulary_path
from tripdemand.llm.language import UNDETERMINED, identify_language, train_language_model
from tripdemand.llm.minhash import keep_first_copies
from tripdemand.llm.mixing import mix_sources
from tripdemand.llm.substrings import remove_repeats
from tripdemand.session import materialize

# Share of the evidence from which a predicted language replaces the one given.
OVERRULES = 0.9999


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without a letter, which have no language; fill in missing languages and correct wrong ones.

    Ambiguous texts stay with the language they came with, or without one.
    """
    found = identify_language(docs, train_language_model(docs)).where(F.col("lang_pred") != UNDETERMINED)
    trusted = ~F.col("ambiguous") & (F.col("lang").isNull() | (F.col("score") >= OVERRULES))
    return found.withColumn("lang", F.when(trusted, F.col("lang_pred")).otherwise(F.col("lang"))).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of every group of near copies, so that the next stage does not cut them all."""
    return keep_first_copies(docs, length=5, percent=80)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 35 words or more that occur elsewhere too."""
    cut = remove_repeats(docs.drop("n_chars"), window=35)
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out and repeat documents so that the sources weigh 5, 2, 1, repeating."""
    mixed = mix_sources(docs, weights=(5, 2, 1), most=3)
    return mixed.withColumn("copy", F.explode(F.expr("array_repeat(0, copies)"))).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the token ids of every text."""
    return encode_texts(docs, read_ranks(vocabulary_path()))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("mix", mix_to_weights),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a data folder.

    Each stage reads the written result of the one before; the last stays lazy.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir), name)
    return STAGES[-1][1](spark, docs, data_dir)
