"""Corpus jobs over the tables of a data folder, one function per result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripdemand.llm.bpe import read_ranks, token_digests
from tripdemand.llm.chat import rotate_perspectives
from tripdemand.llm.language import identify_language, train_language_model
from tripdemand.llm.minhash import near_duplicates
from tripdemand.llm.mixing import mix_sources
from tripdemand.llm.personal import KINDS, find_personal_data
from tripdemand.llm.quality import score_quality, train_quality_model
from tripdemand.llm.rules import apply_quality_rules
from tripdemand.llm.substrings import remove_repeats
from tripdemand.llm.text import WORD_PATTERN
from tripdemand.llm.topk import exact_top_k


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _remainder(of: int) -> Column:
    """A fixed fold of each document, from a checksum of its doc_id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of


def vocabulary_path(name: str = "byte_bpe_50k.tiktoken") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words each document gives to a mix in which the sources weigh 5, 2, 1, repeating."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "source", "text")
    mixed = mix_sources(docs, weights=(5, 2, 1), most=3)
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document; a third is held out of training."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.coalesce(_remainder(3) == 1, F.lit(False))
    model = train_language_model(docs.where(~held_out))
    return identify_language(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")


def documents_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of each document and whether the quality rules keep it."""
    return apply_quality_rules(_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document; a fifth of the labels is held out of training."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.coalesce(_remainder(5) == 0, F.lit(False))
    labels = _table(spark, data_dir, "labels").where(~held_out).withColumnRenamed("quality", "label")
    scored = score_quality(
        docs.select("doc_id", "text", held_out.alias("held_out")), train_quality_model(docs, labels)
    )
    return scored.drop("text").withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of each document's tokens, and a digest of the text they decode to."""
    return token_digests(_table(spark, data_dir, "documents"), read_ranks(vocabulary_path()))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near copies, by word pairs that are 80 % alike."""
    return near_duplicates(_table(spark, data_dir, "documents"), length=2, percent=80)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words each document loses to repeated passages, with a digest of the words it keeps."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    words = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(f"({WORD_PATTERN})"))
    return remove_repeats(docs, window=35).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.array_join(words, " "), 256).alias("kept_sha256")
    )


def conversation_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each conversation rendered for every participant, with the characters to learn."""
    return rotate_perspectives(_table(spark, data_dir, "conversations"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector, by inner product of whole sixty-fourths."""
    usable = "x -> x is not null and not isnan(x) and abs(x) < double('infinity')"
    vectors = (
        _table(spark, data_dir, "embeddings")
        .where(f"embedding is not null and forall(embedding, {usable})")
        .select("vec_id", F.transform("embedding", lambda x: F.floor(64 * x.cast("double"))).alias("vector"))
    )
    return exact_top_k(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: counts of strict forms, their digest, and all spans."""
    found = find_personal_data(_table(spark, data_dir, "documents").select("doc_id", "text"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter(strict, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    strict = F.filter("spans", lambda s: s["strict"])
    return found.select(
        "doc_id",
        *map(number, KINDS),
        F.sha2(joined(strict), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )
