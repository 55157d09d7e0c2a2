"""From raw documents to packed training sequences, one stage after the other.

Each stage works on everything the stage before it kept.  Its result is written
as Parquet in the folder that the cluster shares, so a lost executor repeats
tasks of one stage at most.

Documents have doc_id, text and lang.  Ids may be missing or repeat: rows are told
apart by their text, too.  A null text counts as empty; it has no language, so it
goes in the first stage.  An empty table gives an empty result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailplan.llm.decontaminate import contaminated
from mailplan.llm.exact_dedup import drop_duplicates
from mailplan.llm.frames import broadcast_small, text_key
from mailplan.llm.language import UNKNOWN, language_of, language_samples
from mailplan.llm.packing import pack_documents
from mailplan.llm.simhash import near_duplicates
from mailplan.llm.tokens import tokenizer_file
from mailplan.session import cut_lineage, output_path

# Above this cost for each character, a text's letters are as good as random in every language.
MAX_BITS = 10.0


def _without(docs: DataFrame, gone: DataFrame, key: Column) -> DataFrame:
    """``docs`` without the rows whose ``key`` is in ``gone``."""
    listed = broadcast_small(cut_lineage(gone.distinct()))
    return docs.join(listed, key == listed["key"], "left_anti")


def language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the corpus's languages; those without a letter, and
    letters that form no words of any of them, go."""
    name = "_".join(["found", *docs.columns])  # one that no column has
    found = docs.withColumn(name, language_of("text", language_samples(docs)))
    known = (F.col(f"{name}.lang") != UNKNOWN) & (F.col(f"{name}.bits") <= MAX_BITS)
    return found.where(known).select(*docs.columns)


def exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    return drop_duplicates(docs)


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near copies; of
    documents without an id the first by a hash of the text."""
    groups = near_duplicates(docs.select(text_key().alias("doc_id"), "text"), words=4, max_bits=4)
    gone = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("key"))
    return _without(docs, gone, text_key())


def benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item.  A text alone decides, whatever its id."""
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    leaks = contaminated(texts, spark.read.parquet(f"{folder}/benchmark.parquet")).select(F.col("doc_id").alias("key"))
    return _without(docs, leaks, F.xxhash64("text"))


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of the packed training sequences, with their token ids."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language", language),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("benchmark passages", benchmark_passages),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = output_path(spark, f"corpus/{name.replace(' ', '_')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
