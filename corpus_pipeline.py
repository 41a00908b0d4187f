"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before it kept.  ``run`` stores every stage's
result in the shared folder, so that a failure costs one stage at most.  Ids may
be null or repeated: what goes is decided by text and row, not by id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.decontamination import find_contaminated
from ledgerloom.llm.jobs import read, vocabulary
from ledgerloom.llm.language_id import UNKNOWN, fit_languages, identify_language
from ledgerloom.llm.near_duplicates import near_duplicates
from ledgerloom.llm.packing import pack_documents
from ledgerloom.llm.repeated_lines import remove_repeated_lines
from ledgerloom.llm.scratch import Scratch, join_sized


def _by_text(docs: DataFrame) -> DataFrame:
    """``docs`` with a key that only equal texts share; a null text counts as empty."""
    return docs.withColumn("_key", F.sha2(F.coalesce("text", F.lit("")), 256))


def _without(docs: DataFrame, rejected: DataFrame, scratch: Scratch) -> DataFrame:
    keys = scratch.write(rejected.select("_key").distinct(), "rejected")
    return join_sized(_by_text(docs), keys, ["_key"], "left_anti", 128).select(docs.columns)


def identify_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents whose text has a language; those without a letter go."""
    scratch = Scratch(spark)
    model = fit_languages(docs, scratch, vocabulary("byte_bpe_multi_50k.tiktoken"))
    return _without(docs, identify_language(_by_text(docs), model, "_key").where(f"lang_pred = '{UNKNOWN}'"), scratch)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, without the blocks of lines that earlier ones have."""
    return remove_repeated_lines(docs, Scratch(spark))


def deduplicate_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id, if any has one."""
    scratch = Scratch(spark)
    rows = scratch.write(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")
    groups = near_duplicates(rows, scratch, "_row", percent=80).join(rows.select("_row", "doc_id"), "_row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row"))
    kept = scratch.write(groups.groupBy("component_id").agg(first.alias("first")).select("first._row"), "kept")
    return join_sized(rows, kept, ["_row"], "left_semi").select(docs.columns)


def decontaminate(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return _without(docs, find_contaminated(_by_text(docs), read(spark, source_dir, "benchmark"), "_key"), Scratch(spark))


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The token ids of all documents, with their places in training sequences."""
    return pack_documents(docs, Scratch(spark), vocabulary("byte_bpe_50k.json"))


STAGES = [
    ("language", identify_languages),
    ("lines", deduplicate_lines),
    ("near_duplicates", deduplicate_documents),
    ("benchmark", decontaminate),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the packed pieces."""
    docs, scratch = read(spark, source_dir, "documents"), Scratch(spark)
    for name, stage in STAGES:
        docs = scratch.write(stage(spark, docs, source_dir), name)
    return docs
