"""One entry point per corpus job: ``job(spark, source_dir) -> DataFrame``.

Each reads ``documents.parquet`` in the source folder, with ``doc_id``, ``text``
and ``lang``, some also ``labels.parquet`` or ``benchmark.parquet``.  Vocabulary
files come from the folder in the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.decontamination import find_contaminated
from ledgerloom.llm.language_id import fit_languages, identify_language
from ledgerloom.llm.near_duplicates import near_duplicates
from ledgerloom.llm.ngram_model import score_ngrams, train_ngrams
from ledgerloom.llm.packing import pack_documents
from ledgerloom.llm.prefix_trie import prefix_trie, with_end_digests
from ledgerloom.llm.quality_rules import apply_rules, learn_rules, text_statistics
from ledgerloom.llm.ranked_search import rank_documents
from ledgerloom.llm.repeated_lines import remove_repeated_lines
from ledgerloom.llm.repeated_spans import remove_repeated_spans
from ledgerloom.llm.scratch import Scratch
from ledgerloom.llm.sharding import shard_documents
from ledgerloom.llm.similar_vectors import similar_vectors
from ledgerloom.llm.toxicity import fit_toxicity, score_toxicity

SHARDS = 24


def read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def in_fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to this one of so many folds, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def corpus_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes, split by length and language."""
    dimensions = {"length": F.octet_length("text"), "language": F.ascii("lang") * 256 + F.ascii(F.substring("lang", 2, 1))}
    shards = shard_documents(read(spark, source_dir, "documents"), Scratch(spark), dimensions, shards=SHARDS)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate group of each document, and whether it is the one to keep."""
    return near_duplicates(read(spark, source_dir, "documents"), Scratch(spark))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """A toxicity score for each document, learned from four fifths of the labelled ones."""
    docs, held = read(spark, source_dir, "documents").select("doc_id", "text"), in_fold(5, 0)
    labels = read(spark, source_dir, "labels").select("doc_id", "toxic")
    scored = score_toxicity(docs, fit_toxicity(docs, labels.where(~held)))
    return scored.select("doc_id", held.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def repeated_span_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document without the 400-byte strings that occur again."""
    cut = remove_repeated_spans(read(spark, source_dir, "documents"), Scratch(spark))
    gone = F.expr("aggregate(removed, 0L, (n, r) -> n + r.length)")
    return cut.select(
        "doc_id",
        (F.octet_length("kept") + gone).alias("n_bytes"),
        gone.alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def language_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of each document, learned from two thirds of them."""
    docs, held = read(spark, source_dir, "documents").select("doc_id", "text", "lang"), in_fold(3, 1)
    model = fit_languages(docs.where(~held), Scratch(spark), vocabulary("byte_bpe_multi_50k.tiktoken"))
    return identify_language(docs, model).select("doc_id", held.alias("held_out"), "lang_pred", "score")


def deduplicated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents without the blocks of lines that earlier ones have, and how many blocks went."""
    return remove_repeated_lines(read(spark, source_dir, "documents"), Scratch(spark), count_col="n_removed_chunks")


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """The log10 probability of each document by a model of six sevenths of them."""
    docs, held = read(spark, source_dir, "documents").select("doc_id", "text"), in_fold(7, 2)
    model = train_ngrams(docs.where(~held), Scratch(spark))
    trained = F.lit(model.tokens).cast("bigint").alias("train_tokens")
    return score_ngrams(docs, model).select("doc_id", held.alias("held_out"), "n_tokens", "n_known", trained, "base_score", "score")


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents that hold a benchmark item, word for word or reworded."""
    return find_contaminated(read(spark, source_dir, "documents"), read(spark, source_dir, "benchmark"))


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text statistics of each document, and whether fixed and learned rules keep it."""
    scratch = Scratch(spark)
    stats = scratch.write(text_statistics(read(spark, source_dir, "documents")), "statistics")
    labels = read(spark, source_dir, "labels").select("doc_id", F.col("quality").alias("good"))
    judged = apply_rules(stats, learn_rules(stats.join(labels, "doc_id"), scratch))
    failed = F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")
    return judged.select(
        *("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        failed.alias("base_failed"),
        (~failed & F.col("rule").isNull()).alias("kept"),
        "rule",
    )


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents as token pieces, each with its place in a 2048-token sequence."""
    docs = read(spark, source_dir, "documents")
    return pack_documents(docs, Scratch(spark), vocabulary("byte_bpe_50k.json"), digest=True).select(
        "doc_id", F.col("piece"), "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def similar_vector_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of nearly parallel vectors that each row of ``embeddings.parquet`` is in."""
    return similar_vectors(read(spark, source_dir, "embeddings"), Scratch(spark))


def conversation_nodes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The trie of all conversations, those without turns included, with a digest of the ones that end at each node."""
    return with_end_digests(prefix_trie(turns, Scratch(turns.sparkSession), conversations))


def benchmark_rankings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    return rank_documents(read(spark, source_dir, "documents"), read(spark, source_dir, "benchmark"))
