"""Ready-made corpus jobs: each reads its table from a folder and returns one result row per document, message or query."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlab.llm import (
    alignment,
    exact_dedup,
    language_id,
    lexical_search,
    line_dedup,
    mixing,
    pii,
    quality,
    simhash,
    substring_dedup,
    tokenization,
    vector_search,
)
from incidentlab.llm.tables import saved
from incidentlab.sources.tables import read_table


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another one exactly, and which copy stays."""
    return exact_dedup.dedupe_exact(read_table(spark, data_dir, "documents"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from every document."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the labelled part of the same table."""
    docs = read_table(spark, data_dir, "documents")
    predicted = language_id.predict_language(docs, language_id.fit_on_documents(docs))
    return predicted.select("doc_id", language_id.held_out().alias("held_out"), "lang_pred", "score")


def private_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds personal data, and the words that would disclose it."""
    found = pii.find_private_spans(read_table(spark, data_dir, "documents"))
    of_kind = {k: F.filter("spans", _is_kind(k)) for k in pii.KINDS}
    by_form = F.filter("spans", _is_kind(*pii.KINDS))
    return found.select(
        "doc_id",
        *[F.size(spans).cast("long").alias(f"n_{kind}") for kind, spans in of_kind.items()],
        F.sha2(_listed(by_form), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )


def _is_kind(*kinds: str) -> Callable[[Column], Column]:
    return lambda span: span["kind"].isin(*kinds)


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two distinct segmentations of every document, with proof that both decode to its text."""
    model = tokenization.default_model_file()
    encoded = tokenization.encode(read_table(spark, data_dir, "documents"), model)
    return tokenization.decode(encoded, model).select(
        "doc_id",
        "sample",
        F.size("pieces").cast("long").alias("n_pieces"),
        "log_prob",
        "log_inclusion",
        F.hex(F.xxhash64("pieces")).alias("pieces_hash"),
        F.sha2("text", 256).alias("text_sha256"),
    )


def unique_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines of every document repeat an earlier line, and a digest of what is left."""
    cleaned = line_dedup.dedupe_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, searched among all."""
    vectors = read_table(spark, data_dir, "embeddings")
    return vector_search.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))


def unique_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats passages found elsewhere, and a digest of what is left."""
    cleaned = substring_dedup.remove_repeats(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id",
        (F.length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"),
        "n_removed",
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is a good one, learned from the part of the table ``labels`` that is not held out.

    Of several labels for one document the more frequent one counts; a draw counts as good.
    """
    measured = saved(quality.measure(read_table(spark, data_dir, "documents")), "text-statistics")
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id").agg((F.avg("quality") >= 0.5).alias("good"))
    model = quality.fit(measured.where(~quality.held_out()).join(labels, "doc_id"))
    return quality.score(measured, model).select("doc_id", quality.held_out().alias("held_out"), "score", "predicted", "log_odds")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that suit each benchmark item best: where its text or its topic may have leaked into the corpus."""
    return lexical_search.search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document's tokens in two vocabularies line up, and how usual their links are in the corpus."""
    files = alignment.default_files()
    aligned = alignment.align(read_table(spark, data_dir, "documents"), *files)
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return alignment.rate_links(aligned.withColumn("groups", digest), alignment.vocabulary_size(files[1])).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256")
    )
