"""Turn a raw corpus into training sequences, stage by stage.

Documents in no known language go, then exact copies, then near copies; the rest is
mixed by source to its target weights and encoded.  Every stage takes and returns
documents with the same columns, except the last, which returns vocabulary pieces.
Its result is written before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlab.llm import exact_dedup, language_id, mixing, simhash, tokenization
from incidentlab.llm.tables import saved
from incidentlab.sources.tables import read_table


def _keyed(docs: DataFrame) -> DataFrame:
    """The documents, written with a ``row_id`` each: a ``doc_id`` can be missing or occur twice.

    Several stages keep such a copy of the whole corpus at a time, so it is compressed well.
    """
    return saved(docs.withColumn("row_id", F.monotonically_increasing_id()), "keyed-documents", compression="zstd")


def _by_row(keyed: DataFrame) -> DataFrame:
    """The texts with their ``row_id`` in place of the ``doc_id``."""
    return keyed.select(F.col("row_id").alias("doc_id"), "text")


def _only(keyed: DataFrame, chosen: DataFrame) -> DataFrame:
    """The documents whose ``row_id`` is in ``chosen``."""
    return keyed.join(chosen.select("row_id"), "row_id", "left_semi").drop("row_id")


def _one_of_each(keyed: DataFrame, groups: DataFrame, best: Column) -> DataFrame:
    """The document of each group with the ``best`` structure, which ends in ``row_id``.

    ``groups`` has the ``row_id`` of every document as ``doc_id``, and ``group_id``.
    """
    grouped = groups.select(F.col("doc_id").alias("row_id"), "group_id").join(keyed.select("row_id", "doc_id"), "row_id")
    return _only(keyed, grouped.groupBy("group_id").agg(best.alias("best")).select("best.row_id"))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language can be told; null texts and texts without a letter go.

    Without labels to learn from, all texts with a letter stay.
    """
    model = language_id.fit_on_documents(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    keyed = _keyed(docs)
    predicted = language_id.predict_language(_by_row(keyed), model)
    return _only(keyed, predicted.where(F.col("lang_pred") != language_id.UNDETERMINED).select(F.col("doc_id").alias("row_id")))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts, the one with the largest id."""
    keyed = _keyed(docs)
    groups = exact_dedup.dedupe_exact(_by_row(keyed)).withColumnRenamed("keep_id", "group_id")
    return _one_of_each(keyed, groups, F.max(F.struct("doc_id", "row_id")))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest id."""
    keyed = _keyed(docs)
    groups = simhash.near_duplicates(_by_row(keyed)).withColumnRenamed("component_id", "group_id")
    return _one_of_each(keyed, groups, F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_id")))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source meets its share; texts without words go."""
    keyed = _keyed(docs)
    mix = mixing.mix_sources(keyed.select(F.col("row_id").alias("doc_id"), "text", "source")).where("taken > 0")
    times = mix.select(F.col("doc_id").alias("row_id"), (F.col("taken") / F.col("size")).cast("int").alias("mixed_times"))
    repeated = keyed.join(times, "row_id").withColumn("mixed_times", F.explode(F.array_repeat(F.lit(1), F.col("mixed_times"))))
    return repeated.select(*[keyed[c] for c in docs.columns])


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Two sampled segmentations of every document as vocabulary pieces; a document mixed in twice gets other ones each time."""
    return tokenization.encode(docs, tokenization.default_model_file(), noise=F.xxhash64("doc_id", F.monotonically_increasing_id()))


STAGES = [
    ("language ID", known_language),
    ("exact dedup", without_copies),
    ("SimHash near-dedup", without_near_copies),
    ("mixing sources to target weights", mixed_sources),
    ("SentencePiece encoding and decoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), "corpus-pipeline")
    return docs
