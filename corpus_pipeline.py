"""From raw documents to packed training sequences, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storylens.llm import lines, mixing, packing, quality, queries, simhash
from storylens.llm.storage import keyed, stored, unused_name


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Rows that the quality classifier doesn't reject, each judged by its own text, whatever its id."""
    row = unused_name(docs, "row")
    rows = keyed(docs, row)
    model = queries.fitted_classifier(spark, rows, folder)
    scores = quality.score(rows.select(F.col(row).alias("doc_id"), "text"), model)
    rejected = stored(scores.where("score < 0.5").select(F.col("doc_id").alias(row)), "rejected")
    return rows.join(rejected, row, "left_anti").drop(row)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that their source repeats."""
    return lines.drop_boilerplate(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of near duplicates, the one with the smallest id; rows without an id come last."""
    row = unused_name(docs, "row")
    rows = keyed(docs, row)
    by_id = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.col(row).alias("row"))
    groups = simhash.near_duplicates(rows.select(by_id.alias("doc_id"), "text"), words_per_shingle=4, distance=4)
    copies = stored(groups.where("doc_id.row <> component_id.row").select(F.col("doc_id.row").alias(row)), "copies")
    return rows.join(copies, row, "left_anti").drop(row)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in training order, as often as the mix of sources takes them."""
    row = unused_name(docs, "row")
    rows = keyed(docs, row)
    return mixing.in_training_order(rows, mixing.mix(rows, queries.cycled_weights(rows), row=row), row).drop(row)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences in training order: the pieces of documents, with their token ids."""
    return packing.pack(docs, queries.tokenizer_path(), order="position")


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", strip_boilerplate),
    ("near-duplicate removal", keep_one_of_each),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents; each is written before the next starts."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
