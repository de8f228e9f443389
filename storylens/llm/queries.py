"""The operators applied to whole tables, one function of (spark, folder) each."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storylens.llm import archives, collocations, exact_search, identifiers, lines, mixing, neighbours, packing, quality, simhash, weak_rules
from storylens.llm.storage import read_table, shared_folder

TOKENIZER = "word_bpe_49k.json"


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def _held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def fitted_classifier(spark: SparkSession, docs: DataFrame, folder: str) -> quality.Classifier:
    """The quality classifier, fitted on the labels that are not held out."""
    labels = read_table(spark, folder, "labels").where(~_held_out(F.col("doc_id")))
    return quality.train(docs, labels.select("doc_id", F.col("quality").alias("label")))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being good."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = quality.score(docs, fitted_classifier(spark, docs, folder))
    return scored.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    pieces = packing.pack(read_table(spark, folder, "documents"), tokenizer_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and group of near duplicates."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"), words_per_shingle=4, distance=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that its source repeats, and how many those were."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return lines.drop_boilerplate(docs, dropped="lines_dropped")


def cycled_weights(docs: DataFrame) -> DataFrame:
    """Sources in the order of their names, null last, weighing 5, 2 and 1 in turn.

    The heavy ones start heavier than they end and the light ones the other way
    round, so the mix becomes more even as training goes on.
    """
    sources = mixing.numbered(docs.select("source").distinct(), F.col("source").asc_nulls_last())
    turn = (F.col("number") % 3 + 1).cast("int")
    start, end = (F.element_at(F.array(*map(F.lit, w)), turn) for w in ((6.0, 2.0, 0.5), (4.0, 2.0, 1.5)))
    return sources.select("source", start.alias("start_weight"), end.alias("end_weight"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document, and when."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    plan = mixing.mix(docs, cycled_weights(docs))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "positions", "places")


def personal_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document.

    The counts and ``base_sha256`` are those of plain identifiers; ``spans`` has
    the disguised ones too.
    """
    found = identifiers.find_identifiers(read_table(spark, folder, "documents"))
    order = F.array(*map(F.lit, identifiers.KINDS))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")

    def of_kind(kind: str) -> Callable[[Column], Column]:
        return lambda span: span.kind == kind

    ranked = F.transform(F.concat("plain", "disguised"), lambda s: F.struct(F.array_position(order, s.kind).alias("n"), s.start.alias("start"), s.end.alias("end"), s.kind.alias("kind")))
    counts = [F.size(F.filter("plain", of_kind(kind))).cast("long").alias(f"n_{kind}") for kind in identifiers.KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(F.col("plain")), 256).alias("base_sha256"), joined(F.array_sort(ranked)).alias("spans"))


def _vectors(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth one."""
    return neighbours.nearest_neighbours(_vectors(spark, folder), F.col("id") % 20 == 0, 20)


def exact_similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 largest integer inner products for every fiftieth vector, in steps of 1/256."""
    usable = _vectors(spark, folder).where(exact_search.usable(F.col("vector")))
    return exact_search.exact_top(usable.withColumn("vector", exact_search.quantised(F.col("vector"), 256)), F.col("id") % 50 == 0, 5)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as its record in freshly written archives tells it."""
    to = shared_folder(spark, "warc")
    files = archives.write_archives(read_table(spark, folder, "pages"), to)
    return archives.read_archives(files, to).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's 2,000 phrases whose words belong together most."""
    return collocations.collocations(read_table(spark, folder, "documents"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """What the quality rules count in every document, and whether it is kept.

    Very short texts and those that mostly repeat themselves go in any case.
    """
    found = weak_rules.judged(read_table(spark, folder, "documents"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return found.select("doc_id", *counts, failed.alias("base_failed"), (~failed & F.col("good")).alias("kept"), "good_probability")
