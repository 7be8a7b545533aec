"""The corpus operators applied to the tables of a folder: ``query(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bracketry.llm import (
    decontamination, fill_in_middle, line_dedup, packing, quality_rules, rule_ensemble, sharding, shingle_join, simhash, token_files, toxicity, warc,
)
from bracketry.session import run_folder, scratch_path
from bracketry.sources.sinks import write_table


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to token files and list what the files hold."""
    out = run_folder(spark, "token_files")
    token_files.write_tokens(_table(spark, folder, "documents"), out)
    return token_files.read_tokens(spark, out).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def packed(documents: DataFrame) -> DataFrame:
    """Token ids of every document, or piece of a long one, with their place in sequences of 2048 tokens."""
    return packing.pack_documents(documents).withColumn("ids_crc32", F.crc32("token_ids"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences; a checksum stands for the ids of each piece."""
    return packed(_table(spark, folder, "documents")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the smallest doc_id of its group of near copies."""
    return simhash.near_duplicates(_table(spark, folder, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def document_shards(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """All documents in shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    documents = _table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return sharding.assign_shards(documents, "doc_id", shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, equal payloads once, and list the records the archives hold."""
    out = run_folder(spark, "page_archives")
    warc.archive_pages(_table(spark, folder, "pages"), out)
    records = warc.read_warc(spark, out)
    return records.select(
        warc.page_key("record_id").alias("page_id"),
        "payload_bytes",
        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"),
        "record_type",
        warc.page_key("refers_to").alias("refers_to"),
    )


def _held_out(folds: int, fold: int):
    """Whether a document's labels are kept for evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; labels of a fifth of the ids are held out for evaluation."""
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = toxicity.fit(documents, labels.filter(~_held_out(5, 0)), "toxic")
    return toxicity.score(documents.select("doc_id", "text"), model).select(
        "doc_id", _held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality_rules.judge(_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; labels of a third of the ids are held out for evaluation."""
    stats = rule_ensemble.statistics(_table(spark, folder, "documents"))
    stats = write_table(stats, scratch_path(spark, "text-statistics"))
    model = rule_ensemble.fit(stats, _table(spark, folder, "labels").filter(~_held_out(3, 1)), "quality")
    return stats.withColumn("score", model.score()).select(
        "doc_id", _held_out(3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with lines taken out that repeat, exactly or nearly, an earlier one in the corpus."""
    return line_dedup.drop_repeated_lines(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark item, exactly or edited, with the item."""
    return decontamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def fill_in_middle_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle example; checksums stand for the example and the text restored from it."""
    cut = fill_in_middle.transform(_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "fim.*")
    restored = fill_in_middle.restore(F.col("output"), F.col("form"))
    return cut.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored, 256).alias("restored_sha256"),
    )


def similar_shingle_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Number of shingles of every document and the smallest doc_id of its group of similar ones."""
    return shingle_join.similar_documents(_table(spark, folder, "documents"))
