"""The corpus operators applied to a folder of tables: one function of (spark, root) per job."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopbeat.llm.centroid_clusters import cluster_vectors
from shopbeat.llm.decontamination import benchmark_matches, words_hit
from shopbeat.llm.html_text import extract_main_text
from shopbeat.llm.licenses import scan_licenses
from shopbeat.llm.line_dedup import remove_repeated_lines
from shopbeat.llm.minhash_dedup import near_duplicate_groups
from shopbeat.llm.mixing import mix_plan
from shopbeat.llm.pii import BASE, find_personal_data
from shopbeat.llm.quality_rules import fit_rules, judge
from shopbeat.llm.sharding import shard_documents, text_size
from shopbeat.llm.substring_dedup import remove_repeated_passages
from shopbeat.llm.suffix_dedup import remove_repeated_strings


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document: words removed as repeats of earlier 20-word passages, and a digest of the rest."""
    cleaned = remove_repeated_passages(_table(spark, root, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """Per document: bytes removed as parts of repeated 200-byte strings, and a digest of the rest."""
    cleaned = remove_repeated_strings(_table(spark, root, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Per document: words inside benchmark passages of ten words or more, and the items they come from."""
    found = benchmark_matches(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    items = F.array_sort(F.array_distinct(F.array_compact(F.transform("matches", lambda m: m["item_id"]))))
    hit = words_hit("matches")
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its text measures, whether it fails the base rules, and whether it is kept."""
    documents = _table(spark, root, "documents")
    judged = judge(documents, fit_rules(documents, _table(spark, root, "labels")))
    return judged.select("doc_id", *(f"measures.{x}" for x in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")), "base_failed", "kept")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the smallest id of its group of near duplicates."""
    return near_duplicate_groups(_table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words that the mix takes of it."""
    return mix_plan(_table(spark, root, "documents"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Per document: counts of each kind of personal data, a digest of the base spans, and all spans."""
    found = find_personal_data(_table(spark, root, "documents"))

    def listed(entities: Column) -> Column:
        return F.array_join(F.transform(entities, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    kinds = F.transform("entities", lambda x: x["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in BASE
    ]
    base = F.filter("entities", lambda x: x["kind"].isin(*BASE))
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("entities")).alias("spans"))


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the licence that its whole text is, and the lines that are licence notices."""
    return scan_licenses(_table(spark, root, "documents"))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the text without lines that repeat earlier ones, and how many were removed."""
    return remove_repeated_lines(_table(spark, root, "documents")).select("doc_id", "text", "n_lines_removed")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Per web page: its main text and the text's length."""
    return extract_main_text(_table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its size, and its place in one of eight shards of nearly equal bytes."""
    documents = _table(spark, root, "documents").select(
        "doc_id", text_size().alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), "text")
    return shard_documents(documents, 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Per embedding: its cluster and squared distance, the clusters' sums of them, and a digest of the centroid."""
    members, centroids = cluster_vectors(_table(spark, root, "embeddings"))
    spread = {row[0]: row[1] for row in members.groupBy("cluster").agg(F.sum("distance")).collect()}
    facts = spark.createDataFrame(
        [(c, spread.get(c, 0), sum(spread.values()), hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest())
         for c, centroid in enumerate(centroids.tolist())],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return members.join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
