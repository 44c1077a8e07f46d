"""Queries over a folder of text tables: ``documents``, ``pages`` and ``benchmark``.

Each applies one operator to a whole table and returns one row for each row of it,
with digests in place of texts. The operators themselves return texts and spans.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (decontamination, filter_audit, fingerprints, fm_index, html_text, language_id, ngram_join, packing, pieces, prefix_free,
               secret_scan, sharding)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def piece_model(model_file: str | None = None) -> str:
    """The given vocabulary file, or the 32k piece vocabulary in the folder TOKENIZER_DIR."""
    return model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every text and of an edited text, and how alike they are.

    The edit replaces the last third of a text by the start of the next document in
    descending ``doc_id`` order, so ``near_edited`` shows what a fingerprint makes of a
    partial rewrite and ``near_next`` what it makes of an unrelated text.
    """
    docs = table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = fingerprints.with_next(docs, "doc_id", "text")
    third = F.floor(F.char_length("text") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.char_length("text") - third), F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), third))
    both = pairs.withColumn("edited", edited).withColumn("edited_fingerprint", fingerprints.fingerprint(F.col("edited")))
    near = both.withColumns({
        "near_edited": fingerprints.resemblance(F.col("fingerprint"), F.col("edited_fingerprint")),
        "near_next": fingerprints.resemblance(F.col("fingerprint"), F.col("next_fingerprint")),
        "n_chars": F.char_length("text").cast("long"), "edited_sha256": F.sha2(F.col("edited").cast("binary"), 256)})
    for sketch in ("fingerprint", "edited_fingerprint"):
        near = near.withColumn(sketch, F.array_join(F.col(sketch).cast("array<string>"), ","))
    return near.select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def encode_documents(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Token ids of every text with its next best segmentations; ``restored`` tells that decoding gave the text back."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    encoded = pieces.encode_pieces(docs, piece_model(model_file), verify=True)
    return encoded.select("doc_id", "n_tokens", "token_ids", "score", "alternatives", "restored")


def link_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents connected by a Jaccard similarity of 0.8 or more on five-word shingles."""
    return ngram_join.link_documents(table(spark, folder, "documents"))


def shard_documents(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """Contiguous shards of near-equal bytes, with every document's slot in its shard."""
    return sharding.assign_shards(table(spark, folder, "documents"), shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of 13 words or more that an earlier one has."""
    return fm_index.remove_repeated_words(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def find_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of document and benchmark item where the document contains the item."""
    return decontamination.find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def predict_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every text, learned from three quarters of the labelled documents."""
    docs = table(spark, folder, "documents")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    profiles = language_id.learn_profiles(docs.where(fold != 2))
    return language_id.identify_language(docs.select("doc_id", "text"), profiles).select(
        "doc_id", F.coalesce(fold == 2, F.lit(False)).alias("held_out"), "lang_pred", "score")


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every text: counts by kind and the spans found."""
    found = secret_scan.scan_secrets(table(spark, folder, "documents").select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["kind"].isin(*secret_scan.PART))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
        F.size(F.filter("secrets", lambda s: s["linked"])).cast("long").alias("n_linked"))


def remove_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the byte strings of 50 or more that an earlier one has."""
    return prefix_free.remove_repeated_bytes(table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_text(table(spark, folder, "pages")).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def audit_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five quality filters removes, loses and shares with the others, in every order, by source."""
    return filter_audit.audit_quality_rules(table(spark, folder, "documents"), table(spark, folder, "labels"))


def pack_sequences(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """The place of every document's pieces in training sequences of 2048 tokens."""
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(table(spark, folder, "documents"), file).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
