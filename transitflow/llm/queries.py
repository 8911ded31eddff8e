"""Ready-made runs of the operators over a folder of tables, each with production settings."""

from __future__ import annotations

import os
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitflow.llm import (byte_bpe, credentials, decision_rules, decontamination, language_filters, markov_lm, near_duplicates, shards, token_files,
                             vector_codes, web_archive)
from transitflow.session import checkpoint_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """A tokenizer file in ``folder``, or in the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards along a Hilbert curve over language, source and length."""
    docs = _table(spark, folder, "documents").select(
        "doc_id", "lang", "source", "n_chars", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("bytes"),
        F.crc32(F.encode(F.coalesce("text", F.lit("")), "utf-8")).alias("text_crc32"))
    placed = shards.hilbert_shards(docs, ["lang", "source", "n_chars"], ["doc_id", "text_crc32", "bytes"], 24)
    return placed.select("doc_id", (F.col("bytes") + 8).alias("size"), "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "curve_index")


def document_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's credential spans, with counts of the kinds that are secrets by form alone."""
    found = credentials.find_credentials(_table(spark, folder, "documents").select("doc_id", "text"))
    spans = F.col("credentials")
    base = F.filter(spans, lambda s: s["kind"].isin(*credentials.BASE))
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(k) for k in credentials.BASE], F.sha2(credentials.span_list(base), 256).alias("base_sha256"),
                        credentials.span_list(spans).alias("spans"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's word statistics and the verdict of rules learned from the labelled ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    judged = decision_rules.judge_quality(docs, decision_rules.learn_quality_rules(docs, _table(spark, folder, "labels")))
    s = F.col("statistics")
    return judged.select("doc_id", *[s[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
                         "base_failed", "kept", "rejected_by")


def document_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded as byte-level BPE ids and decoded again, as counts and hashes."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken").read_bytes()
    coded = _table(spark, folder, "documents").select("doc_id", byte_bpe.round_trip(F.col("text"), ranks).alias("t"))
    return coded.select("doc_id", F.size("t.ids").cast("long").alias("n_tokens"), F.sha2("t.packed", 256).alias("ids_sha256"),
                        F.sha2("t.decoded", 256).alias("decoded_sha256"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents tokenized into ORC files in document order, then read back from them."""
    path = f"{checkpoint_dir(spark)}/token-files-{uuid4().hex}"
    token_files.write_token_files(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json").read_text(), 1, path)
    read = token_files.read_token_files(spark, path)
    return read.select("doc_id", "start", F.size("ids").cast("long").alias("n_tokens"), F.crc32(byte_bpe.id_bytes("ids")).alias("ids_crc32"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its words that lie in benchmark passages, and the items those come from."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_passages(docs, _table(spark, folder, "benchmark"))
    hit = decontamination.words_in_runs(F.col("runs"))
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("runs") > 0).alias("contaminated"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from two thirds of the labelled ones; the others are held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    filters = language_filters.learn_languages(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_filters.predict_language(F.col("text"), filters).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"))


def duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its class of near-duplicates, and whether it is the one to keep."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents")).select("doc_id", "class_id", "kept")


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log probability under a hidden Markov model trained on six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return markov_lm.score_texts(_table(spark, folder, "documents"), held_out)


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as the numbers of eight codebook entries, with its error and that of its label."""
    coded, codebooks = vector_codes.compress(_table(spark, folder, "embeddings").select("vec_id", "label", "embedding"), "embedding", "vec_id")
    found = vector_codes.with_label_error(coded, "label", "vec_id")
    return found.select("vec_id", "code", "error", "label_error", F.lit(vector_codes.codebooks_digest(codebooks)).alias("codebooks_sha256"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All web pages written as WARC files and read back: what each record holds or refers to."""
    path = f"{checkpoint_dir(spark)}/pages-{uuid4().hex}"
    web_archive.write_archives(_table(spark, folder, "pages"), path)
    read = web_archive.read_records(web_archive.read_index(spark, path))
    return read.select(F.col("page_id").cast("long"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long"))
