"""The corpus operators applied to a folder of tables, each as a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from wardcast.llm import alignment, archive, decontamination, language, line_dedup, main_text, secrets, simhash, substrings, tokens, top_k, vectors
from wardcast.llm.common import stored


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages of ten words or more that the benchmark has too."""
    found = decontamination.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    digest = F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256")
    return found.select("doc_id", "n_words", "n_hit", "n_items", digest, "contaminated")


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages with repeated payloads stored once, and return the index read back."""
    index = archive.archive_pages(_table(spark, folder, "pages"))
    return index.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured", "position")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 35 words or more that occur again."""
    kept = substrings.drop_repeated(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose 64-bit fingerprints differ in two bits or fewer."""
    groups = simhash.near_duplicates(_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every page, without menus, adverts and markup."""
    return main_text.extract_main_text(_table(spark, folder, "pages"))


def boilerplate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that ten or more sources share."""
    kept = line_dedup.drop_spread_lines(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_removed", "text")


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; a fifth of them is held out from training."""
    docs, vocabulary = _table(spark, folder, "documents"), _tokenizer_file("piece_bpe_32k.model")
    names, log_prob = language.train(docs.where(~language.held_out()), vocabulary)
    return language.predict(docs, names, log_prob, vocabulary).select("doc_id", language.held_out().alias("held_out"), "lang_pred", "score")


def leaked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: matches of fixed patterns, and strings that look random."""
    docs = _table(spark, folder, "documents")
    found = secrets.scan_secrets(docs, secrets.train(docs))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("fixed", 256).alias("base_sha256"), "spans")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of one label that are linked by cosines of 0.93 or more."""
    return vectors.near_vectors(_table(spark, folder, "embeddings"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the token ids of every document and of the text decoded from them."""
    encoded = tokens.encode_documents(_table(spark, folder, "documents"), _tokenizer_file("word_bpe_49k.json"))
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors with the highest integer inner product with every twentieth embedding."""
    return top_k.top_k(_table(spark, folder, "embeddings"), "vec_id % 20 = 0").select("query_id", "rank", "vec_id", "score")


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary align in every document."""
    docs = _table(spark, folder, "documents")
    aligned = alignment.align_documents(docs, _tokenizer_file("byte_bpe_50k.json"), _tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    aligned = stored(aligned.select("*", digest).drop("groups"), "aligned-documents")
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    return alignment.count_links(aligned).select(columns)
