"""The package's operators applied to the tables of a folder.

Each function takes (spark, tables_dir) and reads `documents`, `embeddings` or `pages` whole. Tokenizer files
are looked up in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelq.llm import (
    byte_bpe, centroids, chunk_bpe, language_id, licenses, neighbours, packing, quality_rules, simhash, suffix_dedup, url_filter,
    warc,
)
from panelq.llm.storage import prepare_workers
from panelq.session import run_folder
from panelq.sources.tables import read_table

URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A whole table; the session's Python workers get the code that the operators run on it."""
    prepare_workers(spark)
    return read_table(spark, tables_dir, name)


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2048 tokens."""
    pieces = packing.token_pieces(table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(pieces)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out from training."""
    docs = table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    net = language_id.learn_languages(docs.filter(~held_out))
    found = language_id.predicted_language(net, F.col("text"))
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score"
    )


def repeated_text_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that stand elsewhere too, with its digest.

    Bytes of characters that a cut splits are in the digest, but not in the text.
    """
    docs = suffix_dedup.remove_repeats(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return docs.select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
        suffix_dedup.whole_characters("kept").alias("text"),
    )


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(table(spark, tables_dir, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    docs = byte_bpe.encode_texts(table(spark, tables_dir, "documents").select("doc_id", "text"), ranks)
    return byte_bpe.decode_ids(docs, ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def word_token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's ids in a vocabulary of lower-case words and of the text decoded from them."""
    tokenizer = tokenizer_file("word_bpe_49k.json")
    docs = chunk_bpe.encode_texts(table(spark, tables_dir, "documents").select("doc_id", "text"), tokenizer)
    return chunk_bpe.decode_ids(docs, tokenizer).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), chunk_bpe.ids_digest("ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    return neighbours.nearest(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every vector of 64 components, its distance from the centroid and a digest of that centroid."""
    found = centroids.cluster(table(spark, tables_dir, "embeddings"))
    components = F.array_join(F.col("centroid").cast("array<string>"), ",")
    return found.withColumn("centroid_sha256", F.sha2(components, 256)).drop("centroid")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality figures of every document and whether the rules keep it."""
    return quality_rules.document_quality(table(spark, tables_dir, "documents"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that documents are or state."""
    return licenses.scan_licenses(table(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to WARC archives and list the records read back from them."""
    path = run_folder(spark, "warc")
    warc.write_archives(table(spark, tables_dir, "pages"), path)
    return warc.read_archives(spark, path).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the url of every page is allowed, by rule or by its path template."""
    return url_filter.judge_urls(table(spark, tables_dir, "pages"), URL_RULES)
