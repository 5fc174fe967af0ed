"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept: texts of poor quality go, then texts in no known
language, then near copies; passages that repeat across texts are cut out, and what is left is tokenised and
packed into sequences of 2048 tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelq.llm import language_id, packing, quality_rules, simhash, suffix_dedup
from panelq.llm.queries import table, tokenizer_file
from panelq.llm.storage import prepare_workers, stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    prepare_workers(spark)
    return quality_rules.keep_good_documents(docs)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    prepare_workers(spark)
    return language_id.keep_known_languages(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    prepare_workers(spark)
    return simhash.keep_one_per_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every passage of over 50 words, or of 400 bytes or more, that stands elsewhere too is cut."""
    prepare_workers(spark)
    return suffix_dedup.drop_repeats(docs, size_column="n_chars", words=51)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row per piece with its token ids, its sequence and its place there.

    Documents whose text is null or empty, also those of which the stage before left nothing, go: they have no token to
    learn from, so their ids are missing from the result.
    """
    prepare_workers(spark)
    return packing.pack(packing.token_pieces(docs.filter("text <> ''"), tokenizer_file("byte_bpe_50k.json")))


STAGES = [
    ("quality rules", keep_good_quality),
    ("language", keep_known_languages),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder; every stage reads what the last one wrote."""
    docs = table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{number}")
    return docs
