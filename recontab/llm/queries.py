"""Operations over the tables of a folder: ``documents``, ``pages`` and ``benchmark``.

Each function takes the session and the folder and returns a DataFrame.  Files of
tokenizers come from the folder that the environment variable TOKENIZER_DIR names.
"""
from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (
    backoff_lm,
    byte_bpe,
    decontamination,
    fill_in_middle,
    fingerprints,
    language_id,
    lexical_search,
    main_text,
    quality_rules,
    similarity_join,
    token_counts,
    token_files,
    url_filter,
)

URL_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of the ids of every document, and of the text decoded from them."""
    return byte_bpe.round_trip_digests(_table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.tiktoken"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages the rules of the crawl allow, by the longest rule that fits the URL."""
    return url_filter.judge_urls(_table(spark, tables_dir, "pages"), url_filter.rules_table(spark, URL_RULES))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and where a context of 4,096 tokens ends in it."""
    return token_counts.count_tokens(_table(spark, tables_dir, "documents"), _tokenizer("piece_bpe_32k.model"))


def packed_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents to seekable files and read each document back."""
    return token_files.token_file_digests(_table(spark, tables_dir, "documents"), _tokenizer("word_bpe_49k.json"))


def language_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with a language that the labelled ones of the same table tell."""
    return language_id.keep_identified(docs, language_id.fit(docs))


def similarity_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return similarity_join.one_of_each(docs)


def benchmark_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no item of the benchmark."""
    return decontamination.without_items(docs, _table(spark, tables_dir, "benchmark"))


def encode_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of the documents that are left."""
    return byte_bpe.encode_documents(docs, _tokenizer("byte_bpe_50k.tiktoken"))


def _part(id_col: str, parts: int) -> Column:
    """Which of so many parts a row is in, by the CRC-32 of its id written as text."""
    return F.crc32(F.encode(F.coalesce(F.col(id_col).cast("string"), F.lit("")), "UTF-8")) % parts


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every page, without what surrounds it."""
    return main_text.extract_main_text(_table(spark, tables_dir, "pages"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, tables_dir, "documents")
    model = language_id.fit(docs.where(_part("doc_id", 4) != 2))
    return (language_id.predict(docs, model)
            .select("doc_id", (_part("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score", "n_spans"))


def similar_document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that are near copies of one another, as components of links."""
    return similarity_join.similar_documents(_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the share of it that they have."""
    return decontamination.find_items(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is under a model of six sevenths of them."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", (_part("doc_id", 7) != 2).alias("train"))
    return (backoff_lm.score_documents(docs, "train")
            .select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"))


def edit_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How fingerprints tell an edited document from the document after it."""
    return fingerprints.fingerprint_edits(_table(spark, tables_dir, "documents"))


def fill_in_middle_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document rearranged for filling in its middle, and the text restored from that, as digests."""
    got = fill_in_middle.fill_in_middle(_table(spark, tables_dir, "documents"))
    back = fill_in_middle.restored(F.col("output"), F.col("form"))
    return got.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                      F.sha2("output", 256).alias("output_sha256"), F.sha2(back, 256).alias("restored_sha256"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents pass the quality rules, and the counts they are judged by."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return quality_rules.judge(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                            "base_failed", "kept", "n_stop_words", "n_lines", "n_cut_lines", "failed")


def documents_for_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifty documents closest to each benchmark item by the terms they share."""
    return lexical_search.search(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
