"""Corpus jobs over a folder of Parquet tables, one function per result.

Every function takes the session and the folder that holds ``documents``,
``labels``, ``benchmark``, ``conversations`` and ``embeddings``. Jobs that need a tokenizer take
the folder of its vocabulary file, by default the one named by the environment
variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from arenalytics.llm import (
    byte_pairs, contamination, language_model, licences, lines, pieces, quality, search, simhash, substrings, token_counts,
    whitening,
)
from arenalytics.sources.tables import read_table

VOCABULARY = "piece_bpe_32k.model"
MERGE_RANKS = "byte_bpe_50k.tiktoken"


def vocabulary(folder: str | None = None) -> bytes:
    """Content of the SentencePiece vocabulary file in ``folder``."""
    return pieces.read_model(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY))


def scan_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence notices of every document and how freely they let it be used."""
    return licences.licence_scan(read_table(spark, sf_dir, "documents"))


def count_tokens(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, to plan training budgets and find texts over the context limit."""
    return token_counts.token_counts(read_table(spark, sf_dir, "documents"), vocabulary(tokenizer_dir))


def judge_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text measures and the verdict of the quality rules for every document."""
    return quality.quality_verdicts(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))


def find_benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark, to keep test passages out of training data."""
    return contamination.benchmark_hits(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )


def remove_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that repeat earlier ones, such as menus and notices."""
    return lines.line_dedup_report(read_table(spark, sf_dir, "documents"))


def encode_pieces(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return pieces.piece_digests(read_table(spark, sf_dir, "documents"), vocabulary(tokenizer_dir))


def group_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint and near-copy group of every document."""
    return simhash.simhash_groups(read_table(spark, sf_dir, "documents"))


def score_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language-model scores of every document, to find text unlike the rest of the corpus."""
    return language_model.language_model_scores(read_table(spark, sf_dir, "documents"))


def remove_repeated_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What stays of every document once long strings that occur more than once are taken out."""
    return substrings.substring_dedup(read_table(spark, sf_dir, "documents")).drop("kept")


def encode_byte_pairs(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's byte-level token ids and of the bytes decoded from them."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MERGE_RANKS), "rb") as file:
        return byte_pairs.byte_pair_digests(read_table(spark, sf_dir, "documents"), file.read())


def whiten_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding on the leading principal components, scaled to unit variance."""
    return whitening.whitened_embeddings(read_table(spark, sf_dir, "embeddings"))


def rank_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents that resemble each benchmark item most by their words."""
    return search.ranked_search(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
