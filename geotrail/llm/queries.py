"""Queries that run each corpus operator with its production parameters on a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrail.llm.corpus import DOCUMENTS, LABELS, PAGES, text_or_empty
from geotrail.llm.expressions import word_count
from geotrail.llm.line_dedup import (
    insert_block_newlines,
    drop_site_boilerplate,
    extract_host,
)
from geotrail.llm.mixing import assign_round_robin_weights, mix_sources
from geotrail.llm.packing import split_into_pieces, pack_pieces
from geotrail.llm.quality import assess_quality
from geotrail.llm.simhash import SimHash
from geotrail.llm.staging import stage_to_storage
from geotrail.llm.suffix_array import remove_repeated_bytes
from geotrail.llm.suffix_tree import remove_repeated_words
from geotrail.llm.token_files import read_tokens, write_tokens
from geotrail.llm.tokens import token_count, tokenize, get_tokenizer_path
from geotrail.llm.toxicity_training import fit_toxicity
from geotrail.sources.scratch import scratch_path

# Tokenizers and end-of-document token ids for packed sequences and token files.
PACKING_TOKENIZER = "byte_bpe_50k.json"
PACKING_END_ID = 0
FILE_TOKENIZER = "word_bpe_49k.json"
FILE_END_ID = 2

# Weights are assigned to sources round-robin. The budget is 150% of the corpus, with at most two epochs per source.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2

# A line is boilerplate if it appears on more than this fraction of its host's pages. Sites rotate footers, ads and
# notices, so each appears on only a few pages per hundred or thousand. Rarer shared lines come from near-duplicates.
BOILERPLATE_RATIO = 0.001


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = SimHash(shingle_words=4, radius=4).groups(DOCUMENTS.read(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 100-byte substrings that occur earlier in the corpus and return per-document removal statistics."""
    deduplicated = remove_repeated_bytes(
        DOCUMENTS.read(spark, data_dir).select("doc_id", "text"), min_bytes=100
    )
    n_spans = F.size("removed").cast("bigint").alias("n_spans")
    return deduplicated.select(
        "doc_id", "n_bytes", "n_removed", n_spans, _sha256("kept_bytes")
    )


def repeated_word_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word sequences that occur in an earlier document and return per-document removal statistics."""
    deduplicated = remove_repeated_words(
        DOCUMENTS.read(spark, data_dir).select("doc_id", "text"), min_words=13
    )
    return deduplicated.select("doc_id", "n_words", "n_removed", _sha256("text"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the placement of each piece."""
    pieces = split_into_pieces(
        tokenize(
            DOCUMENTS.read(spark, data_dir),
            get_tokenizer_path(PACKING_TOKENIZER),
            PACKING_END_ID,
        )
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids as a compact dataset, read it back and return per-document offsets, counts and checksums."""
    path = scratch_path(spark, "tokens")
    write_tokens(
        tokenize(
            DOCUMENTS.read(spark, data_dir),
            get_tokenizer_path(FILE_TOKENIZER),
            FILE_END_ID,
        ),
        path,
    )
    validation_cols = [
        token_count("ids").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    ]
    return read_tokens(spark, path).select("doc_id", "start", *validation_cols)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources by weight and return the number of words sampled from each document."""
    doc_sizes = stage_to_storage(
        DOCUMENTS.read(spark, data_dir).select(
            "doc_id", "source", word_count(text_or_empty()).alias("size")
        )
    )
    mixed = mix_sources(
        doc_sizes,
        assign_round_robin_weights(doc_sizes, SOURCE_WEIGHTS),
        F.col("size"),
        MIX_BUDGET,
        MAX_EPOCHS,
    )
    n_sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "source", "copies"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model with a 20% label holdout and score every document."""
    docs = DOCUMENTS.read(spark, data_dir)
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scored = fit_toxicity(docs, LABELS.read(spark, data_dir).where(~is_held_out)).score(
        docs
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted,
        F.size("clauses").alias("n_clauses"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules and return each document's metrics and pass/fail flags."""
    assessed = assess_quality(DOCUMENTS.read(spark, data_dir).select("doc_id", "text"))
    doc_metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    line_metric_cols = [
        "n_navigation_lines",
        "n_boilerplate_lines",
        "n_punctuation_lines",
        "lost_share",
    ]
    return assessed.select(
        "doc_id", *doc_metric_cols, "base_failed", "kept", *line_metric_cols
    )


def pages_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blocks that appear on more than 0.1% of a host's pages and on at least five of them."""
    pages = PAGES.read(spark, data_dir)
    page_texts = pages.select(
        "page_id",
        extract_host(F.col("url")).alias("host"),
        insert_block_newlines(F.col("html")).alias("text"),
    )
    return drop_site_boilerplate(page_texts, F.col("host"), BOILERPLATE_RATIO)


def _sha256(column: str) -> Column:
    return F.sha2(F.col(column).cast("binary"), 256).alias("kept_sha256")
