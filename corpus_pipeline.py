"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. Its result is written to
shared storage, so losing an executor requires recomputing at most part of one stage. All stages except the last
return only the columns of the documents table, with ``n_chars`` recomputed.

Null text is treated as empty, a null source is treated as a separate source, null ids sort last, and empty input
produces empty output. Each stage documents how it handles duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrail.llm.corpus import DOCUMENTS, text_or_empty
from geotrail.llm.expressions import word_count
from geotrail.llm.line_dedup import drop_site_boilerplate
from geotrail.llm.mixing import assign_round_robin_weights, mix_sources, explode_copies
from geotrail.llm.packing import split_into_pieces, pack_pieces
from geotrail.llm.quality import assess_quality
from geotrail.llm.queries import (
    BOILERPLATE_RATIO,
    MAX_EPOCHS,
    MIX_BUDGET,
    PACKING_END_ID,
    PACKING_TOKENIZER,
    SOURCE_WEIGHTS,
)
from geotrail.llm.simhash import SimHash
from geotrail.llm.staging import stage_to_storage
from geotrail.llm.tokens import tokenize, get_tokenizer_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out lines and documents that fail the quality rules. Duplicate rows are treated identically."""
    return _to_document_schema(
        assess_quality(docs).where("kept").withColumn("text", F.col("clean_text"))
    )


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that recur across a source's documents. All rows are retained; duplicate texts count once."""
    return _to_document_schema(
        drop_site_boilerplate(docs, host=F.col("source"), max_ratio=BOILERPLATE_RATIO)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group. Identical rows are also deduplicated."""
    return _to_document_schema(SimHash(shingle_words=4, radius=4).deduplicate(docs))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero, one or two times to match the target source weights. Copies keep their original id."""
    weights = assign_round_robin_weights(docs, SOURCE_WEIGHTS)
    return _to_document_schema(
        explode_copies(
            mix_sources(
                docs, weights, word_count(text_or_empty()), MIX_BUDGET, MAX_EPOCHS
            )
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize, split and pack all rows, including duplicates. Return each piece's token ids and sequence position."""
    return pack_pieces(
        split_into_pieces(
            tokenize(docs, get_tokenizer_path(PACKING_TOKENIZER), PACKING_END_ID)
        )
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_boilerplate_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents in ``sf_dir``."""
    docs = DOCUMENTS.read(spark, sf_dir)
    for _, stage in STAGES:
        docs = stage_to_storage(stage(spark, docs, sf_dir))
    return docs


def _to_document_schema(df: DataFrame) -> DataFrame:
    return df.select(
        "doc_id",
        "text",
        "lang",
        "source",
        F.length(text_or_empty()).cast("bigint").alias("n_chars"),
    )
