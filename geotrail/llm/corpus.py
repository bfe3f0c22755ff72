"""Corpus table definitions and helpers for passing input columns through an operator."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotrail.sources.inputs import InputTable

DOCUMENTS = InputTable(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = InputTable("labels", "doc_id bigint, quality int, toxic int")
PAGES = InputTable("pages", "page_id bigint, url string, html string")

# Composite key used to identify and sort documents. Neither column is ever null.
DOC_KEY = ["doc", "digest"]

_MAX_DOC_ID = 2**63 - 1


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def key_columns() -> list[Column]:
    """Build the ``DOC_KEY`` columns. Rows with the same ID and text are treated as the same document."""
    doc_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_MAX_DOC_ID))
    return [doc_id.alias("doc"), F.xxhash64(text_or_empty()).alias("digest")]


def nest_input_columns(df: DataFrame, *working_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with the working columns."""
    return df.select(F.struct("*").alias("row"), *working_columns)


def unnest_input_columns(
    df: DataFrame, results: Mapping[str, Column] | None = None
) -> DataFrame:
    """Restore the columns nested by ``nest_input_columns`` and append ``results``, replacing same-named columns."""
    columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    columns |= {
        name.lower(): value.alias(name) for name, value in (results or {}).items()
    }
    return df.select(*columns.values())
