"""Small test corpora. All texts are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

# Names that the operators use for their intermediate and output columns.
CLASHING_NAMES = (
    "row key doc digest site size draw copies count lines boilerplate edges runs first component fingerprint "
    "sketch hash place kept cleaning n_words n_removed removed ids length piece start offset score evidence toxic"
).split()


def create_df(
    spark: SparkSession,
    rows: Sequence[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a DataFrame with three partitions from the given rows."""
    column_names = [field.split()[0] for field in schema.split(", ")]
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(column_names)
    }
    return spark.createDataFrame(pa.table(columns), schema).repartition(3)


def add_clashing_columns(df: DataFrame) -> DataFrame:
    """Add any missing ``CLASHING_NAMES`` columns, plus one with a dot in its name."""
    return df.withColumns(
        {
            name: F.lit("mine")
            for name in [*CLASHING_NAMES, "a.b"]
            if name not in df.columns
        }
    )


def read_texts(data_dir: str) -> list[tuple[int, str]]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


def read_labels(data_dir: str, column: str) -> dict[int, int]:
    table = pq.read_table(f"{data_dir}/labels.parquet")
    return dict(
        zip(table["doc_id"].to_pylist(), table[column].to_pylist(), strict=True)
    )


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of random pseudo-words."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices("aeiouéklmnprst", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )
    return " ".join(
        word + "." * (index % 9 == 8 or index == num_words - 1)
        for index, word in enumerate(words)
    )


def generate_edge_case_texts() -> list[tuple[int | None, str | None]]:
    """Generate nulls, empty and very long texts, duplicate texts, rows and ids, periodic text and unusual characters."""
    passage = generate_text(1, 60)
    long_text = generate_text(2, 40_000)
    return [
        (-(2**63), f"{generate_text(3, 30)} {passage}"),
        (2**63 - 2, f"{passage}\n{generate_text(4, 30)}"),
        (0, None),
        (1, ""),
        (2, " \t\r\n\x0b\x0c"),
        (3, "one"),
        (4, "ONE Two thrÉe"),
        (5, passage),
        (5, passage),
        (6, passage.replace(" ", "\t ")),
        (7, generate_text(5, 40)),
        (7, f"{generate_text(5, 40)} and more"),
        (None, f"{generate_text(6, 25)} {passage}"),
        (None, f"{generate_text(6, 25)} {passage}"),
        (None, None),
        (8, long_text),
        (9, long_text[100_000:130_000] + generate_text(7, 500) + long_text[5:900]),
        (10, "ha " * 3000),
        (11, "ha " * 40 + "ho"),
        (12, "a" * 101),
        (13, "東京\xa0😀 é\x00 \u2028 <|endoftext|>  <|endoftext|> it's " * 12),
        (14, "ä" + "x" * 99 + "|" + generate_text(8, 20) + "Ĥ" + "x" * 99),
    ]


def deduplicate_and_sort(
    rows: Iterable[tuple[int | None, str | None]],
) -> list[tuple[int | None, str]]:
    """Return the distinct documents sorted by id (nulls last), then by the signed hash of their text."""
    distinct_docs = {(doc_id, text or "") for doc_id, text in rows}
    return sorted(
        distinct_docs,
        key=lambda row: (
            row[0] is None,
            row[0],
            xxh64_intdigest(row[1].encode(), 42) ^ 1 << 63,
        ),
    )


def count_rows(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))
