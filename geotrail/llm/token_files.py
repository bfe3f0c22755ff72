"""A compact file format for token ids.

Each id is replaced by its frequency rank in the corpus, most frequent first, so that most take one byte in Stream VByte
encoding. A dataset is a directory with two tables:

- ``ranks/``: ``rank, token_id, count`` for every token id in the corpus;
- ``tokens/shard=N/``: ``doc_id, start, n_tokens`` and the byte streams ``control`` and ``data`` for each document.
  Rows are sorted by ``doc_id`` within and across shards, and ``start`` is the document's global token offset.

The streams are stored in uncompressed Parquet, so writes use Spark's commit protocol on any file system, and a
reader can fetch a range of documents or tokens without a full scan.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geotrail.llm import stream_vbyte
from geotrail.llm.batches import numpy_to_binary, rebatch_by_bytes, binary_to_numpy
from geotrail.llm.ordering import range_bucket_id, sum_preceding_ranges
from geotrail.llm.staging import temporarily_stored
from geotrail.llm.tokens import ID_TYPE, token_count
from geotrail.settings import SHUFFLE_PARTITIONS

RANKS_SCHEMA = "rank int, token_id bigint, count bigint"
TOKENS_SCHEMA = (
    "doc_id bigint, start bigint, n_tokens bigint, control binary, data binary"
)

_BATCH_BYTES = 1 << 20


def write_tokens(
    tokenized: DataFrame, path: str, tokens_per_shard: int = 128 << 20
) -> None:
    """Write ``doc_id, ids`` rows as a new dataset, failing if one already exists at ``path``.

    Shards hold about ``tokens_per_shard`` tokens, or fewer if needed to give each shuffle partition a shard.
    Null document ids sort last, and rows with duplicate document ids are all kept, ordered by their encoded bytes.
    Null ``ids`` are treated as empty. Empty input produces a dataset without shards.
    """
    spark = tokenized.sparkSession
    ids = F.coalesce("ids", F.lit(b""))
    with temporarily_stored(
        tokenized.select("doc_id", token_count(ids).alias("n_tokens"), ids.alias("ids"))
    ) as docs:
        ranks = _rank_ids(docs)
        spark.createDataFrame(ranks, RANKS_SCHEMA).coalesce(1).write.parquet(
            f"{path}/ranks"
        )
        num_shards = max(
            SHUFFLE_PARTITIONS.of(spark),
            -(-int(ranks["count"].to_numpy().sum()) // tokens_per_shard),
        )
        shard_id = F.when(F.isnull("doc_id"), num_shards).otherwise(
            range_bucket_id(docs, F.col("doc_id"), num_shards)
        )
        shard_totals = dict(
            docs.groupBy(shard_id.alias("shard")).agg(F.sum("n_tokens")).collect()
        )

        shard_window = Window.partitionBy("shard").orderBy("doc_id", "control", "data")
        offset_in_shard = F.sum("n_tokens").over(
            shard_window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col("n_tokens")
        encoded = _encode(docs, ranks["token_id"].to_numpy()).withColumn(
            "shard", shard_id
        )
        partitioned = encoded.repartitionById(num_shards + 1, "shard")
        with_offsets = partitioned.withColumn(
            "start",
            sum_preceding_ranges(shard_totals, F.col("shard")) + offset_in_shard,
        )
        ordered = with_offsets.sortWithinPartitions(
            "shard", "doc_id", "control", "data"
        )
        ordered.write.partitionBy("shard").parquet(f"{path}/tokens", compression="none")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read a dataset and return ``doc_id, start, n_tokens, ids`` for each document."""
    ranks = (
        spark.read.schema(RANKS_SCHEMA)
        .parquet(f"{path}/ranks")
        .toArrow()
        .sort_by("rank")
    )
    rank_to_id = ranks["token_id"].to_numpy().astype(ID_TYPE)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "data", _BATCH_BYTES):
            token_ranks, offsets = stream_vbyte.decode(
                batch["control"], batch["data"], batch["n_tokens"].to_numpy()
            )
            yield batch.drop_columns(["control", "data"]).append_column(
                "ids", numpy_to_binary(rank_to_id[token_ranks], offsets)
            )

    encoded = spark.read.schema(TOKENS_SCHEMA).parquet(f"{path}/tokens").drop("shard")
    return encoded.mapInArrow(
        decode_batches, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _rank_ids(docs: DataFrame) -> pa.Table:
    """Rank token ids by descending count, then by id. The collected result is bounded by the vocabulary size."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in rebatch_by_bytes(batches, "ids", _BATCH_BYTES):
            previous_counts = counts
            counts = np.bincount(
                binary_to_numpy(batch["ids"], ID_TYPE)[0], minlength=len(counts)
            )
            counts[: len(previous_counts)] += previous_counts
        yield pa.record_batch(
            {"token_id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = docs.select("ids").mapInArrow(
        count_tokens, "token_id bigint, count bigint"
    )
    counts = (
        partial_counts.groupBy("token_id").agg(F.sum("count").alias("count")).toArrow()
    )
    ranked = counts.sort_by([("count", "descending"), ("token_id", "ascending")])
    return ranked.add_column(
        0, "rank", pa.array(np.arange(len(ranked), dtype=np.int32))
    )


def _encode(docs: DataFrame, rank_to_id: np.ndarray) -> DataFrame:
    id_to_rank = np.zeros(rank_to_id.max(initial=0) + 1, ID_TYPE)
    id_to_rank[rank_to_id] = np.arange(len(rank_to_id))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "ids", _BATCH_BYTES):
            ids, offsets = binary_to_numpy(batch["ids"], ID_TYPE)
            control, data = stream_vbyte.encode(id_to_rank[ids], offsets)
            yield batch.drop_columns(["ids"]).append_column(
                "control", control
            ).append_column("data", data)

    return docs.mapInArrow(
        encode_batches, "doc_id bigint, n_tokens bigint, control binary, data binary"
    )
