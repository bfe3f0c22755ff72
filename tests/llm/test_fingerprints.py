import pytest
from pyspark.sql import functions as F

from geotrail.llm.fingerprints import BottomK, sketch_to_hex
from tests.llm.documents import (
    create_df,
    generate_edge_case_texts,
    generate_text,
    add_clashing_columns,
)


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, min(len(words), 1)))
    }


def compare(spark, bottom_k: BottomK, pairs: list[tuple[str, str]]) -> list:
    pairs_df = create_df(
        spark,
        [(index, *pair) for index, pair in enumerate(pairs)],
        "id bigint, one string, other string",
    )
    sketches_df = pairs_df.select(
        "id", *(bottom_k.of_text(F.col(side)).alias(side) for side in ("one", "other"))
    )
    left, right = F.col("one"), F.col("other")
    metrics = [
        bottom_k.resemblance(left, right),
        bottom_k.containment(left, right),
        bottom_k.distinct_count(left),
    ]
    return [row[1:] for row in sorted(sketches_df.select("id", *metrics).collect())]


def test_metrics_are_exact_for_small_sets(spark):
    texts = [
        None,
        "",
        "one",
        "one two",
        generate_text(1, 30),
        generate_text(1, 50),
        generate_text(2, 30),
        "ha " * 500,
    ]
    pairs = [(left, right) for left in texts for right in texts]
    for (left, right), actual in zip(
        pairs, compare(spark, BottomK(), pairs), strict=True
    ):
        left, right = shingles(left), shingles(right)
        jaccard = len(left & right) / len(left | right) if left | right else 1
        assert actual == pytest.approx(
            (jaccard, len(left & right) / len(left) if left else 1, len(left))
        )


def test_estimates_are_within_error_bounds_for_large_sets(spark):
    words = generate_text(3, 9000).split()
    pairs = [
        (" ".join(words[:3000]), " ".join(words[offset : offset + 5000]))
        for offset in (0, 1000, 2500, 4000)
    ]
    for (left, right), actual in zip(
        pairs, compare(spark, BottomK(size=400), pairs), strict=True
    ):
        left, right = shingles(left), shingles(right)
        assert actual[:2] == pytest.approx(
            (len(left & right) / len(left | right), len(left & right) / len(left)),
            abs=0.09,
        )
        assert actual[2] == pytest.approx(len(left), rel=0.15)


def test_merged_sketches_of_overlapping_chunks_match_full_text_sketch(spark):
    bottom_k = BottomK(size=32)
    words = generate_text(4, 1000).split()
    chunks = [
        (None, " ".join(words[start : start + 104])) for start in range(0, 1000, 100)
    ]
    sketches_df = bottom_k.fingerprint(
        add_clashing_columns(
            create_df(spark, [*chunks, (1, " ".join(words)), (2, None)])
        )
    )
    merged = dict(bottom_k.merge_groups(sketches_df, "doc_id").collect())
    assert merged[None] == merged[1] and len(merged[1]) == 32 and merged[2] == []

    half_sketches = [
        bottom_k.of_text(F.lit(" ".join(half))) for half in (words[:504], words[500:])
    ]
    assert spark.range(1).select(bottom_k.merge(*half_sketches)).first()[0] == merged[1]


def test_sketches_edge_case_rows_without_python_udfs(spark):
    df = (
        BottomK()
        .fingerprint(add_clashing_columns(create_df(spark, generate_edge_case_texts())))
        .withColumn("hex", sketch_to_hex(F.col("sketch")))
    )
    rows = df.collect()
    assert len(rows) == len(generate_edge_case_texts())
    for row in rows:
        assert row.sketch == sorted(set(row.sketch)) and len(row.sketch) == min(
            128, len(shingles(row.text))
        )
        assert (
            row.hex == "".join(f"{value % 2**64:016x}" for value in row.sketch)
            and row.hash == "mine"
        )
    assert "Python" not in df._jdf.queryExecution().executedPlan().toString()


def test_empty_input_returns_no_fingerprints(spark):
    sketches_df = BottomK().fingerprint(create_df(spark, []))
    assert (
        sketches_df.isEmpty()
        and BottomK().merge_groups(sketches_df, "doc_id").isEmpty()
    )
