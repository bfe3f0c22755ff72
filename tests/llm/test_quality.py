from collections import Counter

from geotrail.llm import queries
from geotrail.llm.quality import assess_quality
from tests.llm.documents import (
    count_rows,
    create_df,
    generate_edge_case_texts,
    generate_text,
    read_labels,
    read_texts,
    add_clashing_columns,
)

METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_expected_metrics(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(text.count(symbol) for symbol in "#*$%&|<>")
    base_failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_edge_case_metrics_match_reference(spark):
    repeated_ngram = "a b c d e"
    boundary_rows = [
        (20, f"{repeated_ngram} {generate_text(1, 40)} {repeated_ngram}"),
        (21, f"{repeated_ngram} {generate_text(1, 39)} {repeated_ngram}"),
    ]
    rows = [
        *generate_edge_case_texts(),
        *boundary_rows,
        (22, "x\n \n \nx\nx \nx\r\n\n\nx"),
        (23, generate_text(2, 9)),
        (24, generate_text(2, 10)),
    ]
    assessed_df = assess_quality(add_clashing_columns(create_df(spark, rows)))
    assert count_rows(assessed_df, *METRIC_COLUMNS) == Counter(
        compute_expected_metrics(*row) for row in rows
    )
    assert assessed_df.where(
        "kept AND base_failed OR cleaning <> 'mine' OR kept IS NULL"
    ).isEmpty()


def test_removes_low_quality_lines_and_rejects_mostly_removed_documents(spark):
    clean_text = f"{generate_text(1, 40)}\n\n{generate_text(2, 30)}"
    low_quality_lines = [
        "Home | News | Contact us.",
        "© Example. All Rights Reserved.",
        "Read more",
        "BUY!! NOW!! $$$ cheap.",
    ]
    rows = [
        (1, "\n".join([low_quality_lines[0], clean_text, *low_quality_lines[1:]])),
        (2, "\n".join([*low_quality_lines, generate_text(3, 6)])),
        (3, clean_text),
    ]
    actual = {
        row.doc_id: row for row in assess_quality(create_df(spark, rows)).collect()
    }
    assert actual[1].clean_text == actual[3].clean_text == clean_text
    assert (
        actual[1].n_navigation_lines,
        actual[1].n_boilerplate_lines,
        actual[1].n_punctuation_lines,
    ) == (1, 1, 2)
    assert [actual[doc_id].kept for doc_id in (1, 2, 3)] == [
        True,
        False,
        True,
    ] and not actual[2].base_failed


def test_assess_quality_handles_empty_input(spark):
    assert assess_quality(create_df(spark, [])).isEmpty()


def test_corpus_quality_verdicts_match_labels(spark, medium_lake):
    verdicts_df = queries.quality_verdicts(spark, medium_lake)
    plan = verdicts_df._jdf.queryExecution().executedPlan().toString()
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))
    rows = verdicts_df.collect()
    quality_labels = read_labels(medium_lake, "quality")
    assert Counter(row[:7] for row in rows) == Counter(
        compute_expected_metrics(*row) for row in read_texts(medium_lake)
    )
    confusion_matrix = Counter(
        (quality_labels[row.doc_id], row.kept)
        for row in rows
        if row.doc_id in quality_labels and not row.base_failed
    )
    assert (
        confusion_matrix[1, False] < 0.005 * confusion_matrix[1, True]
        and confusion_matrix[0, True] < 0.15 * confusion_matrix[0, False]
    )
