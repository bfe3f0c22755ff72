"""Quality filters that drop low-quality lines, then reject documents with too little text remaining.

Filtering by line first keeps a menu or licence notice from disqualifying an otherwise good page. All rules are
row-level built-in Spark expressions, so no shuffle is needed.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotrail.llm.corpus import nest_input_columns, text_or_empty, unnest_input_columns
from geotrail.llm.expressions import WORD, let, map_sliding_windows, split_words

# Phrases that mark a short line as a legal notice, a consent banner or placeholder text.
BOILERPLATE_PHRASES = (
    "accept cookies",
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "spdx-license-identifier",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "uses cookies",
)

LINE_RULES = ("navigation", "boilerplate", "punctuation")

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_MENU_SEPARATOR_PATTERN = r" [|>»•·] "
_SENTENCE_END_PATTERN = r"""[.!?…]["'”’»)\]]*(?:\s|$)|[。！？]"""
# Matches consecutive symbols, exclamation marks or question marks.
_NOISE_PATTERN = r"[#*$%&|<>!?]{2,}"
_REPEAT_WINDOW = 5


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level quality rules.

    A line fails *navigation* if it has three or more delimited items averaging under ``menu_item_chars``
    characters; *boilerplate* if it has at most ``boilerplate_chars`` characters and contains one of the lowercase
    ``phrases``; *punctuation* if it has no sentence terminator or its fraction of symbol runs exceeds ``max_noise``.
    A document is rejected if it has fewer than ``min_words`` words, if more than ``max_repeat_percent`` of them are
    in duplicate 5-grams, or if failed lines account for more than ``max_loss`` of its characters.
    """

    menu_item_chars: int = 30
    boilerplate_chars: int = 200
    phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    max_noise: float = 0.1
    min_words: int = 10
    max_repeat_percent: int = 20
    max_loss: float = 0.5


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add quality metrics and a pass/fail flag to every row.

    - Document metrics: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines that contain a word and
      duplicate an earlier line), ``n_repeat_words``, and ``base_failed`` (the text is too short or too repetitive).
    - Line results: ``n_<rule>_lines`` for each of ``LINE_RULES`` (a line counts only under the first rule it
      fails), ``lost_share`` and ``clean_text``. Lines without words are preserved as paragraph breaks.
    - ``kept``: whether the document passes the filter.

    Null or empty text scores 0 on all metrics and is rejected. Rows, including duplicates, are evaluated independently.
    """
    metrics = let(
        split_words(text_or_empty()),
        lambda words: _compute_text_metrics(text_or_empty(), words),
    )
    line_results = let(_evaluate_line_rules(text_or_empty(), rules), _clean_lines)
    # Generators prevent Catalyst from inlining these expensive expressions into downstream filters.
    metrics_df = nest_input_columns(
        docs, F.inline(F.array(metrics)), line_results.alias("cleaning")
    )
    metrics_df = metrics_df.select("*", F.inline(F.array("cleaning"))).drop("cleaning")
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    flags = {
        "base_failed": base_failed,
        "kept": ~base_failed & (F.col("lost_share") <= rules.max_loss),
    }
    return unnest_input_columns(
        metrics_df, {name: F.col(name) for name in metrics_df.columns[1:]} | flags
    )


def _compute_text_metrics(text: Column, words: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    metrics = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
        "n_dup_lines": let(lines, _count_duplicates),
        "n_repeat_words": _count_repeated_words(words),
    }
    return F.struct(
        *(value.cast("bigint").alias(name) for name, value in metrics.items())
    )


def _count_duplicates(items: Column) -> Column:
    return F.size(items) - F.size(F.array_distinct(items))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams. The sort is skipped when all n-gram hashes are distinct."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["words"].isin(
                F.get(sorted_ngrams, i - 1)["words"],
                F.get(sorted_ngrams, i + 1)["words"],
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        word_counts = F.transform(
            starts,
            lambda start, i: F.least(
                F.get(starts, i + 1) - start, F.lit(_REPEAT_WINDOW)
            ),
        )
        return _array_sum(word_counts)

    ngrams = map_sliding_windows(
        words, _REPEAT_WINDOW, lambda *window: F.concat_ws(" ", *window)
    )
    sorted_ngrams = F.sort_array(
        F.transform(
            ngrams, lambda ngram, i: F.struct(ngram.alias("words"), i.alias("start"))
        )
    )
    has_duplicate_hashes = (
        let(map_sliding_windows(words, _REPEAT_WINDOW, F.xxhash64), _count_duplicates)
        > 0
    )
    return F.when(
        has_duplicate_hashes,
        let(let(sorted_ngrams, find_duplicate_starts), count_covered_words),
    ).otherwise(0)


def _evaluate_line_rules(text: Column, rules: QualityRules) -> Column:
    """Return each ``line`` with its length (``chars``) and its first failed rule (``fails``), if any."""

    def evaluate_line(line: Column, n_chars: Column) -> Column:
        items = F.regexp_count(line, F.lit(_MENU_SEPARATOR_PATTERN)) + 1
        is_menu = let(
            items,
            lambda count: (count >= 3) & (n_chars < count * rules.menu_item_chars),
        )
        phrases = F.lit(list(rules.phrases)).cast("array<string>")
        has_phrase = let(
            F.lower(line),
            lambda lowered: F.exists(phrases, lambda phrase: lowered.contains(phrase)),
        )
        n_noise_chars = F.length(
            F.array_join(F.regexp_extract_all(line, F.lit(_NOISE_PATTERN), 0), "")
        )
        failed_rule = (
            F.when(~line.rlike(WORD), None)
            .when(is_menu, "navigation")
            .when((n_chars <= rules.boilerplate_chars) & has_phrase, "boilerplate")
            .when(
                ~line.rlike(_SENTENCE_END_PATTERN)
                | (n_noise_chars > rules.max_noise * n_chars),
                "punctuation",
            )
        )
        return F.struct(
            line.alias("line"), n_chars.alias("chars"), failed_rule.alias("fails")
        )

    return F.transform(
        F.split(text, "\n"),
        lambda line: let(F.length(line), lambda n_chars: evaluate_line(line, n_chars)),
    )


def _clean_lines(lines: Column) -> Column:
    def count_failures(rule: str) -> Column:
        return (
            F.size(F.filter(lines, lambda line: line["fails"] == rule))
            .cast("bigint")
            .alias(f"n_{rule}_lines")
        )

    passed = F.filter(lines, lambda line: line["fails"].isNull())
    failed = F.filter(lines, lambda line: line["fails"].isNotNull())
    removed_ratio = F.coalesce(
        F.try_divide(_array_sum(failed["chars"]), _array_sum(lines["chars"])),
        F.lit(0.0),
    )
    clean_text = F.array_join(passed["line"], "\n")
    return F.struct(
        *map(count_failures, LINE_RULES),
        removed_ratio.alias("lost_share"),
        clean_text.alias("clean_text"),
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda acc, x: acc + x)
