"""Score texts for toxicity by matching their clauses against an abuse grammar.

"You are an idiot" scores high, while "you are not an idiot" and "she said you are an idiot" score low. The grammar's
function words are English. Insults can be learned from labelled documents in any language; see ``toxicity_training``.
"""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotrail.llm.abuse_grammar import Symbol, Weights, build_abuse_grammar
from geotrail.llm.corpus import text_or_empty

# Common English words and punctuation for each token class.
ENGLISH_LEXICON = {
    Symbol.INSULT: "bastard cretin dimwit halfwit idiot idiots imbecile moron morons scumbag stupid".split(),
    Symbol.INTENSIFIER: "absolute bloody complete damn total utter".split(),
    Symbol.INTENT: "going gonna i'll shall wanna want we'll will".split(),
    Symbol.HARM: "beat burn hurt kill murder punch shoot stab strangle".split(),
    Symbol.TARGET: "you you're your yourself yourselves".split(),
    Symbol.NEGATION: "aren't don't isn't never no not wasn't weren't won't".split(),
    Symbol.REPORT: "called claimed claims said says shouted told wrote yelled".split(),
    Symbol.QUOTE: '" “ ” « »'.split(),
    Symbol.PAUSE: ", ; : but".split(),
    Symbol.STOP: ". ! ?".split(),
    Symbol.LINE: ["\n"],
}

# Allowed stem lengths. A stem entry such as ``idio*`` matches every word with that prefix.
STEM_LENGTHS = range(4, 9)

_TOKEN_PATTERN = re.compile(r"\w+(?:'\w+)?|[\"“”«»,;:.!?\n]")
_CLAUSE_TYPE = pa.struct({"text": pa.string(), "weight": pa.float64()})
_TOKEN_CACHE_SIZE = 1 << 17


def tokenize_text(text: bytes) -> list[str]:
    """Split UTF-8 text into lowercase word and punctuation tokens."""
    return _TOKEN_PATTERN.findall(
        text.decode(errors="replace").lower().replace("’", "'")
    )


def get_candidate_entries(word: str) -> list[str]:
    """Return every lexicon entry that would match the word."""
    return [
        word,
        *(f"{word[:length]}*" for length in STEM_LENGTHS if length <= len(word)),
    ]


def logistic_features() -> list[Column]:
    """Return the feature columns: intercept, log-scaled evidence and log-scaled evidence per 100 tokens."""
    return [
        F.lit(1.0),
        F.log1p("evidence"),
        F.log1p(100 * F.col("evidence") / F.greatest("n_tokens", F.lit(1))),
    ]


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, grammar weights and logistic regression coefficients for ``logistic_features``."""

    insults: frozenset[str] = frozenset()
    classes: Mapping[Symbol, list[str]] = field(default_factory=ENGLISH_LEXICON.copy)
    weights: Weights = Weights()
    curve: tuple[float, float, float] = (-3.0, 5.0, 0.0)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, n_tokens``, the matched ``clauses``, their total weight as ``evidence``, and a ``score`` (0..1).

        The score depends only on the text. Null or empty texts have no clauses and get the lowest score. Every row is
        scored, including those with a null or duplicate id; other columns are ignored.
        """

        def match_clauses(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            matcher = ClauseMatcher(self)
            for batch in batches:
                tokenized_texts = (
                    tokenize_text(text.as_py()) for text in batch["text"]
                )
                token_counts, clauses = zip(
                    *(
                        (len(tokens), matcher.clauses(tokens))
                        for tokens in tokenized_texts
                    ),
                    strict=True,
                )
                output_columns = {
                    "n_tokens": pa.array(token_counts),
                    "clauses": pa.array(clauses, pa.list_(_CLAUSE_TYPE)),
                }
                yield pa.record_batch({"doc_id": batch["doc_id"]} | output_columns)

        texts = docs.select(
            F.col("doc_id").cast("bigint"), text_or_empty().cast("binary").alias("text")
        )
        schema = "doc_id bigint, n_tokens bigint, clauses array<struct<text: string, weight: double>>"
        evidence = F.aggregate(
            "clauses.weight", F.lit(0.0), lambda total, weight: total + weight
        )
        log_odds = sum(
            coefficient * feature
            for coefficient, feature in zip(
                self.curve, logistic_features(), strict=True
            )
        )
        with_evidence = texts.mapInArrow(match_clauses, schema).withColumn(
            "evidence", evidence
        )
        return with_evidence.withColumn("score", 1 / (1 + F.exp(-log_odds)))


class ClauseMatcher:
    """Matches tokenized texts against a model's grammar."""

    def __init__(self, model: ToxicityModel):
        word_to_symbol = {
            word: symbol for symbol, words in model.classes.items() for word in words
        }

        @lru_cache(_TOKEN_CACHE_SIZE)
        def classify(token: str) -> int:
            is_insult = not model.insults.isdisjoint(get_candidate_entries(token))
            return int(
                word_to_symbol.get(token, Symbol.INSULT if is_insult else Symbol.WORD)
            )

        self._classify = classify
        self._arcs = build_abuse_grammar(model.weights)

    def clauses(self, tokens: list[str]) -> list[tuple[str, float]]:
        """Return ``(text, weight)`` for each clause that contains an insult or a threat."""
        symbols = [*map(self._classify, tokens), Symbol.LINE]
        if {Symbol.INSULT, Symbol.HARM}.isdisjoint(symbols):
            return []
        matches = []
        state = 0
        clause_start = 0
        hit_weight = 0.0
        for position, symbol in enumerate(symbols):
            state, output_symbol, weight = self._arcs[state][symbol]
            if output_symbol is Symbol.HIT:
                hit_weight += weight
            elif output_symbol is Symbol.CLAUSE:
                if hit_weight:
                    matches.append(
                        (" ".join(tokens[clause_start:position]), hit_weight * weight)
                    )
                clause_start, hit_weight = position + 1, 0.0
        return matches
