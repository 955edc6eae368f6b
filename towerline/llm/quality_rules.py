"""Rule-based quality filtering: remove low-quality lines, then flag documents by the share removed.

All rules are built-in column expressions evaluated per row, so no shuffle is required.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from towerline.llm.corpus import let, split_on_whitespace, with_struct_fields

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5

# Delimiters used in menus and breadcrumbs.
SEPARATORS = "|>»›·•"
# A line consisting only of one of these phrases is a web page navigation element.
NAVIGATION_PHRASES = (
    "about us",
    "back to top",
    "click here",
    "contact us",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)
# A short line containing one of these phrases is a legal notice, consent banner or placeholder.
BOILERPLATE_PHRASES = (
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
    "use cookies",
    "uses cookies",
)

_MARK_CHAR_SETS = (SYMBOLS, SEPARATORS, "!")
_SENTENCE_PUNCTUATION_PATTERN = r"[.!?:;…。！？؟।]"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level rules, followed by those for the document-level rules."""

    max_symbol_share: float = 0.1
    max_exclamations_per_word: float = 1.0
    max_separators_per_word: float = 0.2
    max_boilerplate_words: int = 30

    min_words: int = 10
    max_repeat_percent: int = 20
    max_removed_share: float = 0.3


def clean_lines(docs: DataFrame, rules: QualityRules | None = None) -> DataFrame:
    """Remove lines that fail a quality rule and flag documents that lose too much text.

    A non-blank line is removed with the first reason that applies:

    - ``navigation``: it is a menu, breadcrumb or other navigation element.
    - ``boilerplate``: it is short and contains a phrase typical of legal notices and banners.
    - ``punctuation``: it has too many symbols or exclamation marks, or no sentence punctuation.

    Adds ``clean_text``, ``removed_lines`` (zero-based ``line`` and ``reason``) and
    ``removed_share`` (the fraction of non-whitespace characters removed), plus these columns
    computed on the full input text:

    - ``n_words``, ``word_chars`` and ``n_symbols``, with words split on ASCII whitespace;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by 5-grams that occur more than once;
    - ``base_failed``: the text has too few words or too many repeated words;
    - ``kept``: not ``base_failed``, and ``removed_share`` is at most ``max_removed_share``.

    A value equal to a threshold passes. A null or empty text has all counts 0 and is not kept.
    """
    rules = rules or QualityRules()
    text = F.coalesce(F.col("text"), F.lit(""))

    def compute_metrics(lines: Column) -> Column:
        n_repeat_words = let(F.flatten(lines["words"]), _count_repeated_words)
        return let(
            n_repeat_words, lambda count: _evaluate_document(lines, count, rules)
        )

    lines = F.transform(
        F.split(text, "\n"), lambda line, index: _evaluate_line(line, index, rules)
    )
    return with_struct_fields(docs, let(lines, compute_metrics))


def _keep_chars(charset: str, text: Column) -> Column:
    """Remove all characters from ``text`` that are not in ``charset``."""
    return F.regexp_replace(text, f"[^{re.escape(charset)}]++", "")


def _build_phrase_pattern(phrases: tuple[str, ...]) -> str:
    return f"(?i:{'|'.join(phrases)})"


def _evaluate_line(line: Column, line_number: Column, rules: QualityRules) -> Column:
    def apply_rules(words: Column, marks: Column) -> Column:
        n_words = F.size(words)
        n_chars = F.length(F.concat_ws("", words))
        n_symbols, n_separators, n_exclamations = (
            F.length(_keep_chars(chars, marks)) for chars in _MARK_CHAR_SETS
        )
        is_menu = (n_separators > 1) & (
            n_separators > rules.max_separators_per_word * n_words
        )
        is_nav_phrase = line.rlike(
            rf"\A\W*+{_build_phrase_pattern(NAVIGATION_PHRASES)}\W*+\z"
        )
        has_boilerplate = line.rlike(
            rf"\b{_build_phrase_pattern(BOILERPLATE_PHRASES)}\b"
        )
        has_bad_punctuation = (
            ((n_symbols > 0) & (n_symbols > rules.max_symbol_share * n_chars))
            | (n_exclamations > rules.max_exclamations_per_word * n_words)
            | ~(line.endswith(".") | line.rlike(_SENTENCE_PUNCTUATION_PATTERN))
        )
        reason = (
            F.when(n_words == 0, F.lit(None))
            .when(is_menu | is_nav_phrase, "navigation")
            .when(
                (n_words <= rules.max_boilerplate_words) & has_boilerplate,
                "boilerplate",
            )
            .when(has_bad_punctuation, "punctuation")
        )
        return F.struct(
            line.alias("text"),
            words.alias("words"),
            n_chars.alias("chars"),
            n_symbols.alias("symbols"),
            F.struct(line_number.alias("line"), reason.alias("reason")).alias(
                "verdict"
            ),
        )

    line_marks = _keep_chars("".join(_MARK_CHAR_SETS), line)
    return let(
        split_on_whitespace(line),
        lambda words: let(line_marks, lambda marks: apply_rules(words, marks)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams of ``REPEAT_WINDOW`` words that occur more than once.

    Sorting makes duplicate n-grams adjacent, so the cost is O(n log n) rather than O(n^2).
    """

    def find_duplicate_positions(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            neighbours = (
                F.get(sorted_ngrams, index + offset)["window"] for offset in (-1, 1)
            )
            return entry["window"].isin(*neighbours)

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["place"])

    def count_covered_words(positions: Column) -> Column:
        def count_new_words(position: Column, index: Column) -> Column:
            return F.least(position - F.get(positions, index - 1), F.lit(REPEAT_WINDOW))

        return _array_sum(F.transform(positions, count_new_words))

    def count_repeats(ngrams: Column) -> Column:
        indexed = F.transform(
            ngrams, lambda w, i: F.struct(w.alias("window"), i.alias("place"))
        )
        n_covered = let(
            let(F.sort_array(indexed), find_duplicate_positions), count_covered_words
        )
        return F.when(
            F.size(F.array_distinct(ngrams)) < F.size(ngrams), n_covered
        ).otherwise(0)

    def build_ngram(first_word: Column, start: Column) -> Column:
        return F.concat_ws(
            " ",
            first_word,
            *(words[start + offset] for offset in range(1, REPEAT_WINDOW)),
        )

    ngrams = F.transform(
        F.slice(words, 1, F.size(words) - REPEAT_WINDOW + 1), build_ngram
    )
    return F.when(F.size(words) > REPEAT_WINDOW, let(ngrams, count_repeats)).otherwise(
        0
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def _evaluate_document(
    lines: Column, n_repeat_words: Column, rules: QualityRules
) -> Column:
    n_words = _array_sum(F.transform(lines["words"], F.size))
    failed_lines = F.filter(lines, lambda line: line["verdict"]["reason"].isNotNull())
    passed_lines = F.filter(lines, lambda line: line["verdict"]["reason"].isNull())
    non_blank_lines = F.filter(lines, lambda line: line["chars"] > 0)["text"]
    removed_share = _array_sum(failed_lines["chars"]) / F.greatest(
        _array_sum(lines["chars"]), F.lit(1)
    )
    is_repetitive = 100 * n_repeat_words > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    return F.struct(
        F.array_join(passed_lines["text"], "\n").alias("clean_text"),
        failed_lines["verdict"].alias("removed_lines"),
        removed_share.alias("removed_share"),
        n_words.alias("n_words"),
        _array_sum(lines["chars"]).alias("word_chars"),
        _array_sum(lines["symbols"]).alias("n_symbols"),
        (F.size(non_blank_lines) - F.size(F.array_distinct(non_blank_lines)))
        .cast("long")
        .alias("n_dup_lines"),
        n_repeat_words.alias("n_repeat_words"),
        base_failed.alias("base_failed"),
        (~base_failed & (removed_share <= rules.max_removed_share)).alias("kept"),
    )
