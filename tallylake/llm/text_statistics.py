"""Per-row counts and ratios used as text quality features."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.llm.columns import NON_WHITESPACE_PATTERN, let, text_or_empty, words

REPEAT_WINDOW = 3

# Maps each feature to its (numerator, denominator) count columns.
FEATURES = {
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "capital_share": ("n_capitals", "word_chars"),
    "non_letter_share": ("n_non_letters", "word_chars"),
}


def _count_repeated_words(tokens: Column) -> Column:
    """Count the ``tokens`` covered by a repeated n-gram, sorting to make duplicates adjacent."""
    ngram_count = F.size(tokens) - REPEAT_WINDOW + 1
    shifted = [
        F.slice(tokens, 1 + offset, ngram_count) for offset in range(REPEAT_WINDOW)
    ]
    field_names = [f"word{offset}" for offset in range(REPEAT_WINDOW)]
    fields_ddl = ", ".join(f"{name}: string" for name in field_names)
    ngrams = F.arrays_zip(*shifted, F.sequence(F.lit(1), ngram_count))
    ngrams = ngrams.cast(f"array<struct<{fields_ddl}, start: int>>")

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def is_repeated(ngram: Column, i: Column) -> Column:
            matches_prev, matches_next = (
                reduce(
                    and_,
                    (
                        ngram[name] == F.get(sorted_ngrams, i + step)[name]
                        for name in field_names
                    ),
                )
                for step in (-1, 1)
            )
            return matches_prev | matches_next

        return F.sort_array(F.filter(sorted_ngrams, is_repeated)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    starts = let(F.sort_array(ngrams), find_repeat_starts)
    return F.when(ngram_count > 1, let(starts, count_covered_words)).otherwise(0)


def _compute_counts(parts: Column) -> Column:
    tokens, lines = parts["words"], parts["lines"]

    def build_counts_struct(characters: Column) -> Column:
        counts = {
            "n_words": F.size(tokens),
            "word_chars": F.length(characters),
            "n_symbols": F.regexp_count(characters, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(tokens),
            "n_lines": F.size(lines),
            "n_distinct_words": F.size(F.array_distinct(tokens)),
            "n_capitals": F.regexp_count(characters, F.lit(r"\p{Lu}")),
            "n_non_letters": F.regexp_count(characters, F.lit(r"[^\p{L}\p{M}]")),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    return let(F.concat_ws("", tokens), build_counts_struct)


def with_statistics(df: DataFrame) -> DataFrame:
    """Add count and ``FEATURES`` columns for ``text``. All are 0 if it is null or has no words.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts
    the words in trigrams that occur more than once in the text, including the first occurrence.
    """
    text = text_or_empty()
    lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(NON_WHITESPACE_PATTERN)
    )
    parts = F.struct(words(text).alias("words"), lines.alias("lines"))
    counts_df = df.select("*", F.inline(F.array(let(parts, _compute_counts))))
    return counts_df.withColumns(
        {
            name: F.col(num) / F.greatest(denom, F.lit(1))
            for name, (num, denom) in FEATURES.items()
        }
    )
