"""Counts that describe a text, as built-in expressions on its own row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat_ws,
    expr,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    split,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = "[#*$%&|<>]"


def with_statistics(texts: DataFrame) -> DataFrame:
    """Add counts for a non-null ``text``. Those that the caller does not select are never computed.

    ``word_chars`` counts the code points in words. ``n_lines`` counts the lines with a word, and
    ``n_dup_lines`` those of them that equal an earlier one. ``n_repeat_words`` counts the words that lie
    in a three-word window which the text holds twice or more.
    """
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    parsed = texts.withColumns(
        {"words": regexp_extract_all("text", lit(WORD_PATTERN), 0), "lines": lines}
    )
    counts = {
        "n_words": size("words"),
        "n_distinct_words": size(array_distinct("words")),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": _count_matches(SYMBOL_PATTERN),
        "n_capitals": _count_matches(r"\p{Lu}"),
        "n_non_letters": _count_matches(r"[^\p{L}\p{M}\s]"),
        "n_sentence_ends": _count_matches(r"[.!?。](?!\S)"),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": expr(
            "size(array_distinct(flatten(transform(repeats.start, at -> sequence(at, at + 2)))))"
        ),
    }
    return _with_repeated_trigrams(parsed).select(
        *texts.columns, *(n.cast("bigint").alias(name) for name, n in counts.items())
    )


def ratio_or_zero(part: str, whole: str) -> Column:
    """One count over another, or 0 where there is nothing to count."""
    return col(part) / greatest(whole, lit(1))


def _count_matches(pattern: str) -> Column:
    return regexp_count("text", lit(pattern))


def _with_repeated_trigrams(parsed: DataFrame) -> DataFrame:
    """Add ``repeats``, the three-word windows that occur more than once, each with its ``start``.

    Sorting puts equal windows side by side. A first, cheap sort of integers, with a window's hash in the
    high half and its start in the low one, leaves only a few whose words have to be compared.
    """
    starts = "if(size(words) < 3, array(), sequence(0, size(words) - 3))"
    packed = "(bigint(hash(words[at], words[at + 1], words[at + 2])) << 32) + at"
    suspects = f"transform({_adjacent_duplicates_sql('hashed', '({} >> 32)')}, entry -> int(entry & 2147483647))"
    spelt = "named_struct('words', concat_ws(' ', words[at], words[at + 1], words[at + 2]), 'start', at)"
    return (
        parsed.withColumn(
            "hashed", expr(f"sort_array(transform({starts}, at -> {packed}))")
        )
        .withColumn(
            "suspects", expr(f"sort_array(transform({suspects}, at -> {spelt}))")
        )
        .withColumn("repeats", expr(_adjacent_duplicates_sql("suspects", "{}.words")))
    )


def _adjacent_duplicates_sql(array: str, key: str) -> str:
    own, before, after = (
        key.format(entry)
        for entry in ("entry", f"get({array}, i - 1)", f"get({array}, i + 1)")
    )
    return f"filter({array}, (entry, i) -> {own} = {before} OR {own} = {after})"
