"""Normalization of category labels and road names."""

import unicodedata
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrays_overlap,
    arrow_udf,
    btrim,
    coalesce,
    concat,
    forall,
    length,
    levenshtein,
    lit,
    nullif,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    substring,
    trim,
    upper,
    when,
    zip_with,
)

from kerbline.fields import SEVERE_INJURIES
from kerbline.functions import ColumnOrName, as_column

# Characters with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Placeholder category for null labels.
MISSING_LABEL = "NAN"

_MAX_ABBREVIATION_LENGTH = 4
_MIN_FUZZY_MATCH_LENGTH = 10
_WORD_PATTERN = r"[\p{L}\p{N}]+"


def clean_label(text: ColumnOrName) -> Column:
    """Trim and upper-case a label. Null becomes the category NAN; blank text becomes null."""
    label = coalesce(text, lit(MISSING_LABEL))
    # Fast path: most labels start and end with visible ASCII, and checking that is much cheaper than trimming.
    last_byte = substring(label.cast("binary"), -1, 1).cast("string")
    is_trimmed = label.between("!", "~") & last_byte.between("!", "~")
    return upper(
        when(is_trimmed, label).otherwise(
            nullif(btrim(label, lit(WHITESPACE)), lit(""))
        )
    )


def clean_labels(column_names: Iterable[str]) -> dict[str, Column]:
    """Return a `clean_label` expression for each column, for use with `withColumns`."""
    return {name: clean_label(name) for name in column_names}


def known_label(text: ColumnOrName) -> Column:
    """Return the cleaned label, or null if it is blank or NAN."""
    return nullif(clean_label(text), lit(MISSING_LABEL))


def is_severe(injury: ColumnOrName = "most_severe_injury") -> Column:
    """Check whether a raw injury label is serious or fatal. Never returns null."""
    return clean_label(injury).isin(*SEVERE_INJURIES).eqNullSafe(True)


def fold_name(text: ColumnOrName) -> Column:
    """Lower-case a name, apply NFKD normalization and remove combining marks. Whitespace is not trimmed.

    Spark has no built-in Unicode normalization, so an Arrow UDF normalizes each distinct name once per batch.
    """

    @arrow_udf("string")
    def fold(names: pa.Array) -> pa.Array:
        encoded = names.dictionary_encode()
        decomposed = (
            unicodedata.normalize("NFKD", name.lower())
            for name in encoded.dictionary.to_pylist()
        )
        folded = [
            (
                name
                if name.isascii()
                else "".join(char for char in name if unicodedata.combining(char) == 0)
            )
            for name in decomposed
        ]
        return pa.array(folded, names.type).take(encoded.indices)

    return fold(text)


def name_key(text: ColumnOrName) -> Column:
    """Build a match key by applying `fold_name`, then collapsing and trimming whitespace. Return null if empty."""
    collapsed = regexp_replace(fold_name(text), f"[{WHITESPACE}]+", " ")
    return nullif(trim(collapsed), lit(""))


def are_similar_names(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Check whether two name keys differ only by abbreviations (`av. sol`, `avenida sol`) or by at most one edit.

    Abbreviation matches need at least one identical word, and Levenshtein matching applies only to long names.
    In both cases, any numbers in the names must be equal.
    """

    def words_match(left_word: Column, right_word: Column) -> Column:
        in_length_order = length(left_word) <= length(right_word)
        shorter = when(in_length_order, left_word).otherwise(right_word)
        longer = when(in_length_order, right_word).otherwise(left_word)
        subsequence_pattern = concat(lit("^"), regexp_replace(shorter, "(.)", "$1.*"))
        return (shorter == longer) | when(
            length(shorter) <= _MAX_ABBREVIATION_LENGTH,
            regexp_like(longer, subsequence_pattern),
        )

    words = [regexp_extract_all(name, lit(_WORD_PATTERN), 0) for name in (left, right)]
    numbers = [regexp_extract_all(name, lit(r"\p{N}+"), 0) for name in (left, right)]
    is_abbreviation = forall(
        zip_with(*words, words_match), lambda x: x.eqNullSafe(True)
    ) & arrays_overlap(*words)
    is_typo = (length(left) >= _MIN_FUZZY_MATCH_LENGTH) & (
        levenshtein(left, right, 1) >= 0
    )
    # Short-circuit on equal or null names to skip tokenization, which is the expensive step.
    is_equal = as_column(left) == as_column(right)
    matches_self = (length(left) >= _MIN_FUZZY_MATCH_LENGTH) | regexp_like(
        left, lit(_WORD_PATTERN)
    )
    return when(is_equal, matches_self).when(
        ~is_equal, (numbers[0] == numbers[1]) & (is_typo | is_abbreviation)
    )
