"""Normalize personal names and generate keys for fuzzy matching."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    explode,
    java_method,
    left,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    right,
    sequence,
    shiftright,
    substr,
    trim,
    when,
    xxhash64,
)

_ASCII_WHITE_SPACE = r"[ \t\n\x0B\f\r]+"


def normalize_nfc(text: Column) -> Column:
    """Normalize text to Unicode NFC. Spark has no built-in for this, but bundles ICU."""
    normalizer_class = lit("com.ibm.icu.text.Normalizer")
    compatibility_mode = lit(False)
    normalized = java_method(normalizer_class, lit("compose"), text, compatibility_mode)
    return when(octet_length(text) > length(text), normalized).otherwise(text)


def normalize_name(name: Column) -> Column:
    """Normalize a name to NFC, lowercase it, collapse whitespace and trim it."""
    return trim(regexp_replace(lower(normalize_nfc(name)), _ASCII_WHITE_SPACE, " "))


def explode_half_hashes(name: Column) -> Column:
    """Generate up to four blocking key rows. Names within edit distance 1 share at least one key.

    A single edit leaves one half of the shorter name unchanged. A name may be the shorter or the
    longer of a pair, so both halves are hashed for both lengths.
    """
    lengths = (length(name), length(name) - 1)
    halves = [
        (n, slice_fn(name, shiftright(n, 1)))
        for n in lengths
        for slice_fn in (left, right)
    ]
    return explode(array_distinct(array([xxhash64(*half) for half in halves])))


def explode_edit_positions(name: Column) -> Column:
    """Generate one row per edit position in the name: each insertion point and each character."""
    return explode(sequence(lit(0), 2 * length(name)))


def split_at_edit_position(name: Column, position: Column) -> tuple[Column, Column]:
    """Return the prefix and suffix around an edit position.

    Even positions are insertion points and odd positions are characters. Two names are within one
    insertion, deletion or substitution if and only if they share a (prefix, suffix) pair.
    """
    prefix_length = shiftright(position, 1)
    suffix_offset = shiftright(position + 1, 1)
    return left(name, prefix_length), substr(name, suffix_offset + 1)
