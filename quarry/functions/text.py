"""Column expressions for tokens, content words and character bigrams, and bigram hashing for whole batches of texts."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators of word-search tokens: runs of anything but ASCII letters, digits and underscore.
ASCII_NON_WORD = "[^A-Za-z0-9_]+"
# A content word is a maximal run of Unicode letters.
LETTER_RUN = r"\p{L}+"
MIN_CONTENT_WORD_LENGTH = 3


def ascii_tokens(text: Column) -> Column:
    """Tokens split on runs of non-ASCII-word characters, case kept, empty tokens dropped."""
    return F.filter(F.split(text, ASCII_NON_WORD), lambda t: F.length(t) > 0)


def keyword_tokens(text: Column) -> Column:
    """Lower-cased word-search tokens of a text (null text gives null)."""
    return ascii_tokens(F.lower(text))


def mentions_keyword(text: Column, keywords: Sequence[str]) -> Column:
    """True when one of the lower-cased tokens equals a keyword; null text never matches."""
    if not keywords:
        return F.lit(False)
    kw = F.array(*[F.lit(k.lower()) for k in keywords])
    return F.coalesce(F.arrays_overlap(keyword_tokens(text), kw), F.lit(False))


def letter_runs(text: Column) -> Column:
    """Maximal runs of Unicode letters, in order (null or empty text gives an empty list)."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(LETTER_RUN), 0), F.array().cast("array<string>"))


def long_words(text: Column) -> Column:
    """Letter runs longer than two characters, case kept."""
    return F.filter(letter_runs(text), lambda t: F.length(t) >= MIN_CONTENT_WORD_LENGTH)


def characters(text: Column) -> Column:
    """The characters of a text as an array (empty text gives an empty list)."""
    return F.when(F.length(text) == 0, F.array().cast("array<string>")).otherwise(F.split(text, ""))


def char_bigrams(text: Column) -> Column:
    """Adjacent character pairs in order; one character gives itself, empty text nothing, null null."""
    chars = characters(text)
    n = F.size(chars)
    pairs = F.zip_with(F.slice(chars, 1, n - 1), F.slice(chars, 2, n - 1), lambda a, b: F.concat(a, b))
    return (F.when(text.isNull(), F.lit(None).cast("array<string>"))
            .when(n <= 1, chars)
            .otherwise(pairs))


def utf16_units(text: Column) -> Column:
    """The UTF-16 code units of a text as integers (a supplementary character gives two).

    One pass: the text is split into characters once, and each character's
    code point is mapped to one unit, or to its surrogate pair above U+FFFF.
    """
    cps = F.transform(characters(F.coalesce(text, F.lit(""))), lambda ch: F.ascii(ch))
    return F.flatten(F.transform(cps, lambda cp: F.when(
        cp > 0xFFFF,
        F.array(F.lit(0xD800) + F.shiftright(cp - 0x10000, 10), F.lit(0xDC00) + F.pmod(cp - 0x10000, F.lit(0x400))),
    ).otherwise(F.array(cp))))


def bigram_buckets(text: Column, num_features: int) -> Column:
    """Hash bucket of each UTF-16 bigram: ``(31*a + b) mod num_features``; one unit ``a`` gives ``a mod num_features``.

    This is the classic string hash of a two-character string, so buckets
    agree with feature vectors built by hashing bigram strings that way.
    """
    return unit_bigram_buckets(utf16_units(text), num_features)


def unit_bigram_buckets(u: Column, num_features: int) -> Column:
    """The same from the ``utf16_units`` of a text, which are named several times here and so are best a column of their own."""
    n = F.size(u)
    pairs = F.zip_with(F.slice(u, 1, n - 1), F.slice(u, 2, n - 1),
                       lambda a, b: F.pmod(a * 31 + b, F.lit(num_features)))
    return (F.when(n == 0, F.array().cast("array<int>"))
            .when(n == 1, F.transform(u, lambda a: F.pmod(a, F.lit(num_features))))
            .otherwise(pairs))


def utf16_bytes(text: Column) -> Column:
    """The UTF-16 code units of a text as bytes, low byte first (null text gives none)."""
    return F.encode(F.coalesce(text, F.lit("")), "UTF-16LE")


def hashed_bigrams(texts: Sequence[bytes], num_features: int) -> tuple[np.ndarray, np.ndarray]:
    """What ``bigram_buckets`` gives, for a batch of ``utf16_bytes`` at once: the place of the text and the bucket, in order."""
    units = np.frombuffer(b"".join(texts), "<u2").astype(np.int64)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) // 2
    places = np.repeat(np.arange(len(texts)), lengths)
    alone = np.repeat(lengths == 1, lengths)
    paired = np.append(places[1:] == places[:-1], False)[:len(units)]
    values = np.where(alone, units, 31 * units + np.append(units[1:], 0)[:len(units)])
    kept = alone | paired
    return places[kept], values[kept] % num_features
