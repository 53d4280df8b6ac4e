"""Document-level text counts and the ratios used for quality scoring."""

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplens.llm.blocks import iter_text_blocks
from shoplens.llm.words import WHITESPACE, TokenizedTexts

COUNT_FIELDS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
    "n_capitals",
    "n_digits",
    "n_stops",
    "n_distinct_words",
    "n_short_words",
    "n_stutters",
)

_SYMBOLS, _STOPS = b"#*$%&|<>", b".!?"
_CLASSES = _OTHER, _SPACE, _SYMBOL, _STOP, _DIGIT, _SMALL, _CAPITAL = range(7)
_HAS_WORD = re.compile(r"[^\x20\x09-\x0D]").search
_REPEAT_NGRAM_SIZE = 3
_SHORT_WORD_BYTES = 3


def text_counts(text: Column | str) -> Column:
    """Return a struct of the ``COUNT_FIELDS``, all zero for null or empty text.

    Words are split on ASCII whitespace and compared case-sensitively. Blank lines are ignored.
    ``word_chars`` counts code points in words, ``n_dup_lines`` lines that duplicate an earlier
    line, ``n_repeat_words`` words covered by a trigram that occurs more than once, and
    ``n_stutters`` words equal to the previous word.
    """

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for block in iter_text_blocks(texts):
                counts = _word_counts(texts[block]) | _character_counts(texts[block])
                columns = [pa.array(counts[name], pa.int64()) for name in COUNT_FIELDS]
                yield pa.StructArray.from_arrays(columns, COUNT_FIELDS)

    return F.arrow_udf(count, ", ".join(f"{name} long" for name in COUNT_FIELDS))(text)


def compute_style_rates(counts: Column) -> dict[str, Column]:
    """Return style ratios that are largely independent of text length, all zero for empty text."""

    def ratio(numerator: str, denominator: str) -> Column:
        return counts[numerator] / F.greatest(counts[denominator], F.lit(1))

    return {
        "word_length": ratio("word_chars", "n_words"),
        "symbols": ratio("n_symbols", "n_words"),
        "duplicate_lines": ratio("n_dup_lines", "n_lines"),
        "repeated_words": ratio("n_repeat_words", "n_words"),
        "letters": ratio("n_letters", "word_chars"),
        "capitals": ratio("n_capitals", "n_letters"),
        "digits": ratio("n_digits", "word_chars"),
        "stops": ratio("n_stops", "n_words"),
        "distinct_words": ratio("n_distinct_words", "n_words"),
        "short_words": ratio("n_short_words", "n_words"),
        "stutters": ratio("n_stutters", "n_words"),
    }


def _word_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    words = TokenizedTexts(texts, lower=False)
    text_word_keys = words.hashes + words.owners
    starts, ngram_hashes = words.windows(_REPEAT_NGRAM_SIZE)
    duplicate_starts = starts[
        pd.Index(ngram_hashes + words.owners[starts]).duplicated(keep=False)
    ]
    is_repeated = np.zeros(len(text_word_keys), bool)
    for offset in range(_REPEAT_NGRAM_SIZE):
        is_repeated[duplicate_starts + offset] = True
    return {
        "n_words": words.counts,
        "n_repeat_words": words.per_text(is_repeated),
        "n_distinct_words": words.per_text(~pd.Index(text_word_keys).duplicated()),
        "n_short_words": words.per_text(words.lengths <= _SHORT_WORD_BYTES),
        "n_stutters": words.per_text(
            np.flatnonzero(text_word_keys[1:] == text_word_keys[:-1])
        ),
    }


def _character_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    class_counts = np.zeros((len(texts), len(_CLASSES)), np.int64)
    n_lines, n_distinct_lines = np.zeros((2, len(texts)), np.int64)
    for row, text in enumerate(texts.fill_null("").to_pylist()):
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        class_counts[row] = np.bincount(
            _build_char_class_table().take(code_points), minlength=len(_CLASSES)
        )
        non_blank_lines = list(filter(_HAS_WORD, text.split("\n")))
        n_lines[row], n_distinct_lines[row] = len(non_blank_lines), len(
            set(non_blank_lines)
        )
    return {
        "word_chars": class_counts.sum(axis=1) - class_counts[:, _SPACE],
        "n_symbols": class_counts[:, _SYMBOL],
        "n_letters": class_counts[:, _SMALL] + class_counts[:, _CAPITAL],
        "n_capitals": class_counts[:, _CAPITAL],
        "n_digits": class_counts[:, _DIGIT],
        "n_stops": class_counts[:, _STOP],
        "n_lines": n_lines,
        "n_dup_lines": n_lines - n_distinct_lines,
    }


@cache
def _build_char_class_table() -> np.ndarray:
    """Build a lookup table from Unicode code point to character class."""
    characters = np.arange(0x110000, dtype="<u4").view("<U1")
    table = np.full(len(characters), _OTHER, np.uint8)
    table[np.strings.isalpha(characters)] = _SMALL
    table[np.strings.isupper(characters)] = _CAPITAL
    table[np.strings.isdecimal(characters)] = _DIGIT
    for code_points, char_class in (
        (WHITESPACE, _SPACE),
        (_SYMBOLS, _SYMBOL),
        (_STOPS, _STOP),
    ):
        table[list(code_points)] = char_class
    return table
