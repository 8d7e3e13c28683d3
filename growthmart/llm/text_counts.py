"""Compute the exact, full-text counts used by quality rules."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from growthmart.llm.batches import to_flat_bytes, python_values, with_arrow_columns

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_digits",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)
SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 3


def with_text_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add or overwrite the `COUNT_COLUMNS`, computed from ``text_col``. All counts are 0 for null text.

    Words are delimited by ASCII whitespace, and ``word_chars`` counts their code points. ``n_symbols``,
    ``n_capitals`` and ``n_digits`` count `SYMBOLS`, A-Z and 0-9. ``n_lines`` counts non-blank lines,
    and ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words`` counts the words covered by
    word trigrams that occur more than once in the text, including the first occurrence.
    """
    return with_arrow_columns(
        docs,
        [col(text_col).cast("string")],
        ", ".join(f"{name} long" for name in COUNT_COLUMNS),
        _compute_counts,
    )


def _compute_counts(texts: pa.Array) -> list[np.ndarray]:
    texts = texts.fill_null("")
    data, offsets = to_flat_bytes(texts)

    def count_per_text(text_indices: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, minlength=len(texts))

    def count_chars(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))

    word_text_indices, word_codes = _dictionary_encode(pc.ascii_split_whitespace(texts))
    line_text_indices, line_codes = _dictionary_encode(pc.split_pattern(texts, "\n"))
    _, first_seen = np.unique(line_text_indices << 32 | line_codes, return_index=True)
    return [
        count_per_text(word_text_indices),
        pc.utf8_length(texts).to_numpy()
        - count_chars((data == 0x20) | (data >= 0x09) & (data <= 0x0D)),
        count_chars(np.logical_or.reduce([data == symbol for symbol in SYMBOLS])),
        count_chars((data >= ord("A")) & (data <= ord("Z"))),
        count_chars((data >= ord("0")) & (data <= ord("9"))),
        count_per_text(line_text_indices),
        count_per_text(np.delete(line_text_indices, first_seen)),
        count_per_text(
            word_text_indices[_in_repeated_window(word_text_indices, word_codes)]
        ),
    ]


def _dictionary_encode(segments: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the parent text index and dictionary code of each non-blank segment."""
    encoded = segments.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    non_blank = python_values(
        pc.not_equal(pc.ascii_trim_whitespace(encoded.dictionary), "")
    )[codes]
    return segments.value_parent_indices().to_numpy()[non_blank], codes[non_blank]


def _in_repeated_window(text_indices: np.ndarray, word_codes: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that repeats within the same text."""
    starts = np.flatnonzero(
        text_indices[WINDOW_WORDS - 1 :] == text_indices[: 1 - WINDOW_WORDS]
    )
    # Refine the n-gram groups one word at a time, pruning n-grams whose prefix is already unique.
    group_ids = text_indices[starts]
    for step in range(WINDOW_WORDS):
        group_ids = (
            pa.array(group_ids << 32 | word_codes[starts + step])
            .dictionary_encode()
            .indices.to_numpy()
        )
        repeated = np.bincount(group_ids)[group_ids] > 1
        starts = starts[repeated]
        group_ids = group_ids[repeated].astype(np.int64)
    covered = np.zeros(len(word_codes), bool)
    covered[starts[:, None] + np.arange(WINDOW_WORDS)] = True
    return covered
