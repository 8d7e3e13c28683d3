"""Small synthetic test corpora and brute-force reference helpers."""

from __future__ import annotations

import random
import re

import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = (
    "row",
    "key_id",
    "key_text",
    "node",
    "first",
    "size",
    "count",
    "steps",
    "kept",
    "ids",
    "_salt",
    "a.b",
)


def generate_text(seed: int, n_words: int = 120) -> str:
    """Generate random pseudo-words, 12 per line."""
    rng = random.Random(seed)
    syllables = [
        "an",
        "ble",
        "er",
        "he",
        "ing",
        "nt",
        "on",
        "ou",
        "re",
        "sh",
        "st",
        "th",
        "ti",
        "ü",
        "é",
    ]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[i : i + 12]).capitalize() + "." for i in range(0, n_words, 12)
    )


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Build rows with null, empty, blank and long texts, duplicate rows and ids, and nulls in all other columns."""
    texts = [
        None,
        "",
        " \t\n\r\x0b\x0c",
        "one",
        "Two words 😀",
        generate_text(1, 200_000),
    ]
    rows = [(first_id + i, text, "en", "odd") for i, text in enumerate(texts)]
    return [
        *rows,
        *[(first_id + 10, generate_text(2), "en", "odd")] * 2,
        (first_id + 11, generate_text(3), "en", "odd"),
        (first_id + 11, generate_text(4), "en", "odd"),
        (first_id + 12, generate_text(5), None, None),
        (None, generate_text(6), "en", "odd"),
        (None, None, None, None),
    ]


def create_documents_df(spark, rows, partitions: int = 3):
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang, source)`` tuples."""
    padded_rows = [(*row, "en", "web")[:4] for row in rows]
    data = [(*row, None if row[1] is None else len(row[1])) for row in padded_rows]
    return spark.createDataFrame(
        spark.sparkContext.parallelize(data, partitions), DOCUMENTS_SCHEMA
    )


def with_clashing_columns(df):
    return df.selectExpr("*", *[f"'mine' AS `{name}`" for name in CLASHING_COLUMNS])


def read_sample_rows(sample_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{sample_dir}/{table}.parquet").to_pylist()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def min_component_ids(ids: list, edges) -> list:
    """Return the minimum id in each index's connected component (null only if all are); ``edges`` are index pairs."""
    components = [{i} for i in range(len(ids))]
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for member in merged:
                components[member] = merged
    return [
        min((ids[i] for i in component if ids[i] is not None), default=None)
        for component in components
    ]
