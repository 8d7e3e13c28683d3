"""Secret scanning using only built-in Spark functions, with no shuffle.

Three regex patterns match well-known credential formats. Any long token is also flagged if the Markov models
in `growthmart.llm.markov` score it as far more likely to be random than an ordinary identifier.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exists,
    flatten,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from growthmart.llm.expressions import let, running_totals
from growthmart.llm.markov import RandomnessModel

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_CHARACTERS = 6
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX_RUN = r"[0-9a-f]{24,}"
LONG_TOKEN = r"[\w+/-]{16,}"

PATTERN_KINDS = ("assign", "access", "hex")
MODEL_KIND = "random"
KINDS = (*PATTERN_KINDS, MODEL_KIND)


def with_secrets(
    docs: DataFrame, model: RandomnessModel, min_bits: float = 12.0
) -> DataFrame:
    """Add or replace ``secrets``, the ``(kind, start, end)`` spans in the full ``text``, sorted by start, then kind.

    Offsets are in code points and ends are exclusive. Each span covers a full match, so an assignment spans
    from its keyword to the end of its value. The model flags every token that scores at least ``min_bits``.
    Spans may overlap, which helps distinguish a real key from a placeholder such as ``password=changeme``.
    Null text has no spans. All rows are returned, otherwise unchanged.
    """

    def get_assignment_length(match: Column) -> Column:
        value = regexp_extract(match, ASSIGNMENT, 2)
        return when(F.length(value) >= MIN_ASSIGNED_CHARACTERS, F.length(match))

    def get_random_token_length(token: Column) -> Column:
        return when(model.bits(token) >= min_bits, F.length(token))

    def to_sort_keys(spans: Column, kind_index: Column) -> Column:
        return transform(
            spans, lambda span: array(span["start"], kind_index, span["end"])
        )

    def to_span_struct(span: Column) -> Column:
        return struct(
            get(lit(list(KINDS)), span[1]).alias("kind"),
            span[0].alias("start"),
            span[2].alias("end"),
        )

    detectors = [
        (ASSIGNMENT, get_assignment_length),
        (ACCESS_KEY, F.length),
        (HEX_RUN, F.length),
        (LONG_TOKEN, get_random_token_length),
    ]
    spans_by_kind = array(
        *[_find_secret_spans(col("text"), *detector) for detector in detectors]
    )
    return docs.withColumn(
        "secrets",
        transform(
            sort_array(flatten(transform(spans_by_kind, to_sort_keys))), to_span_struct
        ),
    )


def _find_secret_spans(
    text: Column, pattern: str, get_secret_length: Callable[[Column], Column]
) -> Column:
    """Return the ``start`` and ``end`` offsets of the secret at the end of each match of ``pattern``.

    ``get_secret_length`` returns null for a match with no secret. Spark does not return match offsets, so
    they are computed as a running total of the lengths of the matches and the gaps between them.
    """

    def measure_match(match: Column) -> Column:
        return struct(
            F.length(match).alias("match"), get_secret_length(match).alias("secret")
        )

    def build_span(end: Column, length: Column) -> Column:
        return struct((end - length["secret"]).alias("start"), end.alias("end"))

    def locate_spans(lengths: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(lengths))
        ends = running_totals(
            zip_with(gaps, lengths, lambda gap, length: F.length(gap) + length["match"])
        )
        spans = F.filter(
            zip_with(ends, lengths, build_span), lambda span: span["start"].isNotNull()
        )
        return when(
            exists(lengths, lambda length: length["secret"].isNotNull()), spans
        ).otherwise(array())

    return let(
        transform(regexp_extract_all(text, lit(pattern), 0), measure_match),
        locate_spans,
    )
