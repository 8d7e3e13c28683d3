"""Unit tests for the column expressions. All names and malformed strings are synthetic."""

from __future__ import annotations

import csv
import io
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, transform

from growthmart.functions import coerce, csv_text, geometry, growth, indicators, text
from growthmart.functions.periods import Period
from growthmart.schemas import GEOMETRY_TYPE
from tests.support.tables import create_df, ring, square

NAN = float("nan")
hypothesis_settings = settings(
    max_examples=6, deadline=None, database=None, derandomize=True
)


def apply_column_function(spark, function, values, data_type="string"):
    df = create_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(col("value"))).collect()]


def text_batches(alphabet):
    return st.lists(st.text(alphabet, max_size=12), min_size=60, max_size=80)


def test_title_case_starts_a_word_after_any_non_letter(spark):
    inputs = [
        "SITI NUR'AINI",
        "m.rizki",
        "al-fatih",
        "mawar 2a",
        "MELATI II",
        "  DÉWI\nÑO ",
        None,
    ]
    expected = [
        "Siti Nur'Aini",
        "M.Rizki",
        "Al-Fatih",
        "Mawar 2A",
        "Melati Ii",
        "  Déwi\nÑo ",
        None,
    ]
    assert apply_column_function(spark, text.title_case, inputs) == expected


@hypothesis_settings
@given(text_batches("abZQéÑßǆİжЖ中😀 \t\n.'-/$\\09"))
def test_title_case_matches_python_str_title(spark, values):
    assert apply_column_function(spark, text.title_case, values) == [
        value.title() for value in values
    ]


def test_space_slashes_pads_both_sides_and_preserves_extra_spaces(spark):
    inputs = ["A/B", "A / B", "A /B", "A/ B", "A//B", "A/ /B", "A/", "A  /  B"]
    expected = [
        "A / B",
        "A / B",
        "A / B",
        "A / B",
        "A /  / B",
        "A /  / B",
        "A / ",
        "A  /  B",
    ]
    assert apply_column_function(spark, text.space_slashes, inputs) == expected


def test_null_if_missing_nulls_only_empty_string_and_single_dash(spark):
    assert apply_column_function(
        spark, text.null_if_missing, ["", "-", " -", "--", " ", None]
    ) == [None, None, " -", "--", " ", None]


def test_coerce_number_accepts_only_finite_decimals(spark):
    valid_cases = {"9.4": 9.4, " -2 ": -2.0, "+.5": 0.5, "7.": 7.0, "1e2": 100.0}
    invalid_inputs = [
        "",
        "-",
        ".",
        "9,4",
        "nan",
        "Infinity",
        "1e999",
        "1d",
        "0x10",
        "1 2",
        "3\n",
        "#NUM!",
        None,
    ]
    assert apply_column_function(
        spark, coerce.coerce_number, list(valid_cases)
    ) == list(valid_cases.values())
    assert apply_column_function(spark, coerce.coerce_number, invalid_inputs) == [
        None
    ] * len(invalid_inputs)


def test_coerce_date_accepts_only_valid_iso_dates_with_optional_suffix(spark):
    invalid_inputs = [
        "2022-02-30",
        "2022",
        "2022-1-5",
        "05/01/2022",
        " 2022-01-05",
        "2022-01-05T10:00",
        "0000-01-01",
        "",
    ]
    assert (
        apply_column_function(
            spark, coerce.coerce_date, ["2024-02-29", "2024-02-29 10:00:00"]
        )
        == [date(2024, 2, 29)] * 2
    )
    assert apply_column_function(spark, coerce.coerce_date, invalid_inputs) == [
        None
    ] * len(invalid_inputs)


def test_bands_include_lower_bound_and_exclude_upper_bound(spark):
    expected_by_score = {
        -9999.5: None,
        -9999.0: "Gizi Buruk",
        -3.0: "Gizi Kurang",
        -2.0: "Gizi Baik",
        1.0: "Berisiko Gizi Lebih",
        2.0: "Gizi Lebih",
        3.0: "Obesitas",
        9999.0: None,
        NAN: None,
        None: None,
    }
    actual = apply_column_function(
        spark,
        lambda score: growth.classify(score, growth.BANDS["bb_tb"]),
        list(expected_by_score),
        "double",
    )
    assert actual == list(expected_by_score.values())


def test_case_count_uses_closed_ranges_and_skips_missing_scores(spark):
    scores = [
        (-2.0, -2.0, -2.0),
        (1.0, 3.0, 1.0),
        (1.01, 3.01, -2.01),
        (NAN, None, 5.0),
    ]
    df = create_df(spark, scores, "zs_bb_u double, zs_tb_u double, zs_bb_tb double")
    assert [row[0] for row in df.select(growth.case_count()).collect()] == [0, 0, 3, 1]


def test_percent_formatting_rounds_half_up(spark):
    counts = [
        (201, 20_000),
        (1, 8),
        (3, 25),
        (1, 10),
        (0, 5),
        (7, 7),
        (0, 0),
        (10**13, 3 * 10**13),
    ]
    df = create_df(spark, counts, "cases bigint, measured bigint")
    formatted = df.select(
        indicators.format_percent_fixed(*df), indicators.format_percent_trimmed(*df)
    ).collect()
    assert [row[0] for row in formatted] == [
        "1.01%",
        "12.50%",
        "12.00%",
        "10.00%",
        "0.00%",
        "100.00%",
        None,
        "33.33%",
    ]
    assert [row[1] for row in formatted] == [
        "1.01%",
        "12.5%",
        "12%",
        "10%",
        "0%",
        "100%",
        None,
        "33.33%",
    ]


@pytest.mark.parametrize(
    ("period", "expected"),
    [
        (Period(2024, 2), [False, True, True, False, False]),
        (Period(2024), [True, True, True, True, False]),
        (Period(month=2), [False, True, True, False, True]),
        (Period(), [True] * 5),
    ],
)
def test_year_and_month_filter_independently(spark, period, expected):
    dates = [
        date(2024, 1, 31),
        date(2024, 2, 1),
        date(2024, 2, 29),
        date(2024, 12, 31),
        date(2025, 2, 1),
    ]
    assert (
        apply_column_function(spark, lambda _: period.holds("value"), dates, "date")
        == expected
    )


def test_period_rejects_out_of_range_month():
    with pytest.raises(ValueError, match="month"):
        Period(2022, 0)


def test_area_moments_ignore_ring_orientation_and_handle_malformed_geometries(spark):
    polygon_with_hole = [square(0, 0, 4), square(0, 0, 2)]
    geometries = [
        [polygon_with_hole],
        [[points[::-1] for points in polygon_with_hole]],
        None,
        [],
        [None, [None], [[]]],
        [[ring((1, 1), (2, 2))]],
    ]
    moments = apply_column_function(
        spark,
        geometry.area_moments,
        [*geometries, [[[None, *square(0, 0)]]]],
        GEOMETRY_TYPE.simpleString(),
    )
    assert [tuple(row) for row in moments[:-1]] == [(12, 28, 28)] * 2 + [(0, 0, 0)] * 4


def test_centroid_is_accurate_for_tiny_polygon_far_from_origin(spark):
    (moments,) = apply_column_function(
        spark,
        geometry.area_moments,
        [[[square(140, -9, 2e-6)]]],
        GEOMETRY_TYPE.simpleString(),
    )
    assert moments.moment_x / moments.area == pytest.approx(140.000001, abs=1e-10)


@hypothesis_settings
@given(
    st.lists(
        st.lists(st.text('a ,"\r\n\\', max_size=5), min_size=1, max_size=4),
        min_size=30,
        max_size=40,
    )
)
def test_csv_fields_round_trip(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)

    def parse_csv(column):
        return transform(csv_text.split_records(column), csv_text.split_fields)

    assert apply_column_function(spark, parse_csv, [buffer.getvalue()]) == [records]


def test_csv_parsing_preserves_very_long_quoted_field(spark):
    field = 'a "word", a line\n' * 50_000
    record = '"' + field.replace('"', '""') + '",end'
    assert apply_column_function(
        spark, csv_text.split_records, [f"{record}\n\nnext"]
    ) == [[record, "next"]]
    assert apply_column_function(spark, csv_text.split_fields, [record]) == [
        [field, "end"]
    ]
