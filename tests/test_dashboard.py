from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql.functions import col, format_string, lit, spark_partition_id, when

from growthmart.functions.indicators import OVERWEIGHT, STUNTING, UNDERWEIGHT, WASTING
from growthmart.plans.dashboard import jobs, sheets
from growthmart.plans.maps.jobs import stunting_map
from growthmart.plans.maps.outlines import gather_in_parts
from growthmart.plans.refresh.jobs import daily_refresh
from growthmart.sources.zone import Zone
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import (
    child,
    append_table_file,
    location_row,
    measurement_row,
    square,
    write_tables,
)


def compute_card(spark, indicator, num_cases, num_measurements):
    score = when(col("id") < num_cases, indicator.cutoff * 2.0).otherwise(0.0)
    return sheets.build_indicator_cards(
        spark.range(num_measurements).select(score.alias(indicator.score)), [indicator]
    ).first()


def test_labels_are_ranked_across_partitions_starting_at_one_per_index(cluster):
    labels = {
        "bb_u": format_string("label %04d", "id"),
        "tb_u": lit("Normal"),
        "bb_tb": lit(None).cast("string"),
    }
    facts_df = cluster.range(3000).withColumns(
        labels | {f"zs_{index}": lit(0.0) for index in labels}
    )
    expected_bb_u = {("bb_u", f"label {i:04d}", 1, i + 1) for i in range(3000)}
    counts_df = sheets.count_status_labels(facts_df)
    assert set(counts_df.collect()) == expected_bb_u | {
        ("tb_u", "Normal", 3000, 1),
        ("bb_tb", None, 3000, 1),
    }
    assert (
        max(
            size
            for _, size in counts_df.groupBy(spark_partition_id()).count().collect()
        )
        < 2000
    )


def test_card_below_target_has_met_message(spark):
    card = compute_card(spark, OVERWEIGHT, 6, 1073)
    assert (card.below_target, card.above_target, card.missed_message) == (
        0.55917986952469712,
        None,
        None,
    )
    assert card.met_message == (
        "Target Terpenuhi: Angka Overweight 0.56% di bawah batas aman 3%. Lanjutkan upaya baik ini!"
    )


def test_card_above_target_has_missed_message(spark):
    card = compute_card(spark, STUNTING, 20, 100)
    assert (card.below_target, card.above_target, card.met_message) == (
        None,
        20.0,
        None,
    )
    assert card.missed_message == (
        "Di Luar Target: Angka stunting 20% melebihi batas aman 16%. Perlu aksi pencegahan lebih kuat."
    )


def test_card_exactly_on_target_has_both_messages(spark):
    card = compute_card(spark, WASTING, 73, 1000)
    assert (card.below_target, card.above_target) == (None, None)
    assert "7.3% di bawah batas aman 7.3%" in card.met_message
    assert "7.3% melebihi batas aman 7.3%" in card.missed_message


def test_card_uses_custom_target(spark):
    assert compute_card(spark, UNDERWEIGHT, 14, 100).met_message is None
    assert (
        "batas aman 20%"
        in compute_card(spark, replace(UNDERWEIGHT, target=20), 14, 100).met_message
    )


def write_small_site(data_dir):
    days = [date(2021, 3, 5), date(2022, 3, 5), date(2022, 10, 5), date(2022, 10, 6)]
    return write_tables(
        data_dir,
        lokasi=[location_row(1)],
        balita=[child(1)],
        pengukuran=[
            measurement_row(n, tanggal_pengukuran=day, zs_tb_u=-1.0 * n)
            for n, day in enumerate(days)
        ],
        boundaries=[
            {"gid_4": "V.2", "name_4": "Desa Satu", "geom": [[square(0, 0)]]},
            {"gid_4": "V.10", "name_4": "Desa Satu", "geom": [[square(9, 0)]]},
        ],
    )


def test_boundaries_with_same_name_change_centroid_but_not_rate(
    spark, tmp_path, out_dir
):
    (village,) = stunting_map(
        spark, write_small_site(tmp_path / "in"), out_dir
    ).collect()
    assert (village.rate, village.polygons, village.lon, village.lat) == (
        50.0,
        2,
        5.0,
        0.5,
    )
    (saved_row,) = collect_rows(
        Zone(spark, f"{out_dir}/dashboard").read("stunting_map_outlines")
    )
    assert saved_row["geom"] == [[square(9, 0)], [square(0, 0)]]


def test_geometries_of_skewed_village_name_are_collected_in_parts(spark, tmp_path):
    rows = [
        {
            "gid_4": f"V.{n}",
            "name_4": "Banyak" if n else "Satu",
            "geom": [[square(n, 0)]],
        }
        for n in range(100)
    ]
    boundaries_df = Zone(spark, write_tables(tmp_path, boundaries=rows)).read(
        "boundaries"
    )
    parts = collect_rows(gather_in_parts(boundaries_df, outlines_per_part=10))
    assert max(len(part["geom"]) for part in parts) <= 20
    exploded_rows = [
        {"name_4": part["name_4"], "geom": [polygon]}
        for part in parts
        for polygon in part["geom"]
    ]
    assert_same_rows(
        exploded_rows, collect_rows(boundaries_df.select("name_4", "geom"))
    )


def test_changing_period_reuses_star_schema_and_trend_until_next_refresh(
    spark, tmp_path, out_dir
):
    data_dir = write_small_site(tmp_path / "in")
    for year, month, expected_count in [(None, 3, 2), (2022, None, 3)]:
        metrics = collect_rows(
            jobs.dashboard_tables(spark, data_dir, out_dir, year, month)
        )
        assert [
            row["figure"] for row in metrics if row["metric"] == "measurements"
        ] == [expected_count]
        assert (
            len({row["member"] for row in metrics if row["sheet"] == "monthly_trend"})
            == 3
        )
    assert len(Zone(spark, f"{out_dir}/warehouse").commits()) == 1
    dashboard_zone = Zone(spark, f"{out_dir}/dashboard")
    cards_df = jobs.indicator_cards(spark, data_dir, 2022, None)
    assert_same_rows(
        collect_rows(dashboard_zone.read("indicator_cards")), collect_rows(cards_df)
    )
    assert dashboard_zone.stale_folders("monthly_trend") == []

    append_table_file(
        data_dir,
        "pengukuran",
        [measurement_row(9, tanggal_pengukuran=date(2023, 1, 5))],
    )
    daily_refresh(spark, data_dir, out_dir)
    jobs.dashboard_tables(spark, data_dir, out_dir)
    assert dashboard_zone.read("monthly_trend").count() == 4
