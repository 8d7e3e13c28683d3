from __future__ import annotations

from growthmart.plans.quality import jobs
from growthmart.sources.zone import Zone
from tests.support.compare import collect_sorted_column
from tests.support.tables import child, location_row, measurement_row, write_tables


def test_location_merge_remaps_children_and_is_idempotent(spark, tmp_path, out_dir):
    location_names = {5: "MAWAR 1", 3: " mawar 1", 7: "-", 8: None, 9: "NURI"}
    data_dir = write_tables(
        tmp_path / "in",
        lokasi=[
            location_row(lokasi_id, posyandu=name)
            for lokasi_id, name in location_names.items()
        ],
        balita=[
            child(i, lokasi_id=lokasi_id)
            for i, lokasi_id in enumerate([5, 3, 8, None, 404])
        ],
    )
    for merged_ids in ([3, 3, 7, 7, 9], [3, 7, 9]):
        assert (
            collect_sorted_column(
                jobs.location_variant_merge(spark, data_dir, out_dir), "merged_id"
            )
            == merged_ids
        )
        assert collect_sorted_column(
            Zone(spark, out_dir).read("lokasi"), "lokasi_id"
        ) == [3, 7, 9]
        assert collect_sorted_column(
            Zone(spark, out_dir).read("balita"), "lokasi_id"
        ) == [None, 3, 3, 7, 404]


def test_integrity_audit_detects_duplicate_and_missing_dimension_keys(
    spark, tmp_path, out_dir
):
    measurements = [measurement_row(1, 1), measurement_row(2, 2), measurement_row(3, 2)]
    data_dir = write_tables(
        tmp_path / "in",
        lokasi=[location_row(1)],
        balita=[child(1), child(2)],
        pengukuran=measurements,
    )
    assert set(
        collect_sorted_column(
            jobs.star_integrity_audit(spark, data_dir, out_dir), "facts_unresolved"
        )
    ) == {0}

    warehouse = Zone(spark, f"{out_dir}/warehouse")
    first_child_df = warehouse.read("dim_balita").filter("balita_id = 1")
    warehouse.replace("dim_balita", first_child_df.union(first_child_df))
    audit_row = (
        jobs.star_integrity_audit(spark, data_dir, out_dir)
        .filter("dimension = 'dim_balita'")
        .first()
    )
    assert (audit_row.repeated_key_rows, audit_row.facts_unresolved) == (2, 2)


def test_dropped_row_shifts_subsequent_positional_keys(spark, tmp_path):
    measurements = [
        measurement_row(1),
        measurement_row(2, berat=0.0),
        measurement_row(3, zs_tb_u=-3.0),
        measurement_row(4),
    ]
    data_dir = write_tables(tmp_path, balita=[child(1)], pengukuran=measurements)
    (drift_row,) = jobs.positional_key_drift(spark, data_dir).collect()
    assert (
        drift_row.facts,
        drift_row.mismatched,
        drift_row.unmatched,
        drift_row.rate_by_position,
    ) == (3, 1, 1, 0.0)
    assert 33 < drift_row.rate < 34
