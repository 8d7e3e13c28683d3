"""Helpers for building test rows and writing them as input tables. All people and places are fictional."""

from __future__ import annotations

import os
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from growthmart.schemas import SCHEMAS

INPUT_TABLES = (
    "lokasi",
    "balita",
    "pengukuran",
    "dataset",
    "register_files",
    "boundaries",
    "boundary_files",
)

DEFAULT_LOCATION = dict(
    prov="PROV A",
    kab_kota="KAB A",
    kec="KEC A",
    pukesmas="PKM A",
    desa_kel="DESA SATU",
    posyandu="MAWAR 1",
)
DEFAULT_READING = dict(
    tanggal_pengukuran=date(2022, 10, 5),
    berat=9.0,
    tinggi=75.0,
    zs_bb_u=0.0,
    zs_tb_u=0.0,
    zs_bb_tb=0.0,
)


def location_row(lokasi_id: int, **values) -> dict:
    return {"lokasi_id": lokasi_id, **DEFAULT_LOCATION, **values}


def child(balita_id: int, **values) -> dict:
    return {
        "balita_id": balita_id,
        "nik": f"{balita_id:04d}",
        "nama": "SITI",
        "jk": "P",
        "lokasi_id": 1,
        **values,
    }


def measurement_row(pengukuran_id: int, balita_id: int | None = 1, **values) -> dict:
    return {
        "pengukuran_id": pengukuran_id,
        "balita_id": balita_id,
        **DEFAULT_READING,
        **values,
    }


def register_row(nik: str, **values) -> dict:
    return {
        "nik": nik,
        "nama": "SITI",
        "jk": "P",
        **DEFAULT_LOCATION,
        **DEFAULT_READING,
        "received_on": date(2023, 10, 1),
        **values,
    }


def ring(*vertices: tuple[float, float]) -> list[dict]:
    return [{"x": float(x), "y": float(y)} for x, y in (*vertices, vertices[0])]


def square(x: float, y: float, side: float = 1) -> list[dict]:
    """Return a square ring in clockwise order."""
    return ring((x, y), (x, y + side), (x + side, y + side), (x + side, y))


def create_df(spark: SparkSession, rows: list[tuple], schema_ddl: str) -> DataFrame:
    """Create a DataFrame from the rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def append_table_file(
    data_dir: str | Path, table: str, rows: list[dict], days_old: int = 0
) -> None:
    """Append a Parquet file to a table. Modification times increase by a second so streams read the files in order."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(os.listdir(table_dir))
    path = table_dir / f"part-{file_index:03d}.parquet"
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table])), path)
    os.utime(path, (1_700_000_000 + file_index - days_old * 86_400,) * 2)


def write_tables(data_dir: str | Path, files: int = 1, **tables: list[dict]) -> str:
    """Write every input table, distributing rows round-robin across ``files`` files. Omitted tables are empty."""
    for table in INPUT_TABLES:
        for file_index in range(files):
            append_table_file(data_dir, table, tables.get(table, [])[file_index::files])
    return str(data_dir)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
