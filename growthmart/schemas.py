"""Table schemas and column groups. Column names follow the Indonesian terms used by health posts."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

_TEXT = StringType()
_REAL = DoubleType()
_DATE = DateType()
_ID = LongType()
_INT = IntegerType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


MEASUREMENT_DATE = "tanggal_pengukuran"
MONTH = "month_start"

# Composite (child, measurement date) keys for the store and the register, respectively.
CHILD_DAY_KEY = ("balita_id", MEASUREMENT_DATE)
NIK_DAY_KEY = ("nik", MEASUREMENT_DATE)

# The child ID, followed by the two sort keys that order the child's measurement history.
HISTORY_KEY = (*CHILD_DAY_KEY, "pengukuran_id")

# The location hierarchy: province, regency, district, health centre, village, health post.
LEVELS = ("prov", "kab_kota", "kec", "pukesmas", "desa_kel", "posyandu")
REGENCY = ("prov", "kab_kota")
DISTRICT = (*REGENCY, "kec")
VILLAGE = (*DISTRICT, "desa_kel")

# The growth indices (weight-for-age, height-for-age, weight-for-height). Each has a label and a z-score.
GROWTH_INDICES = ("bb_u", "tb_u", "bb_tb")
SCORE_COLUMN_BY_INDEX = {index: f"zs_{index}" for index in GROWTH_INDICES}
STATUS_COLUMN_BY_INDEX = {index: f"{index}_status" for index in GROWTH_INDICES}
SCORE_COLUMNS = tuple(SCORE_COLUMN_BY_INDEX.values())
STATUS_COLUMNS = tuple(STATUS_COLUMN_BY_INDEX.values())

_LOCATION_FIELDS = dict.fromkeys(LEVELS, _TEXT)
_PERSON_FIELDS = dict(
    nik=_TEXT, nama=_TEXT, jk=_TEXT, tgl_lahir=_DATE, bb_lahir=_REAL, tb_lahir=_REAL
)
_CHILD_FIELDS = dict(**_PERSON_FIELDS, nama_ortu=_TEXT)
_READING_FIELDS = dict(
    usia_saat_ukur=_TEXT,
    tanggal_pengukuran=_DATE,
    berat=_REAL,
    tinggi=_REAL,
    bb_u=_TEXT,
    zs_bb_u=_REAL,
    tb_u=_TEXT,
    zs_tb_u=_REAL,
    bb_tb=_TEXT,
    zs_bb_tb=_REAL,
)
_REGISTER_FIELDS = dict(
    **_CHILD_FIELDS, **_LOCATION_FIELDS, alamat=_TEXT, **_READING_FIELDS
)

CHILD_COLUMNS = tuple(_CHILD_FIELDS)
READING_COLUMNS = tuple(_READING_FIELDS)
REGISTER_COLUMNS = tuple(_REGISTER_FIELDS)
REGISTER_SCHEMA = _build_schema(**_REGISTER_FIELDS)

# Administrative codes and names of a village boundary, from country (level 0) to village (level 4).
BOUNDARY_ATTRIBUTES = (
    "gid_0",
    "name_0",
    "gid_1",
    "name_1",
    "gid_2",
    "name_2",
    "gid_3",
    "name_3",
    "gid_4",
    "name_4",
    "varname_4",
    "type_4",
    "engtype_4",
    "cc_4",
)
BOUNDARY_COLUMN_BY_LEVEL = dict(zip(VILLAGE, ("name_1", "name_2", "name_3", "name_4")))

# A multipolygon as nested arrays: polygons, rings (exterior first, then holes) and points.
GEOMETRY_TYPE = ArrayType(ArrayType(ArrayType(_build_schema(x=_REAL, y=_REAL))))

# Primary keys of the store tables, in load order, and the parent table each one references.
PRIMARY_KEY = {
    "lokasi": "lokasi_id",
    "balita": "balita_id",
    "pengukuran": "pengukuran_id",
}
PARENT_TABLE = {"balita": "lokasi", "pengukuran": "balita"}
STORE_TABLES = tuple(PRIMARY_KEY)
STAR_TABLES = (
    "fact_gizi",
    "dim_balita",
    "dim_date",
    "dim_lokasi",
    "dim_pengukuran",
    "dim_status",
)
# Tables that jobs append to or update incrementally by month.
WEIGHING_TABLES = ("pengukuran", "distinct_register")

# Maximum string length, in characters, that the store accepts in each column.
LENGTH_LIMITS = {
    "nik": 16,
    "nama": 50,
    "jk": 1,
    "nama_ortu": 50,
    "prov": 45,
    "kab_kota": 45,
    "kec": 55,
    "pukesmas": 45,
    "desa_kel": 45,
    "posyandu": 45,
    "usia_saat_ukur": 45,
    "bb_u": 45,
    "tb_u": 45,
    "bb_tb": 45,
}

SCHEMAS = {
    "dataset": _build_schema(**_REGISTER_FIELDS, received_on=_DATE),
    "register_files": _build_schema(
        file_id=_ID, file_name=_TEXT, received_on=_DATE, content=_TEXT
    ),
    "uploaded_register": _build_schema(file_id=_ID, record_no=_INT, **_REGISTER_FIELDS),
    "distinct_register": _build_schema(
        **_REGISTER_FIELDS, first_received=_DATE, last_received=_DATE, copies=_ID
    ),
    "quarantine": _build_schema(**_REGISTER_FIELDS, received_on=_DATE, reason=_TEXT),
    "lokasi": _build_schema(lokasi_id=_ID, **_LOCATION_FIELDS),
    "balita": _build_schema(balita_id=_ID, **_CHILD_FIELDS, lokasi_id=_ID),
    "pengukuran": _build_schema(pengukuran_id=_ID, balita_id=_ID, **_READING_FIELDS),
    "boundaries": _build_schema(
        **dict.fromkeys(BOUNDARY_ATTRIBUTES, _TEXT), geom=GEOMETRY_TYPE
    ),
    "boundary_files": _build_schema(
        layer_name=_TEXT, shp=BinaryType(), shx=BinaryType(), dbf=BinaryType()
    ),
    "monthly_facts": _build_schema(
        balita_id=_ID,
        pengukuran_id=_ID,
        tanggal_pengukuran=_DATE,
        **dict.fromkeys(SCORE_COLUMNS, _REAL),
        lokasi_id=_ID,
        month_start=_DATE,
    ),
    "fact_gizi": _build_schema(
        fact_id=_ID,
        pengukuran_id=_ID,
        balita_id=_ID,
        lokasi_id=_ID,
        date_id=_DATE,
        status_gizi_id=_ID,
        jumlahkasus=_INT,
        month_start=_DATE,
    ),
    "dim_balita": _build_schema(balita_id=_ID, **_PERSON_FIELDS),
    "dim_date": _build_schema(
        date_id=_DATE, year=_INT, month=_INT, day=_INT, sort_position=_INT
    ),
    "dim_lokasi": _build_schema(lokasi_id=_ID, **_LOCATION_FIELDS),
    "dim_pengukuran": _build_schema(
        pengukuran_id=_ID,
        usia_saat_ukur=_TEXT,
        berat=_REAL,
        tinggi=_REAL,
        **dict.fromkeys(SCORE_COLUMNS, _REAL),
        month_start=_DATE,
    ),
    "dim_status": _build_schema(
        status_gizi_id=_ID, **dict.fromkeys(STATUS_COLUMNS, _TEXT)
    ),
}
