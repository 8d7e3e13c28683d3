"""Generators for small tables with a high rate of edge cases. All values are synthetic.

Values are sampled from short lists, so ties, duplicates and boundary values are frequent. The data is also skewed:
one child, one national ID, one health post and one boundary vertex each account for about a third of their table.
"""

from __future__ import annotations

import csv
from datetime import date, timedelta
from random import Random

from growthmart.schemas import (
    CHILD_COLUMNS,
    GROWTH_INDICES,
    LEVELS,
    READING_COLUMNS,
    SCORE_COLUMNS,
)
from tests.support.files import make_register_csv, make_shapefile_row
from tests.support.tables import ring, square

NAN = float("nan")
BLANKS = [None, "", "-", " - "]
NAMES = [
    "SITI NUR'AINI",
    " siti nur'aini ",
    "m.rizki",
    "AL-FATIH",
    'DÉWI "ADE"',
    "a,b",
    "two\nlines",
    "back\\slash",
]
PARENTS = ["AGUS/DEWI", "budi /ani", "Eko/ Sri", "a  /  b", "A//B", "ÑOÑO"]
LABELS = ["Normal", "NORMAL", "Kurang", " Pendek", "Gizi Baik", None, None, "", "-"]
EDGE_SCORES = [
    None,
    NAN,
    -10000.0,
    -9999.0,
    -6.01,
    -6.0,
    -3.0,
    -2.0,
    -0.0,
    0.0,
    1.0,
    2.0,
    3.0,
    6.0,
    999.99,
    9999.0,
]
INVALID_MEASUREMENTS = [None, NAN, 0.0, -0.0, -8.5, 910.0]
VILLAGES = [
    "DESA SATU",
    "desa satu",
    "DESA DUA",
    "CIPTA 2A",
    "SUKA'MAJU",
    "KÉBON",
    "MEKAR",
    "MEKAR SARI",
]
HEALTH_POSTS = ["MAWAR I", "mawar i ", "NURI"]
LENGTH_LIMIT_CASES = [
    {"nama": "É" * 50},
    {"nama": "É" * 51},
    {"kec": "k" * 55},
    {"jk": "L "},
    {"nik": "1" * 17},
]
DIRTY_FIELD_VALUES = [
    "",
    "-",
    "9,4",
    "nan",
    "inf",
    "#NUM!",
    " 7.5 ",
    "+3",
    "1d",
    "2024-02-30",
    "2024-02-03 10:00",
    "3/2/2024",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    locations = [{"lokasi_id": 3 * n + 1, **_generate_location(rng)} for n in range(40)]
    children = [_generate_child(rng, 2 * n + 1, locations) for n in range(700)]
    measurements = [
        _generate_measurement(rng, 3 * n - 50, children[:90]) for n in range(4000)
    ]
    for duplicate, original in zip(measurements[::40], measurements[1::40]):
        duplicate.update(original, pengukuran_id=duplicate["pengukuran_id"])
    register = _generate_register(rng, locations, children, measurements)
    boundaries = _generate_boundaries(rng, locations)
    layers = [make_shapefile_row(f"layer_{n}", boundaries[n::4]) for n in range(4)]
    return {
        "lokasi": locations,
        "balita": children,
        "pengukuran": rng.sample(measurements, len(measurements)),
        "dataset": register,
        "register_files": _generate_uploads(rng, register),
        "boundaries": boundaries,
        "boundary_files": [*layers[1:], {**layers[0], "shx": None}],
    }


def _sample_value(rng: Random, default, edge_cases: list, edge_case_rate: float = 0.1):
    return rng.choice(edge_cases) if rng.random() < edge_case_rate else default


def _generate_location(rng: Random) -> dict:
    choices = (
        ["PROV A", "prov a"],
        ["KAB. A", "KAB. B"],
        ["KEC A"],
        ["PKM A"],
        VILLAGES,
        HEALTH_POSTS,
    )
    return {
        level: _sample_value(rng, rng.choice(names), BLANKS, 0.05)
        for level, names in zip(LEVELS, choices)
    }


def _generate_child(rng: Random, balita_id: int, locations: list[dict]) -> dict:
    location = _sample_value(rng, rng.choice(locations), locations[:1], 0.35)
    return {
        "balita_id": balita_id,
        "nik": (
            "0" * 16
            if balita_id == 1
            else _sample_value(rng, f"{rng.randrange(1, 600):016d}", BLANKS, 0.04)
        ),
        "nama": _sample_value(rng, rng.choice(NAMES), BLANKS),
        "jk": _sample_value(rng, rng.choice("LP"), [None, "", "-", "l", "p", "x"], 0.2),
        "tgl_lahir": _sample_value(
            rng, date(2017, 6, 30) + timedelta(days=97 * rng.randrange(21)), [None]
        ),
        "bb_lahir": rng.choice(
            [
                None,
                NAN,
                0.0,
                2.4,
                2.5,
                3.1,
                7.0,
                3100.0,
                rng.uniform(2, 4),
                rng.uniform(2, 4),
            ]
        ),
        "tb_lahir": _sample_value(rng, rng.uniform(44, 54), [None, NAN, 0.0]),
        "nama_ortu": _sample_value(rng, rng.choice(PARENTS), BLANKS, 0.2),
        "lokasi_id": _sample_value(rng, location["lokasi_id"], [None, 99_999], 0.06),
    }


def _generate_reading(rng: Random) -> dict:
    month_offset = _sample_value(rng, rng.randrange(20), [9], 0.2)
    measured_on = date(
        2022 + month_offset // 12, month_offset % 12 + 1, rng.choice([1, 15, 28])
    )
    edge_dates = [
        None,
        date(2017, 12, 31),
        date(2018, 1, 1),
        date(2022, 10, 31),
        date(2023, 8, 31),
        date(2023, 9, 1),
    ]
    return {
        "usia_saat_ukur": _sample_value(rng, "21 Bulan", BLANKS),
        "tanggal_pengukuran": _sample_value(rng, measured_on, edge_dates, 0.06),
        "berat": _sample_value(
            rng, rng.choice([8.0, 8.5, 9.0]), INVALID_MEASUREMENTS, 0.06
        ),
        "tinggi": _sample_value(
            rng, rng.choice([70.0, 72.0, 72.1, 75.0]), INVALID_MEASUREMENTS, 0.06
        ),
        **{index: rng.choice(LABELS) for index in GROWTH_INDICES},
        **{
            score: _sample_value(rng, round(rng.gauss(-1, 1.2), 2), EDGE_SCORES, 0.3)
            for score in SCORE_COLUMNS
        },
    }


def _generate_measurement(
    rng: Random, pengukuran_id: int, children: list[dict]
) -> dict:
    balita_id = _sample_value(
        rng,
        _sample_value(rng, rng.choice(children)["balita_id"], [1], 0.35),
        [None, 99_999],
        0.04,
    )
    return {
        "pengukuran_id": pengukuran_id,
        "balita_id": balita_id,
        **_generate_reading(rng),
    }


def _generate_register(
    rng: Random, locations: list[dict], children: list[dict], measurements: list[dict]
) -> list[dict]:
    new_children = [
        {**_generate_child(rng, 0, locations), "nik": f"9{rng.randrange(25):015d}"}
        for _ in range(40)
    ]
    people = children[:40] + new_children
    people = [
        {
            **person,
            **_sample_value(rng, rng.choice(locations), [_generate_location(rng)], 0.6),
        }
        for person in people
    ]
    rows = []
    for _ in range(900):
        person = _sample_value(rng, rng.choice(people), people[:1], 0.35)
        existing_readings = [
            row for row in measurements if row["balita_id"] == person["balita_id"]
        ]
        reading = _sample_value(
            rng,
            _generate_reading(rng),
            existing_readings or [_generate_reading(rng)],
            0.2,
        )
        row = {
            name: {**reading, **person}[name]
            for name in (*CHILD_COLUMNS, *LEVELS, *READING_COLUMNS)
        }
        overrides = [*LENGTH_LIMIT_CASES, _generate_location(rng)]
        row |= {
            "nik": person["nik"] or "",
            "alamat": rng.choice(["RT 1", None]),
            **_sample_value(rng, {}, overrides, 0.05),
        }
        for _ in range(_sample_value(rng, 1, [2, 3])):
            rows.append(
                {
                    **row,
                    "received_on": rng.choice(
                        [date(2023, 10, 1), date(2023, 10, 31), date(2024, 1, 9)]
                    ),
                }
            )
    return rows


def _generate_uploads(rng: Random, register: list[dict]) -> list[dict]:
    contents = [
        None,
        None,
        "",
        "no,posyandu\n1,MAWAR\n",
        make_register_csv([]).rstrip(),
    ]
    for _ in range(20):
        rows = rng.sample(register, rng.randrange(1, 15))
        dirty_rows = [
            {
                name: _sample_value(rng, value, DIRTY_FIELD_VALUES, 0.05)
                for name, value in row.items()
            }
            for row in rows
        ]
        records = [
            _sample_value(rng, row, [[], [""], ["short", "a\r\nb"], ["wide"] * 25], 0.2)
            for row in dirty_rows
        ]
        line_terminator = rng.choice(["\n", "\r\n"])
        quoting = _sample_value(rng, csv.QUOTE_MINIMAL, [csv.QUOTE_ALL], 0.3)
        text = make_register_csv(records, line_terminator, quoting)
        contents.append(
            rng.choice(["", "\ufeff"])
            + _sample_value(rng, text, [text.rstrip("\r\n")], 0.3)
        )
    contents += [contents[-1]] * 10
    rng.shuffle(contents)
    return [
        {
            "file_id": 5 * n,
            "file_name": "upload.csv",
            "received_on": date(2024, 2, 1),
            "content": content,
        }
        for n, content in enumerate(contents)
    ]


def _generate_boundaries(rng: Random, locations: list[dict]) -> list[dict]:
    boundaries = []
    for n in range(48):
        x, y, location = 100 + n % 8, -8 + n // 8, rng.choice(locations)
        names = [
            location[level] and location[level].title()
            for level in ("prov", "kab_kota", "kec", "desa_kel")
        ]
        village = names[3] or "Hilang"
        names[3] = _sample_value(
            rng,
            names[3],
            [None, village.upper(), village[1:], f"{village} xy", f"xyz{village}"],
            0.35,
        )
        polygon = [_sample_value(rng, square(x, y), [square(x, y)[::-1]], 0.4)]
        polygon += _sample_value(rng, [], [[square(x + 0.25, y + 0.5, 0.25)]], 0.2)
        exclaves = _sample_value(
            rng, [], [[[ring((0, 0), (n + 1, 1), (n + 1.5, 0))]]], 0.35
        )
        geom = _sample_value(rng, [polygon, *exclaves], [None, []], 0.15)
        name_fields = {
            f"name_{level}": name for level, name in enumerate(names, start=1)
        }
        boundaries.append({"gid_4": f"V.{n}", **name_fields, "geom": geom})
    return boundaries
