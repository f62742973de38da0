"""Small raw tables covering edge cases: nulls, duplicates, ties and unparseable values.

All names, values and files are synthetic test data, and many are intentionally malformed.
"""

from __future__ import annotations

import math
import uuid
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from wattledger.plans.yearly.feeds import MEASURES

# "AB" in two hubs and "ABAB" in one hub produce the same measure key.
NAMES = [
    None,
    "",
    *"AB,ABAB,la peña,LA PEÑA,La Pe�a,la_peña,Straße,a|b;c,風 車".split(","),
]
NUMBERS = "0|-0,0|1,50|1.5|8,915|8,925|222.|,5|1,5E2| 7,25\t|-0,3|40".split("|")
VALUES = [
    *NUMBERS,
    *NUMBERS,
    None,
    "",
    *"s/i 1.234,56 1_000 1d NaN Infinity 1e999 0x10".split(),
]
DAYS = [None, date(2021, 1, 1), date(2024, 1, 2), date(2024, 9, 8), date(2024, 12, 30)]
HOURS = [None, 0, 0, 1, 1, 2, 12, 23, 24, -1, 123, 1300]
ARRIVAL_TIMES = [
    datetime(2024, 9, 8, 0, 30),
    datetime(2025, 1, 2),
    datetime(2025, 2, 1, 1, 2, 3),
]

ENTITIES = [
    None,
    "",
    "中国",
    *"Chile|CHILE |South America|World|São Telu|Sóo Telu|G20".split("|"),
]
YEARS = [None, -40000, 2005, 2009, 2010, 2015, 2016, 2018, 2019, 2099, 2100, 201718]
AMOUNTS = [None, 0.0, -1.0, 0.5, 0.5, 3.25, 40.0, 99.5, 120.0, math.nan, math.inf]

PLANT_FILES = {
    "solar/real/plain.csv": "Nombre;Fecha;Hora;valor\nAB;2024-09-08;0;1,5\nAB;2024-09-08;0;1,5\n",
    "solar/real/late/a b+ñ%41.csv": (
        '﻿VALOR;hora;Fecha;nombre;Calidad\r\n2;+07;2024-12-30 05:00:00;"a|b;c";1\r\n\r\n'
        "3;7h;2025-02-30;AB;2\r\n4;1\r\n5;2;2025-01-21;AB;3;surplus"
    ),
    "solar/real/_hidden.csv": "Nombre;Fecha;Hora;valor;Calidad\nla peña;2025-01-21;3;9;0.5\n",
    "solar/real/10:30 [1].csv": "Nombre;Fecha;Hora;valor;valor\n;21/01/2025;3000000000;1;2\n",
    "eolic/real/renamed.csv": "Central;Fecha;Hora;file_path;;a.b\nAB;2025-01-21;1;x;y;z\n",
    "eolic/real/empty.csv": "",
    "solar/coor/header.csv": "Nombre;Fecha;valor;Unidades",
    "solar/coor/plan.csv": "Nombre;Fecha;valor\nAB;2024-09-08 00:15:00;3\nABAB;2025-01-21;4\n",
    "eolic/coor/plan.csv": 'Nombre;Fecha;valor\n"la peña";2025-01-21 03:00:00;""\n',
    "solar/reducciones/cuts.csv": "Nombre;Fecha;valor\nAB;2024-09-08 00:00:00;1\nAB;24:00;1\n",
    "hydro/real/elsewhere.csv": "Nombre;Fecha;Hora;valor\nAB;2025-01-21;1;1\n",
}

YEARLY_FILES = {
    "hydropower_consumption/a.csv": (
        'Entity,Year,Electricity_from_hydro,Code\nChile,2019,1,7\n"Nu, Isle of",2020,2,\nG7,2020,1,'
    ),
    "hydropower_consumption/b.csv": (
        "year,entity,code,ELECTRICITY_FROM_HYDRO\n2020,Chile,3000000000,2.5\n2100,Chile,8,1e999\n"
    ),
    "hydropower_consumption/c.csv": "Entity,Year,Code\nChile,2023/24,CHL\nChile,2018\n",
    "renewable_energy_consumption/a.csv": (
        "Entity,Year,Wind_Generation\nChile,2020,3\nchile,2020,n/a\nNu Isle of,2020,4\nChile,2100,1"
    ),
    "installed_solar/a.csv": "Entity,Year,Solar_Capacity,Since\nChile,2020,.5,2020-01-01\n",
    "installed_solar/empty.csv": "",
    "modern_renewable_prod/a.csv": "Entity,Year,Electricity_from_wind\nChile,2020,1\nWorld,2019,2",
    "share_electricity_renewable/a.csv": 'Entity,Year,Renewables\nChile,2020,"4,5"\nChile,2020,46',
    "unknown_feed/a.csv": "Entity,Year\nChile,2020\n",
}

_TIMESTAMP = pa.timestamp("us")
_LINEAGE = {"file_path": pa.string(), "modification_date": _TIMESTAMP}


def make_edge_case_tables() -> dict[str, pa.Table]:
    """Build all ten raw tables, sampling from small value pools to force key collisions."""
    rng = Random(11)
    return {
        "plant_real": _make_plant_table(rng, 700, metered=True),
        "plant_coordinated": _make_plant_table(rng, 300),
        "plant_reductions": _make_plant_table(rng, 150),
        **{
            feed: _make_yearly_table(rng, measures)
            for feed, measures in MEASURES.items()
        },
        "plant_files": _make_staggered_archive(PLANT_FILES),
        "yearly_files": _make_staggered_archive(YEARLY_FILES),
    }


def _make_staggered_archive(files: dict[str, str]) -> pa.Table:
    rows = [(path, ARRIVAL_TIMES[i % 3], files[path]) for i, path in enumerate(files)]
    return make_archive_table(rows)


def make_archive_table(rows: list[tuple[str, datetime, str]]) -> pa.Table:
    """Build a file archive table from (path, delivery time, CSV text) tuples."""
    return _make_table(rows, {**_LINEAGE, "csv_text": pa.string()})


def make_raw_tables(**rows: list[tuple]) -> dict[str, pa.Table]:
    """Build all ten raw tables from the given rows, leaving unspecified tables empty."""
    schemas = {
        name: dict(zip(t.column_names, t.schema.types))
        for name, t in make_edge_case_tables().items()
    }
    return {name: _make_table(rows.get(name, []), schemas[name]) for name in schemas}


def make_hourly_tables(rows: list[tuple]) -> dict[str, pa.Table]:
    """Build raw tables from (plant, hour, actual, planned, curtailed) rows; None means absent."""
    source_fields = ("eolic", "file", ARRIVAL_TIMES[0])

    def get_feed_rows(index: int) -> list[tuple]:
        return [
            (*row[:2], str(row[index]), *source_fields)
            for row in rows
            if row[index] is not None
        ]

    real_rows = [
        (name, time.date(), time.hour, *rest) for name, time, *rest in get_feed_rows(2)
    ]
    return make_raw_tables(
        plant_real=real_rows,
        plant_coordinated=get_feed_rows(3),
        plant_reductions=get_feed_rows(4),
    )


def write_tables(tables: dict[str, pa.Table], data_dir: Path) -> str:
    """Write one new Parquet file to each table's directory."""
    for name, table in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(table, table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def _make_plant_table(rng: Random, size: int, metered: bool = False) -> pa.Table:
    readings = [
        [rng.choice(pool) for pool in (NAMES, DAYS, HOURS, VALUES)] for _ in range(size)
    ]
    # Add one well-formed series that crosses the year boundary, with gaps and constant-value runs.
    for step in range(400):
        time = datetime(2024, 12, 30) + timedelta(hours=step)
        if step % 50 > step // 50:
            readings.append(
                ["Steady", time.date(), time.hour, NUMBERS[step // 6 % len(NUMBERS)]]
            )

    rows = []
    for name, day, hour, value in readings:
        time = [day, hour]
        if not metered:
            time_of_day = timedelta(
                hours=(hour or 0) % 24, minutes=rng.choice([0, 0, 45])
            )
            time = [day and datetime(day.year, day.month, day.day) + time_of_day]
        source_fields = [
            rng.choice(pool) for pool in (["solar", "eolic"], "abñ", ARRIVAL_TIMES)
        ]
        rows += [(name, *time, value, *source_fields)] * rng.choice([1, 1, 1, 2])
    rng.shuffle(rows)
    time_types = (
        {"fecha": pa.date32(), "hora": pa.int32()} if metered else {"fecha": _TIMESTAMP}
    )
    string_type = pa.string()
    return _make_table(
        rows,
        {
            "nombre": string_type,
            **time_types,
            "valor": string_type,
            "resource": string_type,
            **_LINEAGE,
        },
    )


def _make_yearly_table(rng: Random, measures: tuple[str, ...]) -> pa.Table:
    pools = [ENTITIES, YEARS, *[AMOUNTS] * len(measures), "ab", ARRIVAL_TIMES]
    rows = [[rng.choice(pool) for pool in pools] for _ in range(250)]
    types = {
        "entity": pa.string(),
        "year": pa.int32(),
        **dict.fromkeys(measures, pa.float64()),
    }
    return _make_table(rows + rows[:20], types | _LINEAGE)


def _make_table(rows: list, types: dict[str, pa.DataType]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(types, row)) for row in rows], pa.schema(types)
    )
