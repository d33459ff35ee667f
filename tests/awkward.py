"""Small edge-case input tables with boundary values, ties, duplicates and nulls.

All data is synthetic, including the phone numbers and the deliberately malformed strings.
"""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from pollhouse.functions.times import to_epoch_seconds
from pollhouse.schemas import (
    DOUBLE,
    INPUT_SCHEMAS,
    LEAD_NUMBER_COLUMNS,
    columns_of_type,
)
from pollhouse.settings import DEFAULTS

NOW = DEFAULTS.run_time
NODE_IDS = [-5, 0, *range(1, 13), 2**62 + 1]
INTERFACE_IDS = [*range(1, 12), 7_000_001, 2**62 + 1, 2**62 + 2]
SITE_IDS = [0, 12, 104, 123, 100055, None]

_EDGE_SECONDS = [0, 0, 0, 60, 120, 149, 150, 240, 298, 300, 359, 360, 361, 600, 3600]
_OUTLIER_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 59, 59, 500_000),
    datetime(1970, 1, 1),
    datetime(2024, 3, 8, 12),
    # This local time falls in the US daylight saving time gap.
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 14, 1),
    None,
]
_METRIC_VALUES = [
    0.0,
    -0.0,
    0.5,
    1.0,
    2.9,
    -2.9,
    20.0,
    55.5,
    99.2,
    99.7,
    100.0,
    255.0,
    3e9,
]
_INVALID_METRIC_VALUES = [None, nan, inf, -inf]
_TEXTS = [
    None,
    "",
    " ",
    "\t\N{NO-BREAK SPACE}\N{EM SPACE}",
    "\N{ZERO WIDTH SPACE}",
    "None",
    " None",
    "nan",
    "<NA>",
    '"',
    '""',
    "\\",
    '\\"',
    "#uno",
    "\N{ZERO WIDTH NO-BREAK SPACE}dos",
    "\r",
    "\n",
    ' it\'s "ok", C:\\actas\\\r\nfin\rotra\n\n ',
    "Caída \N{SATELLITE ANTENNA} nodo #7\x00",
    "largo " * 2_000,
]
_DESCRIPTIONS = [
    "CID: ID100055 x",
    "ID 9 CID: ID-0012345678",
    "CID: ID sin numero aqui 77",
    "sitio ID 104",
    "INCIDENTE 12 ID 345",
    "ID\n" + "\N{SATELLITE ANTENNA}" * 9 + "123",
    "id 1\N{ARABIC-INDIC DIGIT THREE}04",
    "relleno " * 1_000 + "104",
    "ID 000",
]
_INTEGER_STRINGS = [
    None,
    "",
    " \t",
    "0",
    " +12 ",
    "-3",
    str(2**63 - 1),
    str(-(2**63)),
    "0" * 30 + "5",
]
_INVALID_INTEGER_STRINGS = [
    "99.9",
    "1e3",
    "None",
    "1 2",
    str(2**63),
    "\t1",
    "1\n",
    "\N{FULLWIDTH DIGIT ONE}",
]
# Just before 1970, two summer dates during daylight saving time, one in 2023, and the start of 2100.
_OUTLIER_EPOCHS = [-1, 1_625_140_800, 1_656_637_200, 1_700_000_000, 4_102_444_800]
_ACCOUNTS = [
    "0000000001",
    "1",
    " 0000000001",
    "0000000002",
    "SIN INFORMACION",
    "a|b",
    "",
]


def write_tables(folder: Path, tables: Mapping[str, Iterable[dict]]) -> str:
    """Write all input tables as Parquet. Omitted columns are null and omitted tables are empty."""
    for name, schema in INPUT_SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(
            list(tables.get(name, ())), to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, folder / f"{name}.parquet", write_statistics=False)
    return str(folder)


class EdgeCaseGenerator(random.Random):
    """Random generator of edge-case input tables, deterministic for a given seed."""

    def tables(self) -> dict[str, list[dict]]:
        """Generate the rows of every input table, keyed by table name."""
        tenants = ["AZUL"] * 9 + ["azul", "AZUL ", "", None, "ROJO"]
        self.shuffle(tenants)
        return {
            **{
                name: self._samples(name)
                for name in INPUT_SCHEMAS
                if name.endswith("_samples")
            },
            "node_properties": [
                {"node_id": node, "customer_name": name}
                for node, name in zip(NODE_IDS[1:], tenants)
            ],
            "node_catalog": [
                {"node_id": node, "site_code": self.choice(SITE_IDS)}
                for node in [*self.sample(NODE_IDS, 11), 99]
            ],
            "interface_catalog": [
                {
                    "interface_id": interface,
                    "node_id": self.choice([*NODE_IDS, 98, None]),
                }
                for interface in [*self.sample(INTERFACE_IDS, 10), 97, 98, 99]
            ],
            "status_log": self._with_copies([self._log_row() for _ in range(70)]),
            "help_desk": self._with_copies(
                [v for n in range(150) for v in self._versions(n)]
            ),
            "leads": [self._lead(index) for index in range(120)],
            "lead_extract": [
                {"line_id": n, "line_text": self._line()} for n in range(250)
            ],
            "account_master": [
                {"num_cliente": self.choice([*_ACCOUNTS, None]), "lead_id": lead_id}
                for lead_id in [
                    None,
                    None,
                    3,
                    3,
                    5_000,
                    *(n * 400_001 for n in range(10)),
                ]
            ],
        }

    def _with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows)
        return rows

    def _time(self) -> datetime | None:
        if self.random() < 0.04:
            return self.choice(_OUTLIER_TIMESTAMPS)
        hours = self.choice(
            [0, 0, 0, 0, 0.5, 1, 1, 2, 3, 3, 24, 25, 26, 27, self.randrange(28)]
        )
        seconds = self.choice(_EDGE_SECONDS) * self.choice([1, 1, -1])
        micros = self.choice([0, 0, 0, 0, 0, 1, -1, 1_000])
        return NOW - timedelta(hours=hours, seconds=seconds, microseconds=micros)

    def _measure(self, column: str) -> float | None:
        if self.random() < 0.08:
            return self.choice(_INVALID_METRIC_VALUES)
        values_by_column = {
            "weight": [0.0, -1.0, 0.5, 120.0, 120.0, 300.0, 3600.0],
            "availability": [
                0.0,
                0.0,
                0.5,
                1.0,
                99.2,
                99.7,
                100.0,
                100.0,
                100.0,
                -2.9,
                1e19,
            ],
            "total_memory": [3e9, 2.0**63, -(2.0**63), -1e19],
        }
        return self.choice(values_by_column.get(column, _METRIC_VALUES))

    def _samples(self, table_name: str) -> list[dict]:
        def make_sample() -> dict:
            index = self.randrange(len(NODE_IDS))
            return {
                "node_id": (
                    NODE_IDS[index] if self.random() < 0.9 else self.choice([1, None])
                ),
                "interface_id": [*INTERFACE_IDS, None][index],
                "sample_ts": self._time(),
                **{
                    name: self._measure(name)
                    for name in columns_of_type(INPUT_SCHEMAS[table_name], DOUBLE)
                },
            }

        rows = [make_sample() for _ in range(900)]
        for row in rows:
            # Hold some nodes' availability constant so that their log entries expire.
            if row["node_id"] in (2, 3, 4):
                row["availability"] = 100.0
        return self._with_copies(rows)

    def _log_row(self) -> dict:
        return {
            "nodo_id": self.choice(NODE_IDS[:-3]),
            "estatus": self.choice([0, 99, 100, 100, -2, None]),
            "fecha_movimiento": self._time(),
        }

    def _versions(self, index: int) -> list[dict]:
        def make_version(modified_at: int) -> dict:
            timestamp = self._time()
            submitted_at = timestamp and to_epoch_seconds(timestamp)
            if self.random() < 0.3:
                submitted_at = self.choice(_OUTLIER_EPOCHS)
            duration = self.choice([None, -60, 0, 60, 300, 3600, 5400, 200_000])
            return {
                "incident_number": f"INC{index % 3}{index:06d}",
                "last_modified_date": modified_at,
                "organization": self.choice(
                    [*DEFAULTS.organizations, "AZUL", "Azul", "", None]
                ),
                **{
                    n: self.choice(_TEXTS)
                    for n in ("submitter", "assignee", "resolution")
                },
                "responsibility": self.choice(["Cliente", None]),
                "detailed_description": self.choice(_DESCRIPTIONS * 4 + _TEXTS),
                "submit_date": submitted_at,
                "closed_date": (
                    None if duration is None else (submitted_at or 0) + duration
                ),
                "status": self.choice([0, 4, 5, None]),
                "priority": self.choice([0, 3, None]),
                "impact": self.choice([1000, 2000, 3000, 4000, None]),
                "resolution_category": self.choice(
                    ["Causa de falla", "causa de falla", None]
                ),
                "resolution_category_tier_2": self.choice(
                    [
                        "Servicios",
                        "Física",
                        "Fi\u0301sica",
                        "Lógica",
                        "Revision",
                        "Revisión",
                        None,
                    ]
                ),
                **{
                    n: self._measure(n)
                    for n in columns_of_type(INPUT_SCHEMAS["help_desk"], DOUBLE)
                },
            }

        march = to_epoch_seconds(datetime(2024, 3, 1))
        last_day = to_epoch_seconds(datetime(2024, 3, 11))
        modified_times = [
            march - 99,
            march - 1,
            march,
            march + 1,
            last_day - 1,
            last_day,
            last_day + 99,
        ]
        return [
            make_version(modified_at)
            for modified_at in self.sample(modified_times, self.randint(1, 4))
        ]

    def _lead(self, index: int) -> dict:
        lead = {
            name: self.choice(_TEXTS)
            for name in ("nombre", "correo", "canal", "comentario")
        }
        for name in LEAD_NUMBER_COLUMNS:
            lead[name] = self.choice(
                _INVALID_INTEGER_STRINGS if self.random() < 0.03 else _INTEGER_STRINGS
            )
        for name in ("celular_contacto", "num_alt_contacto"):
            phone_format = self.choice(["{}", "+{}", " 00{} ", "{}\t", "0999", "000"])
            lead[name] = phone_format.format(self.randrange(100, 170))
        return {"lead_id": index * 400_001, **lead}

    def _line(self) -> str | None:
        if self.random() < 0.15:
            return self.choice(
                ["bp|nombre|canal|intentos|fecha_alta|monto", "|||||", *_TEXTS]
            )
        field_choices = (
            [*_ACCOUNTS, '"a|b"', '"0000000002"', '""'],
            [
                "Ana",
                " Ana ",
                '"O""Hara|x"',
                '""""',
                "",
                "a,b\\",
                "Ana",
                'a"b',
                '"a"b',
                '"a',
            ],
            ["web", "", " "],
            ["3", "007", "", "-1", "1234567890", " 3", '"4"', "2.5"],
            ["2024-02-29", "2023-02-29", "2024-1-05", "", "1582-10-10", "2024-01-05 "],
            ["1.5", "-0.25", "1.234", "12345678901", "9999999999.99", "", ".5", "+1"],
            ["", "extra"],
        )
        return "|".join(
            map(self.choice, field_choices[: self.choice([1, 3, 6, 6, 6, 6, 6, 7])])
        )
