"""Edge-case tests for column expressions. All text and phone numbers are synthetic."""

from datetime import datetime, timedelta
from functools import partial
from math import inf, nan

import pytest

from pollhouse.functions import numbers, text, ticket_codes, times
from tests.building import make_df

FIVE_MINUTES = timedelta(minutes=5)
SUMMER_NOON = datetime(2021, 7, 1, 12)
# This local time does not exist in the test session's time zone because of the DST transition.
DST_GAP_TIME = datetime(2024, 3, 10, 2, 31)

CASES = [
    (
        numbers.finite,
        "double",
        {1.5: 1.5, nan: None, inf: None, -inf: None, None: None},
    ),
    (
        numbers.truncate_to_int,
        "double",
        {
            2.9: 2,
            -2.9: -2,
            3e9: 3_000_000_000,
            nan: None,
            2.0**63: None,
            -(2.0**63): -(2**63),
        },
    ),
    (
        numbers.coerce_to_int,
        "string",
        {"99.9": 99, "x": 0, "NaN": 0, "1e30": 0, None: 0},
    ),
    (
        numbers.zero_if_missing,
        "string",
        {None: 0, "": 0, " +007 ": 7, "99.9": None, "1\n": None, str(2**63): None},
    ),
    (
        numbers.positive_flag,
        "double",
        {0.5: 1, 0.0: 0, -1.0: 0, nan: 0, inf: 0, None: 0},
    ),
    (numbers.whole_part, "double", {2.9: 2.0, -2.9: -2.0, 1e300: 1e300, inf: None}),
    (text.sanitize_text, "string", {"Caída: nodo #7\n": "Cada: nodo 7", None: None}),
    (text.strip_quotes, "string", {'it\'s "ok" “sí”': "its ok “sí”", None: None}),
    (
        text.is_blank,
        "string",
        {"": True, "\t\N{NO-BREAK SPACE}\n": True, " a": False, None: None},
    ),
    (
        text.phone_key,
        "string",
        {" +0055 ": "55", "000": None, "0999": None, "5 5": None},
    ),
    (text.words, "string", {"Caída de FIBRA, 12": ["caída", "de", "fibra"], None: []}),
    (
        ticket_codes.fault_type_code,
        "string",
        {"Física": 2, "Revision": 4, "Revisión": 5, None: 5},
    ),
    (
        ticket_codes.ticket_type_code,
        "string",
        {"Causa de falla": 1, "causa de falla": 2, None: 2},
    ),
    (
        ticket_codes.criticality_code,
        "int",
        {1000: 1, 2000: 2, 3000: 3, 4000: 1, None: 1},
    ),
    (
        ticket_codes.site_digits,
        "string",
        {
            "CID: ID123456 x": "123456",
            "ID 9 CID: ID-0012345678": "001234",
            "CID: ID sin numero aqui 77": "",
            "sitio ID 4567": "456",
            "INCIDENTE 12 ID 345": "123",
            "ID abcdefghij12": "1",
            "id 98765": "987",
            "enlace 10.20.30": "102",
            "sin datos": "",
            None: None,
        },
    ),
    (
        ticket_codes.extract_site_id,
        "string",
        {"CID: ID001234": 1234, "sin datos": 0, None: 0},
    ),
    (
        times.epoch_to_text,
        "long",
        {
            -1: "1969-12-31 23:59:59",
            1_710_037_860: "2024-03-10 02:31:00",
            2**62: None,
            None: None,
        },
    ),
    (times.shift_fixed_offset, "timestamp_ntz", {SUMMER_NOON: datetime(2021, 7, 1, 6)}),
    (
        times.to_named_zone,
        "timestamp_ntz",
        {
            SUMMER_NOON: datetime(2021, 7, 1, 7),
            datetime(2023, 7, 1, 12): datetime(2023, 7, 1, 6),
        },
    ),
    (
        partial(times.floor_time, step=FIVE_MINUTES),
        "timestamp_ntz",
        {
            DST_GAP_TIME: datetime(2024, 3, 10, 2, 30),
            datetime(1969, 12, 31, 23, 59, 59, 1): datetime(1969, 12, 31, 23, 55),
        },
    ),
    (
        partial(times.ceil_time, step=FIVE_MINUTES),
        "timestamp_ntz",
        {
            SUMMER_NOON: SUMMER_NOON,
            SUMMER_NOON + times.MICROSECOND: SUMMER_NOON + FIVE_MINUTES,
        },
    ),
    (
        partial(times.run_date_text, days_back=1),
        "timestamp_ntz",
        {datetime(2024, 3, 1): "2024-02-29", None: None},
    ),
]


@pytest.mark.parametrize(
    ("function", "kind", "expected"),
    CASES,
    ids=[getattr(function, "func", function).__name__ for function, _, _ in CASES],
)
def test_column_expression(function, kind, expected):
    result_df = make_df(f"value {kind}", [(value,) for value in expected]).select(
        function("value")
    )
    assert [result for (result,) in result_df.collect()] == list(expected.values())


def test_duration_is_zero_unless_end_is_after_start():
    intervals_df = make_df(
        "start long, end long", [(0, 5400), (10, 5), (10, 10), (10, None), (None, 10)]
    )
    hours = intervals_df.select(times.duration_hours("start", "end")).collect()
    assert [value for (value,) in hours] == [1.5, 0, 0, 0, 0]


def test_epoch_micros_is_exact_across_full_datetime_range():
    timestamps = [datetime.min + times.MICROSECOND, datetime.max, DST_GAP_TIME]
    df = make_df("time timestamp_ntz", [(time,) for time in timestamps])
    micros = [value for (value,) in df.select(times.epoch_micros("time")).collect()]
    assert micros == [(time - times.EPOCH) // times.MICROSECOND for time in timestamps]
