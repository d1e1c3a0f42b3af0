"""Synthetic edge-case input rows for the jobs, in each table's column order."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from tests.workbook_files import make_workbook

parse_timestamp = datetime.fromisoformat
day = date.fromisoformat

MORNING_RUN = parse_timestamp("2025-03-10 06:00:00")
EVENING_RUN = parse_timestamp("2025-03-10 18:30:00.250000")
LATEST_RUN_AT = parse_timestamp("2025-08-20 07:00:00.999999")
BURST_AT = parse_timestamp("2024-10-01 20:00")
ONE_MICROSECOND = timedelta(microseconds=1)


def edge_case_rows() -> dict[str, list[tuple]]:
    return {
        "order_facts": _orders(),
        "order_changes": [
            # Out-of-order events: a delete arrives before the update that precedes it.
            (
                900_002,
                800_000,
                "D",
                None,
                None,
                None,
                parse_timestamp("2025-08-20 10:00"),
            ),
            (
                900_001,
                800_000,
                "U",
                901,
                parse_timestamp("2025-08-01 10:00"),
                "ENTREGADO",
                parse_timestamp("2025-09-30 10:00"),
            ),
            # An order is reinserted after a delete, and the insert event is delivered twice.
            (
                900_003,
                800_001,
                "D",
                None,
                None,
                None,
                parse_timestamp("2025-08-20 10:00"),
            ),
            *[
                (
                    900_004,
                    800_001,
                    "I",
                    902,
                    parse_timestamp("2023-01-01 00:00"),
                    "CANCELADO",
                    parse_timestamp("2025-09-29 10:00"),
                )
            ]
            * 2,
            (
                900_005,
                800_002,
                "d",
                902,
                parse_timestamp("2023-01-02 00:00"),
                "cancelado",
                parse_timestamp("2025-09-10 10:00"),
            ),
            (
                900_006,
                700_000,
                "U",
                None,
                None,
                None,
                parse_timestamp("2025-09-10 10:00"),
            ),
        ],
        "status_summary": [
            (
                901,
                day("2024-12-30"),
                "Entregado",
                None,
                parse_timestamp("2025-01-01 00:00"),
            ),
            (
                901,
                day("2024-12-31"),
                "Cancelado",
                -3,
                parse_timestamp("2025-08-30 00:00"),
            ),
            (
                901,
                day("2025-03-04"),
                "Entregado ",
                2,
                parse_timestamp("2025-03-05 00:00"),
            ),
            (901, None, "Entregado", 50, parse_timestamp("2025-01-01 00:00")),
            (902, day("2024-02-29"), None, 4, parse_timestamp("2024-03-01 00:00")),
            (903, None, None, None, parse_timestamp("2024-03-01 00:00")),
        ],
        "summary_csv_lines": [
            (900_000 + i, 901, line) for i, line in enumerate(EDGE_CASE_LINES)
        ],
        "summary_workbooks": [
            (
                901,
                901,
                "a.xlsx",
                parse_timestamp("2025-08-01 00:00"),
                make_workbook([HEADERS, [45_500, "Entregado", 7]]),
            ),
            (
                902,
                901,
                "a.xlsx",
                parse_timestamp("2024-01-01 00:00"),
                b"PK\x03\x04 cut off",
            ),
            (
                903,
                901,
                "b.xlsx",
                parse_timestamp("2024-01-01 00:00"),
                make_workbook([HEADERS, [45_501, "Cancelado", 1]]),
            ),
            (
                904,
                902,
                "b.xlsx",
                parse_timestamp("2025-08-01 00:00"),
                make_workbook([HEADERS, [45_502.75, "Cancelado", "2"], ["x"]]),
            ),
            (
                905,
                902,
                "B.xlsx",
                parse_timestamp("2025-01-01 00:00"),
                make_workbook([HEADERS[:2], [45_503, "Cancelado"]]),
            ),
            (906, 902, "c.xlsx", parse_timestamp("2025-01-01 00:00"), None),
        ],
        "forecast_archive": [
            (900_000 + i, *row) for i, row in enumerate(_forecast_rows())
        ],
        "stores": [
            (901, "unlisted zone", 99, "farmacia", day("2020-01-01")),
            (904, "no trade", None, None, day("2025-08-04")),
            (905, "only of its trade", 1, "vivero", day("2026-02-27")),
            (906, "opens after the horizon", 1, "farmacia", day("2026-03-01")),
            (907, "new, with peers", 1, "restaurante", day("2025-08-20")),
            (908, "just not new", 1, "restaurante", day("2025-08-03")),
        ],
        "holiday_calendar": [(day("2024-12-30"), None, "puente")] * 2,
    }


HEADERS = ["Fecha", "Estado", "CantidadPedidos"]

EDGE_CASE_LINES = [
    None,
    ",,",
    '"2024-02-29","",""',
    '2024-01-01,"a ""b"", c",-0',
    "2024-01-01,Entregado,9223372036854775807",
    "2024-01-01,Entregado,9223372036854775808",
    "2024-01-01,Entregado,+1",
    "2024-01-01,Entregado,1\n",
    "2024-01-01,Entregado,٣",
    "2024-1-1,Entregado,1",
    "2023-02-29,Entregado,1",
    "2024-01-01 24:00:00,Entregado,1",
    '2024-01-01,"Entregado"x,1',
    '2024-01-01,Entregado,"1',
    f'2024-01-01,"{"x, " * 20_000}",1',
]


def _orders() -> list[tuple]:
    timestamp_cases = [
        # Timestamps exactly at, just before and just after a forecast run.
        (901, MORNING_RUN, "ENTREGADO", MORNING_RUN),
        (901, MORNING_RUN - ONE_MICROSECOND, "ENTREGADO", MORNING_RUN),
        (
            901,
            MORNING_RUN - ONE_MICROSECOND,
            "CANCELADO",
            MORNING_RUN + ONE_MICROSECOND,
        ),
        (
            901,
            parse_timestamp("2025-03-01 12:00"),
            "entregado",
            EVENING_RUN + ONE_MICROSECOND,
        ),
        # Loaded exactly at the order date's late-arrival cutoff, just before it, and long before the order time.
        (
            901,
            parse_timestamp("2025-04-01 23:59:59.999999"),
            "ENTREGADO",
            parse_timestamp("2025-04-05 00:00"),
        ),
        (
            901,
            parse_timestamp("2025-04-01 00:00"),
            "ENTREGADO",
            parse_timestamp("2025-04-05 00:00") - ONE_MICROSECOND,
        ),
        (
            901,
            parse_timestamp("2025-08-10 09:00:00.5"),
            "ENTREGADO",
            parse_timestamp("2023-10-01 00:00"),
        ),
        # A timestamp in the session time zone's DST gap.
        (
            901,
            parse_timestamp("2024-09-08 00:30"),
            "ENTREGADO",
            parse_timestamp("2024-09-08 03:00"),
        ),
        # Forecast horizons that start at month end, and extreme store IDs.
        (
            -7,
            parse_timestamp("2024-08-31 10:00"),
            "CANCELADO",
            parse_timestamp("2024-08-31 11:00"),
        ),
        (
            902,
            parse_timestamp("2024-02-29 10:00"),
            "ENTREGADO",
            parse_timestamp("2024-02-29 11:00"),
        ),
        (
            902,
            parse_timestamp("2024-02-29 10:00"),
            "CANCELADO",
            parse_timestamp("2025-08-01 00:00"),
        ),
        *(
            (
                store_id,
                parse_timestamp("2025-08-15 10:00"),
                "ENTREGADO",
                parse_timestamp("2025-08-15 11:00"),
            )
            for store_id in (-(2**62), 2**40, 2**62)
        ),
        # A burst of orders within one minute, where the earliest orders are loaded last.
        *(
            (
                901,
                BURST_AT + timedelta(seconds=i // 2),
                "CANCELADO",
                parse_timestamp("2025-08-30") - timedelta(9 * i),
            )
            for i in range(30)
        ),
    ]
    rows = [
        (800_000 + i, store_id, None, ordered_at, status, None, loaded_at)
        for i, (store_id, ordered_at, status, loaded_at) in enumerate(timestamp_cases)
    ]
    # Duplicate records for one order, all with the same load timestamp.
    statuses = ("ENTREGADO", "ENTREGADO", "～", "\U0001f69a", None)
    return rows + [
        (
            700_000,
            901,
            1,
            parse_timestamp("2025-05-05 10:00"),
            status,
            "",
            parse_timestamp("2025-05-05 11:00"),
        )
        for status in statuses
    ]


def _forecast_rows() -> list[tuple]:
    return [
        (901, day("2024-10-01"), 2, 1, 1, MORNING_RUN),
        (901, day("2025-03-10"), -4, 0, 0, MORNING_RUN),
        (901, day("2025-03-11"), 5, 1, 1, MORNING_RUN),
        (901, day("2025-03-12"), 7, 1, 1, MORNING_RUN),
        (901, day("2025-03-11"), 9, 9, 9, EVENING_RUN),
        (901, day("2025-03-11"), 7, 1, 1, EVENING_RUN),
        (901, day("2025-03-12"), 5, 1, 1, EVENING_RUN),
        (901, day("2025-03-13"), -5, 1, 1, EVENING_RUN),
        (901, day("2025-03-14"), 5, -3, 1, EVENING_RUN),
        *(
            (
                store_id,
                day("2025-08-25") + timedelta(day_offset),
                day_offset**3 - 9,
                1,
                0,
                LATEST_RUN_AT,
            )
            for store_id in (1, 901, 999)
            for day_offset in range(14)
        ),
    ]
