"""Edge-case data for the four input tables. All data, including malformed text, is synthetic."""

from __future__ import annotations

import itertools
import random
from datetime import datetime

from demandlake.sources.tables import (
    HOURLY_READINGS,
    OPERATOR_FORECASTS,
    REPORT_FILES,
    REPORT_ROWS,
)
from tests.helpers import (
    DAY,
    REPORT_HEADER,
    HOUR,
    make_hourly_rows,
    make_report_text,
    make_seasonal_demand,
    write_table,
)

END = datetime(2026, 6, 16, 9)
LATE_INGEST_TIME = datetime(2026, 6, 15, 12)

DATE_TEXTS = [
    *(
        "2025-03-09",
        " 2025-11-02 ",
        "2024-02-29",
        "2026-01-01",
        "1969-12-31",
        "1582-10-10",
    ),
    *("2025-02-29", "2025-13-01", "2025-1-1", "2025", "09/03/2025", "2025-03-09 00:00"),
    *("2025-03-09\t", "2025-03-09\n", "２０２５-03-09", "0000-01-01", "Date", "", None),
]
HOUR_TEXTS = [
    *("1", "3", "07", " 24 ", "24.9", "+5", "2e1"),
    *("0", "0.5", "25", "-1", "x", "1e30", None),
]
NUMBER_TEXTS = [
    *("1200", " 1200.50 ", ".5", "5.", "1E3", "-3", "0", "-0", "1e-999"),
    *(
        "1e999",
        "NaN",
        "Infinity",
        "1,200",
        "12d",
        "12f",
        "0x10",
        "1_0",
        "１２",
        ".",
        "-",
        "e5",
    ),
    *("12\n", "\t12", "1 2", " ", "", None),
]


def write_edge_case_tables(folder) -> str:
    rng = random.Random(7)
    readings = _readings(rng)
    tables = {
        HOURLY_READINGS: readings,
        OPERATOR_FORECASTS: _forecasts(readings, rng),
        REPORT_ROWS: _make_report_rows(rng),
    }
    for table, rows in tables.items():
        rows = rows + rng.sample(rows, len(rows) // 20)
        rng.shuffle(rows)
        write_table(folder, table, rows)
    write_table(folder, REPORT_FILES, _make_report_files())
    return str(folder)


def _make_points_ending_at(end, values, step=HOUR):
    start = end - (len(values) - 1) * step
    return [(start + index * step, value) for index, value in enumerate(values)]


def _make_series(rng):
    points_with_gaps = [
        point
        for point in _make_points_ending_at(END, make_seasonal_demand(4700))
        if rng.random() > 0.01
    ]
    sparse_step = 11 * HOUR
    return {
        1: points_with_gaps[:900] + points_with_gaps[1300:],
        # Sparse enough that a 191-row lookback spans three calendar years.
        2: _make_points_ending_at(
            END - 2 * DAY, make_seasonal_demand(420, seed=2), step=101 * HOUR
        ),
        3: _make_points_ending_at(END, [0] * 500, sparse_step),
        4: _make_points_ending_at(END, [1234.1] * 500, sparse_step),
        5: _make_points_ending_at(
            END, [rng.randint(-6, 6) / 2 for _ in range(520)], sparse_step
        ),
        6: _make_points_ending_at(
            END, [2000 + rng.randint(0, 12) / 4 for _ in range(192)]
        ),
        7: _make_points_ending_at(END, make_seasonal_demand(191)),
        8: _make_points_ending_at(datetime(2026, 3, 8, 1), make_seasonal_demand(168)),
        9: _make_points_ending_at(
            datetime(2025, 3, 9, 2), [*make_seasonal_demand(166), 12345.5]
        ),
        10: [(END, 800)],
        11: _make_points_ending_at(END, [None] * 30),
        # Rows before and after the validation period, but none in it.
        12: _make_points_ending_at(END - 125 * DAY, make_seasonal_demand(250))
        + _make_points_ending_at(END, make_seasonal_demand(50)),
        # After the warm-up, area 13 has exactly one training row and area 14 has none.
        13: _make_points_ending_at(END, make_seasonal_demand(312, seed=3), DAY),
        14: _make_points_ending_at(END, make_seasonal_demand(311, seed=4), DAY),
        -(2**62): _make_points_ending_at(
            datetime(1970, 1, 5), make_seasonal_demand(260, seed=5)
        ),
    }


def _readings(rng):
    ids = itertools.count(2**62)
    rows = []

    def add_reading(area, ts, demand, ingested_at):
        market_demand = None if demand is None or rng.random() < 0.1 else demand + 100.5
        rows.append(
            (
                next(ids) * rng.choice((1, -1)),
                area,
                ts,
                demand,
                market_demand,
                ingested_at,
            )
        )

    for area, points in _make_series(rng).items():
        for ts, demand in points:
            arrival = (
                max(LATE_INGEST_TIME, ts) if rng.random() < 0.002 else ts + 6 * HOUR
            )
            add_reading(area, ts, demand, arrival)
            if area in (1, 2, 5) and rng.random() < 0.06:
                revised_demand = rng.choice((None, demand - 40, demand + 40))
                add_reading(
                    area, ts, revised_demand, arrival + rng.choice((0, 0, 1, 20)) * DAY
                )
    for revision in range(3000):
        add_reading(
            1, END - 30 * HOUR, 9000 - revision * 2.75, END + revision // 7 * HOUR
        )
    return rows


def _forecasts(readings, rng):
    actual = {(area, ts): demand or 0 for _, area, ts, demand, _, _ in readings}
    predicted = {
        (area, ts): demand if area == 4 else demand + rng.randint(-80, 80) / 2
        for (area, ts), demand in actual.items()
        if area not in (7, 9) and ts > END - 150 * DAY and rng.random() < 0.8
    }
    for area, hours_ahead in itertools.product((1, 2, 5, 10, 11, 99), range(1, 30)):
        predicted[area, END + hours_ahead * HOUR] = 700 + rng.randint(0, 4) / 2
    run_ids = itertools.count()
    rows = []
    for (area, ts), value in predicted.items():
        rows.append((next(run_ids), area, ts - DAY, ts, value))
        if area != 4 and rng.random() < 0.1:
            issued_at = ts - rng.choice((DAY, HOUR))
            rows.append(
                (-next(run_ids), area, issued_at, ts, rng.choice((None, value + 3)))
            )
    return rows


def _make_url(area, suffix=""):
    return f"https://reports.example/{area}/hourly{suffix}.csv"


def _make_report_rows(rng):
    # The last two suffixes sort differently by code point than by UTF-16 code unit.
    suffixes = ["", "", "_2025", "_2025", "～", "\U0001f50c"]
    arrivals = [
        datetime(2025, 12, 1),
        datetime(2026, 1, 10),
        datetime(2026, 6, 9),
        LATE_INGEST_TIME,
    ]
    rows = []
    for file_id, (area, suffix, _) in enumerate(
        itertools.product((1, 2), suffixes, range(2))
    ):
        file_metadata = (_make_url(area, suffix), rng.choice(arrivals))
        for line_no in range(1, 90):
            date_text = rng.choice(DATE_TEXTS[:6] if line_no % 2 else DATE_TEXTS)
            raw_fields = (
                date_text,
                rng.choice(HOUR_TEXTS),
                *rng.choices(NUMBER_TEXTS, k=2),
            )
            rows.append((file_id, line_no, area, *raw_fields, *file_metadata))
    rows.append(
        (
            900,
            1,
            3,
            "End of statement",
            None,
            None,
            None,
            _make_url(3),
            LATE_INGEST_TIME,
        )
    )
    return rows


def _make_report_files():
    long_series = make_hourly_rows(
        make_seasonal_demand(3400), start=datetime(2025, 11, 1)
    )
    line = "2025-03-09,3,20,10"
    reports = [
        (1, "_2025", make_report_text(long_series[:1464])),
        (
            1,
            "",
            make_report_text(
                [(*row[:2], row[2] + 1, row[3]) for row in long_series[1400:]]
            ),
        ),
        (
            1,
            "_2021",
            make_report_text(make_hourly_rows([5, 6], start=datetime(2021, 5, 1))),
        ),
        (2, "", None),
        (2, "", ""),
        (2, "_2022", "<html>Not found</html>"),
        (2, "_2023", REPORT_HEADER),
        (2, "_2024", f"\ufeff{REPORT_HEADER}\n{line}"),
        (2, "_2025", f"Date,Hour,Market Demand,Area Demand \n{line}\n\n"),
        (2, "_2025", f"Date,Hour,\n{line}"),
        (2, "_2025", f"Date,Hour,Area Demand\r{line}"),
        (
            3,
            "",
            f'"open quote\r\n2025-01-01,1,2,3\r\n {REPORT_HEADER}\r\n{REPORT_HEADER}\r\n  \r\n{line}\r\n',
        ),
        (
            3,
            "",
            f"x\r{REPORT_HEADER}\r\r\n{line}\n{REPORT_HEADER}\n\t\n,,,\n2025-03-09\n2025-03-09,4,1,2,3,4",
        ),
        (
            3,
            "_20255",
            f"note {REPORT_HEADER}\n{REPORT_HEADER}\n2025-03-09,5, 20 , 11 \x0b\n2025-03-09,6,,7",
        ),
        (
            3,
            "_2025",
            'Date,Hour,"Note, long","Area Demand",Area Demand,Market Demand\n'
            '2025-03-09,3,"a ""b"", c",12,99,"1,200"\n"2025-03-09","7","","13",,""\n'
            ',"8",x,"say ""ø""",1,2',
        ),
        (
            3,
            "ø",
            "Date,Hour,"
            + "x," * 300
            + "Market Demand,Area Demand\n"
            + line
            + ",4" * 300,
        ),
        (4, "_2019", f"{REPORT_HEADER}\n{line}"),
    ]
    arrivals = itertools.cycle(
        [datetime(2026, 3, 8, 2, 30), datetime(2026, 6, 9), LATE_INGEST_TIME]
    )
    return [
        (file_id, area, _make_url(area, suffix), next(arrivals), body)
        for file_id, (area, suffix, body) in enumerate(reports + reports[-6:], start=-3)
    ]
