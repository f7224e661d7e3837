"""Small input tables covering edge cases. All data is synthetic, including the malformed text."""

from datetime import date, datetime, timedelta
from itertools import cycle
from math import inf, nan
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from barloom.sources.tables import SCHEMAS, table_path

NBSP = "\N{NO-BREAK SPACE}"
QUOTED_KEY = ' Zn,"é"\\ \r\n'
FIRST_ID = 2**40

_TYPES = {
    "string": pa.string(),
    "long": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_INVALID_DATES = [None, "", "Date", "2/30/2020", "13/1/2020", "1/1/0000"]
_INVALID_DATES += ["1/1/20", "01.02.2020", "001/1/2020", "1/2/2020\n"]


def write_table(folder: Path, name: str, rows: list[tuple]) -> None:
    """Write rows to Parquet as the input table ``name``."""
    schema = pa.schema(
        (col, _TYPES[dtype])
        for col, dtype in map(str.split, SCHEMAS[name].replace("`", "").split(","))
    )
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    pq.write_table(table, table_path(folder, name))


def _assign_ids_and_shuffle(rows: list[tuple], rng: np.random.Generator) -> list[tuple]:
    """Assign sequential ids in input order, then shuffle the rows."""
    return [(FIRST_ID + int(i), *rows[i]) for i in rng.permutation(len(rows))]


def random_bars(
    rng: np.random.Generator, times: list[datetime], start_price: float
) -> list[tuple]:
    """Generate random-walk bars as (time, close, high, low, open, volume), with volume varying by time of day."""
    closes = start_price + np.cumsum(rng.normal(0, start_price / 500, len(times)))
    opens = np.append(start_price, closes[:-1]) + rng.normal(
        0, start_price / 5000, len(times)
    )
    highs = np.maximum(opens, closes) + rng.exponential(start_price / 2000, len(times))
    lows = np.minimum(opens, closes) - rng.exponential(start_price / 2000, len(times))
    volumes = [float(rng.poisson(600 + 400 * np.sin(time.hour / 4))) for time in times]
    return list(
        zip(times, *np.round([closes, highs, lows, opens], 2).tolist(), volumes)
    )


def _trading_hours(start: str, end: str) -> list[datetime]:
    return [
        time
        for time in pd.date_range(start, end, freq="h").to_pydatetime()
        if time.weekday() < 5
    ]


def _make_hourly_bars(rng: np.random.Generator) -> list[tuple]:
    spring_hours = _trading_hours("2025-04-14", "2025-05-06")
    series = {
        "MAIN": random_bars(rng, _trading_hours("2025-01-30", "2025-06-05"), 2000),
        "main": random_bars(rng, _trading_hours("2025-04-10 09:30", "2025-05-08"), 30),
        "ENDS-OFF-GRID": random_bars(
            rng, [*spring_hours, datetime(2025, 5, 6, 3, 17, 5, 123456)], 900
        ),
        "FLAT": [(time, 0.1, 0.1, 0.1, 0.1, 0.0) for time in spring_hours],
        "NO-VOLUME": [(*bar[:-1], nan) for bar in random_bars(rng, spring_hours, 50)],
        "ONE-PRICE": [
            (time, *[close] * 4, 5.0)
            for time, close, *_ in random_bars(rng, spring_hours[:60], 70)
        ],
        QUOTED_KEY: random_bars(
            rng,
            pd.date_range("2024-03-09 20:00", periods=40, freq="h").to_pydatetime(),
            8,
        ),
        "NEW-YEAR": random_bars(rng, _trading_hours("2023-12-26", "2024-01-02"), 400),
        "": [(datetime(2023, 6, 20), -1.0, 0.0, -2.0, -0.0, None)],
        "BOUNDS": random_bars(
            rng,
            [datetime(2023, 6, 19, 23), datetime(2023, 7, 1), datetime(2023, 7, 1, 1)],
            5,
        ),
        "TOO-NEW": random_bars(
            rng, [datetime(2025, 6, 19), datetime(2025, 6, 19, 1)], 5
        ),
        "INCOMPLETE": [(datetime(2025, 6, 4), 1.0, inf, 1.0, 1.0, 1.0)],
    }
    main_bars = series["MAIN"] = [list(bar) for bar in series["MAIN"]]
    for row, col, value in [
        (0, 5, 9e6),
        (33, 5, 9e6),
        (50, 5, None),
        (51, 5, inf),
        (-1, 5, None),
        (60, 1, nan),
    ]:
        main_bars[row][col] = value
    main_bars[80][4] = main_bars[2050][4] = None
    main_bars[70][2:4] = main_bars[70][3], main_bars[70][2]
    series["NEW-YEAR"][40] = (
        series["NEW-YEAR"][40][0],
        0.0,
        *series["NEW-YEAR"][40][2:],
    )

    run_times = [
        datetime(2025, 5, 11, 23),
        datetime(2025, 5, 12),
        datetime(2025, 6, 1),
        datetime(2025, 6, 10),
    ]
    rows = [
        (key, *bar, i % 3, run_times[i % 7 == 0])
        for key, bars in series.items()
        for i, bar in enumerate(bars)
    ]
    late_rows = [(*rows.pop(i)[:-1], run_times[2]) for i in (2100, 2000, 1200, 20)]
    revised_rows = [
        ("MAIN", bar[0], 2001.0, 2003.0, 1999.0, 2000.0, 7e6, 4, run_times[3])
        for bar in main_bars[55:65] + main_bars[-9:]
    ]
    # These late-arriving rows get the lowest ids, so they supersede previously stored bars.
    superseding_rows = [
        ("MAIN", main_bars[1800][0], None, *main_bars[1800][2:], 5, run_times[3]),
        ("MAIN", *main_bars[1900][:5], 8e6, 5, run_times[2]),
    ]
    return _assign_ids_and_shuffle(
        [*superseding_rows, *rows, *late_rows, *revised_rows, *revised_rows, *rows[:9]],
        rng,
    )


def _make_trade_ticks(rng: np.random.Generator) -> list[tuple]:
    start = datetime(2024, 3, 9, 22)
    minutes = np.sort(rng.integers(0, 3600, 2500)).tolist()
    prices = np.round(100 + np.cumsum(rng.normal(0, 0.1, 2500)), 1).tolist()
    prices[900:1700] = [prices[900]] * 800
    rows = [
        ("HOT", start + timedelta(minutes=minute), price, int(rng.pareto(1.5) * 10))
        for minute, price in zip(minutes, prices)
    ]
    rows += [("FLAT", start + timedelta(seconds=i), 0.3, None) for i in range(80)]
    rows += [("BAD", start, price, 3) for price in (None, nan, inf, -inf)]
    rows += [
        ("ZERO", start, 0.0, 0),
        ("ZERO", start, -0.0, 2**62),
        ("ZERO", start + timedelta(days=3), -4.0, -1),
    ]
    rows += [
        ("ZERO", start, 0.0, 2**62),
        ("", start + timedelta(microseconds=1), 7.0, 1),
    ]
    ticks = [(*row, start) for row in _assign_ids_and_shuffle(rows, rng)]
    return ticks + ticks[:200] + ticks[:1] * 50


def _make_bar_files(rng: np.random.Generator) -> list[tuple]:
    def make_csv(ticker: str, lines: list[str], line_sep: str = "\n") -> str:
        return line_sep.join(
            [
                "Price,Close,High,Low,Open,Volume",
                f"Ticker,{ticker},{ticker}",
                "Datetime,,,,,",
                *lines,
            ]
        )

    valid_lines = [
        ",".join(map(str, bar))
        for bar in random_bars(rng, _trading_hours("2024-03-08", "2024-03-13"), 40)
    ]
    numbers = [
        "1e3",
        "+1.5E-2",
        "1e999",
        "1d",
        ".5",
        "5.",
        "0x10",
        "NaN",
        "inf",
        "\t1",
        "١",
        '"1"',
        "",
        " -2 ",
    ]
    times = [
        "2024-02-30 00:00:00",
        "2024-03-10 24:00:00",
        "2024-03-10T02:00:00",
        "2024-03-10",
        "2024-03-10 02:00:00Z",
    ]
    times += [
        "2024-03-10 02:30:00",
        " 2024-03-10 02:30:00+05:30 ",
        "2024-03-10 23:30:00-00:45",
        "2024-03-10 02:00:60",
    ]
    edge_case_lines = [
        f"2024-04-01 {hour:02}:00:00,1,2,{text},1,{text}"
        for hour, text in enumerate(numbers)
    ]
    edge_case_lines += [f"{time},1,2,0.5,1" for time in times]
    edge_case_lines += ["", " ", "Datetime,,,,,", valid_lines[0] + "\r\r"]
    edge_case_lines += ["2024-04-02 00:00:00", "2024-04-02 01:00:00,1,1,1,1,1,extra"]
    bodies = [
        make_csv(
            "AG",
            [
                valid_lines[3].replace(",", ",x", 1),
                *valid_lines[:50][::-1],
                valid_lines[0],
                "",
            ],
        ),
        "\N{ZERO WIDTH NO-BREAK SPACE}"
        + make_csv(" AG ", [line + "1" for line in valid_lines[40:]], "\r\n")
        + "\r",
        make_csv("DAMAGED", edge_case_lines),
        make_csv("HEADER-ONLY", []),
        make_csv("", valid_lines),
        "x\nTicker,SHORT",
        "\n".join(valid_lines),
        "<html>Too many requests</html>",
        "",
        None,
    ]
    return _assign_ids_and_shuffle(
        [("bars 1h.csv", datetime(2024, 4, 3), body) for body in [*bodies, bodies[0]]],
        rng,
    )


def _make_daily_quotes(rng: np.random.Generator) -> list[tuple]:
    days = pd.bdate_range("2019-12-02", periods=70)
    prices = [
        f"{price:,.2f}" for price in 1500 + np.cumsum(rng.normal(0, 9, len(days)))
    ]
    prices[0], prices[5:12] = None, ["", "0", " 1,490.5 ", "NaN", "1e3", "-", "+1,500"]
    volumes = cycle(
        [
            "48.20K",
            "1.35M",
            "2,400",
            None,
            "-",
            "3k",
            "1.2B",
            " 1,000.5K ",
            "K",
            "2.5",
            "7 K",
        ]
    )
    changes = cycle(["-0.42%", "1,000.0%", "%", None, " +3 ", "1.5%%"])
    rows = [
        ("GOLD", f"{day:%m/%d/%Y}", *[price] * 4, next(volumes), next(changes))
        for day, price in zip(days, prices)
    ]
    rows += [("GOLD", " 12/3/2019 ", "1", "1", "1", "1", "9M", "1%")]
    rows += [("GOLD", text, "1", "1", "1", "1", "9M", "1%") for text in _INVALID_DATES]
    rows += [
        ("FLAT", f"3/{day}/2020", "5", None, None, None, "10", None)
        for day in range(1, 26)
    ]
    rows += [
        ("NO-VOLUME", f"1/{day}/2020", str(day), "", "", "", "", "")
        for day in (1, 2, 5)
    ]
    rows += [
        ("", "2/29/2020", None, None, None, None, None, None),
        ("UNDATED", None, "1", "1", "1", "1", "1", "1"),
    ]
    return _assign_ids_and_shuffle(rows, rng)


def _make_monthly_prices(rng: np.random.Generator) -> list[tuple]:
    def format_price(price: float) -> str:
        return f"{price:,.1f}".replace(",", NBSP).replace(".", ",")

    dates = [
        f"{day.month}/{day.day}/{day.year}"
        for day in pd.date_range("2005-01", "2024-12", freq="BME")
    ]
    random_walks = 900 * np.exp(
        np.cumsum(rng.normal(0.004, 0.04, (2, len(dates))), axis=1)
    )
    dirty_values = cycle(
        [
            "1 000,5",
            "1\N{NARROW NO-BREAK SPACE}000,5",
            "#N/A",
            "",
            None,
            " 7,5 ",
            "8.25",
            "1,000,5",
            "-3",
        ]
    )
    rows = [
        (
            "GOLD",
            day,
            format_price(usd),
            format_price(eur) if i > 100 else None,
            "0,1",
            next(dirty_values) if i < 30 else None,
            None,
        )
        for i, (day, usd, eur) in enumerate(zip(dates, *random_walks))
        if i not in (40, 41)
    ]
    rows += [
        ("GOLD", text, "1", "1", "0,1", "1", None)
        for text in [*_INVALID_DATES, "01/31/2005", "6/15/2010"]
    ]
    rows += [
        ("SHORT", "5/15/2023", "1", "2", None, None, None),
        ("SHORT", "5/31/2023", "3", None, None, None, None),
    ]
    return _assign_ids_and_shuffle(rows, rng)


def _make_forecast_requests() -> list[tuple]:
    durations = [
        (1, "d"),
        (24, "h"),
        (0, "h"),
        (2, " D "),
        (-1, "h"),
        (731, "d"),
        (2**31 - 1, "d"),
        (None, "h"),
    ]
    durations += [(5, "m"), (5, None), (5, "\th")]
    tickers = ["MAIN", "FLAT", "Main", None, "", "INCOMPLETE"]
    requests = [(ticker, *duration) for ticker in tickers for duration in durations]
    requests.append(("BOUNDS", 730, "d"))
    rows = [
        (FIRST_ID + i, *request, datetime(2025, 6, 19))
        for i, request in enumerate(requests)
    ]
    return rows + rows[:5]


def write_edge_case_tables(folder: Path) -> None:
    """Write all input tables."""
    rng = np.random.default_rng(7)
    instruments = [
        ("MAIN", " Gold ", "MAIN"),
        ("main", "SILVER", "MAIN"),
        ("FLAT", " ", "MAIN"),
        ("IDLE", "tin", None),
    ]
    instruments += [
        ("NO-VOLUME", None, "FLAT"),
        ("ENDS-OFF-GRID", "gold", "UNKNOWN"),
        ("NEW-YEAR", "\tzinc", "MAIN"),
    ]
    events = [
        (date(2019, 12, 2), "first"),
        (date(2020, 3, 6), None),
        (date(2020, 3, 6), " twin "),
        (None, "undated"),
    ]
    events += [
        (date(2020, 1, 4), "Saturday"),
        (date(2020, 2, 29), "leap day"),
        (date(1999, 1, 1), "too early"),
    ]
    tables = {
        "instruments": [
            (series_id, metal, None, None, proxy, None)
            for series_id, metal, proxy in instruments
        ],
        "hourly_bars": _make_hourly_bars(rng),
        "trade_ticks": _make_trade_ticks(rng),
        "bar_files": _make_bar_files(rng),
        "daily_quotes": _make_daily_quotes(rng),
        "monthly_prices": _make_monthly_prices(rng),
        "macro_events": _assign_ids_and_shuffle(events, rng),
        "forecast_requests": _make_forecast_requests(),
    }
    for name, rows in tables.items():
        write_table(folder, name, rows)
