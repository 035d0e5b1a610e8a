"""Edge-case rows for every rule. All data is synthetic, including the malformed JSON and the error messages."""

import json
import random
from datetime import date, datetime, time, timedelta

from tests.builders import FIELDS, ticker_version, evening, group, price, response

NAN = float("nan")
_WEEKDAYS = [
    when
    for days in range(430, -1, -1)
    if (when := date(2025, 6, 26) - timedelta(days)).weekday() < 5
]

# Tickers that differ only in case or padding, sort differently by code point and UTF-16, or need escaping.
EDGE_CASE_TICKERS = ("abc", "ABC", "ABC ", "Ａ", "\U0001f4c8", "O'\\${x}")


def edge_case_rows() -> dict[str, list[dict]]:
    return {
        "raw_prices": _prices(),
        "raw_tickers": _tickers(),
        "load_log": _loads(),
        "provider_responses": _responses(),
        "provider_info": [
            {
                "ticker": "R-OK",
                "long_name": "",
                "short_name": "Short",
                "quote_type": "Equity",
            },
            {"ticker": "R-EMPTY", "long_name": " ", "quote_type": "ETF "},
            {"ticker": "R-TWICE", "quote_type": ""},
        ],
        "universe_groups": [
            group(
                "odd",
                [*EDGE_CASE_TICKERS, None, "abc", "FLAT", "CHAOS", "WEEKEND", "SILENT"],
            ),
            group("answers", [row["ticker"] for row in _responses()], "local"),
            group("emptied", ["GONE", "abc"]),
            group("emptied", [], "local"),
            group("draft", ["IGNORED"], "staging"),
        ],
        "universe_benchmarks": [
            {"ticker": "abc", "layer": "base", "benchmark": "FLAT"},
            {"ticker": "abc", "layer": "local", "benchmark": "CHAOS"},
            {"ticker": "UNTRACKED", "layer": "local", "benchmark": "FLAT"},
        ],
        "sector_etf_map": [
            *({"ticker": ticker, "benchmark": "abc"} for ticker in EDGE_CASE_TICKERS),
            {"ticker": "CHAOS", "benchmark": "FLAT"},
            {"ticker": "WEEKEND", "benchmark": "NOWHERE"},
        ],
        "legacy_prices": _legacy_prices(),
        "legacy_tickers": [
            ticker_version("abc") | {"updated_at": datetime(2024, 7, 2)},
            ticker_version("abc") | {"updated_at": None},
            ticker_version("OLD") | {"updated_at": datetime(2024, 3, 10, 2, 30)},
            ticker_version("OLD")
            | {"ticker": None, "updated_at": datetime(2024, 5, 1)},
        ],
        "news_items": _news(),
    }


def _prices() -> list[dict]:
    rng = random.Random(7)
    rows = [price("FLAT", trade_date, 0.1, volume=0) for trade_date in _WEEKDAYS]
    market_returns = [rng.gauss(0, 0.02) for _ in _WEEKDAYS]
    for noise_level, ticker in enumerate(EDGE_CASE_TICKERS):
        close = 50.0
        for trade_date, market_return in zip(_WEEKDAYS[-90:], market_returns):
            # The first two tickers have identical prices, so their returns and correlations tie.
            close *= 1 + market_return + rng.gauss(0, 0.005 * max(noise_level - 1, 0))
            rows.append(
                price(
                    ticker,
                    trade_date,
                    close,
                    high=close * 1.01,
                    low=close * 0.98,
                    volume=rng.randrange(2**40),
                )
            )
    for trade_date in _WEEKDAYS:
        rows += [
            _random_price_version(rng, trade_date)
            for _ in range(rng.choice([0, 1, 1, 1, 2, 4]))
        ]
    rows += [
        price("WEEKEND", date(2025, 5, 3) + timedelta(days), 5.0 + days)
        for days in (0, 1, 3, 7, 13, 18, 24)
    ]
    rows += [
        price("AHEAD", date(2025, 6, 28), 3.0, _loaded_at=datetime(2025, 6, 26, 22))
    ] * 2
    rows += [
        price(
            "DST",
            date(2025, 3, 7),
            3.0,
            _loaded_at=datetime(2025, 3, 9, 2, 59, 59, 600000),
        )
    ]
    return rows


def _random_price_version(rng: random.Random, trade_date: date) -> dict:
    deadline = datetime.combine(trade_date, time(12)) + timedelta(days=1)
    delay = rng.choice(
        [timedelta(hours=-14)] * 4
        + [timedelta(0), timedelta.resolution, timedelta(days=9)]
    )
    value = rng.choice(
        [0.0, -3.0, 2000.0] + [20 + rng.randrange(40) / 4 for _ in range(60)]
    )
    missing_values = {
        column: rng.choice([None, NAN])
        for column in ("open", "high", "close", "adj_close", "dividend")
    }
    return price(
        "CHAOS",
        trade_date,
        value,
        volume=rng.choice([None, -500] + [0, 900, 1000, 1100, 5000] * 20),
        split_ratio=rng.choice([None, 0.0, 1.0, 2.0]),
        _source=rng.choice(["main_feed", "main_feed", "alt_feed", "Other"]),
        _loaded_at=deadline + delay,
        **{
            column: missing_value
            for column, missing_value in missing_values.items()
            if rng.random() < 0.06
        },
    )


def _tickers() -> list[dict]:
    return [
        ticker_version("abc", datetime(2024, 7, 2), groups=None),
        ticker_version("abc", datetime(2024, 7, 2, 0, 0, 0, 1), groups=[]),
        ticker_version("abc", datetime(2024, 12, 1), sector="Undone"),
        ticker_version("abc", datetime(2025, 1, 1), groups=[]),
        ticker_version("abc", datetime(2025, 4, 1), groups=["odd"], benchmark="CHAOS"),
        ticker_version("ABC", datetime(2024, 8, 1), groups=["a"]),
        ticker_version("ABC", datetime(2024, 8, 1), groups=["a", "b"], benchmark=None),
        ticker_version("ABC", datetime(2024, 8, 1), name=None),
        ticker_version(
            "ABC ",
            datetime(2025, 3, 9, 2, 30),
            name=' a, "b"\r\nc\rd\ne\\ ',
            sector="",
            asset_type="Stock",
        ),
        ticker_version("Ａ", name="Ａ"),
        ticker_version("Ａ", name="\U0001f4c8"),
        ticker_version("O'\\${x}", name="#NULL", sector=None, asset_type=""),
        ticker_version("FLAT", sector="(none)"),
    ]


def _loads() -> list[dict]:
    def log_entry(
        load_id: str,
        started_at: datetime,
        tickers,
        status: str = "success",
        **overrides,
    ) -> dict:
        metadata = (
            tickers if isinstance(tickers, str) else json.dumps({"tickers": tickers})
        )
        entry = {
            "load_id": load_id,
            "mode": "daily",
            "started_at": started_at,
            "status": status,
            "metadata": metadata,
        }
        return (
            entry
            | {"finished_at": started_at + timedelta(seconds=1.5), "rows_appended": 1}
            | overrides
        )

    load_time = evening(_WEEKDAYS[-1])
    errors = "abc: first: try; again; abc: second; ABC : padded; UNLISTED: no; FLAT:none; CHAOS: "
    return [
        log_entry("tie-b", load_time, ["FLAT", "abc", "abc", None]),
        log_entry("tie-a", load_time, ["FLAT"]),
        log_entry("just-in-time", load_time + timedelta(seconds=1), ["ABC"]),
        log_entry(
            "too-late", load_time + timedelta(seconds=1, microseconds=1), ["ABC "]
        ),
        log_entry("too-early", load_time - timedelta.resolution, ["ABC "]),
        log_entry("next-minute", datetime(2025, 3, 9, 3, 0, 0, 500000), ["DST"]),
        log_entry(
            "errors-a",
            load_time,
            ["abc", "ABC ", "FLAT", "CHAOS"],
            "partial",
            error_message=errors,
        ),
        log_entry(
            "errors-b", load_time, ["ABC "], "partial", error_message="ABC :  spaced "
        ),
        log_entry(
            "not-partial", load_time, ["FLAT"], "error", error_message="FLAT: whatever"
        ),
        log_entry(
            "cut-off",
            load_time,
            '{"tickers": ["abc"], "today": "20',
            "partial",
            error_message="abc: lost",
        ),
        log_entry(
            "no-list",
            load_time,
            '{"tickers": "abc"}',
            rows_appended=None,
            finished_at=None,
        ),
        log_entry("no-object", load_time, '[{"tickers": ["Ａ"]}]'),
    ]


def _responses() -> list[dict]:
    def with_volume(volume: float) -> dict:
        return {"2025-06-27": [1.0] * 5 + [volume]}

    invalid_timestamps = [
        None,
        "",
        "2025-02-29",
        "2025-6-27 00",
        " 2025-06-27",
        "2025",
        "0000-01-01",
    ]
    overlapping_response = response(
        "FLAT",
        {"2025-06-26": [0.1] * 5 + [0.0] * 3, "2025-06-25": 0.1, "2025-06-27": 0.1},
    )
    return [
        response(
            "R-OK",
            {
                "2025-06-27T23:30:00-05:00": 2.0,
                "2025-06-28": 2.0,
                "2019-12-31": 2.0,
                "2024-02-29": None,
            },
        ),
        response(
            "R-TWICE",
            {"2025-06-27": [float(n) for n in range(9)]},
            ["Close", None, *FIELDS],
            index_name=None,
        ),
        response(
            "R-SHORT",
            {"2025-06-27": [1.0, NAN], "2025-06-26": [None] * 5 + [-(2.0**63)]},
            index_name="index",
        ),
        response("R-EMPTY", {}, index_name="Session"),
        response("R-NO-BARS", {}, bars=None),
        response("R-ERROR", {"2025-06-27": 1.0}, error_message=""),
        response("R-INDEX", {"nonsense": 1.0}, index_name="date"),
        response("R-NULL-BAR", {}, bars=[None]),
        response("R-NO-HEADERS", {"2025-06-27": 1.0}, headers=None),
        response(
            "R-CASE",
            {"2025-06-27": 1.0},
            [field.replace("Low", "low") for field in FIELDS],
        ),
        *(
            response(f"R-DATE-{index}", {"2025-06-27": 1.0, timestamp: 1.0})
            for index, timestamp in enumerate(invalid_timestamps)
        ),
        *(
            response(f"R-VOLUME-{volume}", with_volume(volume))
            for volume in (0.5, 2.0**63, float("inf"), NAN, -7.0)
        ),
        overlapping_response | {"bars": overlapping_response["bars"] * 2},
        response("AHEAD", {"bad": 1.0}),
    ]


def _legacy_prices() -> list[dict]:
    def legacy_row(**overrides) -> dict:
        raw_row = price("FLAT", _WEEKDAYS[0], 0.1, volume=0)
        return (
            raw_row
            | {"data_source": "main_feed", "ingested_at": raw_row["_loaded_at"]}
            | overrides
        )

    rows_with_nulls = [
        legacy_row(**{column: None})
        for column in ("date", "ticker", "data_source", "ingested_at")
    ]
    return [
        legacy_row(),
        legacy_row(volume=None),
        legacy_row(volume=None),
        legacy_row(open=NAN),
        legacy_row(ticker="flat"),
        legacy_row(ticker="flat"),
        *rows_with_nulls,
    ]


def _news() -> list[dict]:
    items = [
        {"title": " ", "publisher": "", "providerPublishTime": 1741489199.9},
        {
            "title": "line\nbreak \U0001f4c8 100%s",
            "publisher": 7,
            "providerPublishTime": "1700000000",
        },
        {"content": {}, "title": "hidden by empty content"},
        {"content": {"title": 12}},
        {"content": "text", "title": "flat after all", "providerPublishTime": -1},
        {
            "content": [{"title": "in a list"}],
            "title": "true",
            "providerPublishTime": True,
        },
        {
            "content": {"title": "nested", "provider": "no object", "pubDate": 5},
            "publisher": "ignored",
        },
        {
            "content": {
                "title": "sixth €",
                "provider": {"displayName": "Börse \U0001f4c8"},
                "pubDate": "",
            }
        },
        {"content": None, "title": "null content", "providerPublishTime": 1e300},
        {"title": ""},
        {"title": {"text": "an object"}},
        {"Title": "wrong case"},
        [{"title": "in a list"}],
        "title",
    ]
    malformed = [
        None,
        "",
        '{"title": "cut',
        '{"title": "cut later", "content": {',
        '{"title": "x"} y',
        "{'title': 'x'}",
    ]
    payloads = [
        *malformed,
        *(
            json.dumps(item, ensure_ascii=escaped)
            for escaped in (True, False)
            for item in items
        ),
    ]
    return [
        {"ticker": ticker, "item_no": item_no, "payload": payload}
        for ticker in ("FLAT", "abc")
        for item_no, payload in enumerate(payloads, 1)
    ]
