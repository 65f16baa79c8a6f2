"""Synthetic market dataset covering the edge cases and malformed rows found in real feeds."""

import json
import math
import random
import unicodedata
from datetime import date, datetime, time, timedelta

from tests.support import (
    make_bar,
    date_range,
    make_holiday_response,
    index_record,
    make_index_response,
    june,
    make_response,
    make_stock_record,
    make_stock_response,
    update,
    write_tables,
)

FIRST, LAST = date(2021, 11, 6), date(2024, 5, 31)
HOLIDAYS = [date(2023, 5, 5), date(2024, 3, 1), june(6), june(8)]
MISSING_SESSION = date(2024, 3, 20)
SESSIONS = [
    day
    for day in date_range(FIRST, (LAST - FIRST).days + 1)
    if day.weekday() < 5 and day not in (*HOLIDAYS, MISSING_SESSION)
]
UPCOMING_DATES = [LAST, *(day for day in date_range(june(1), 28) if day.weekday() != 6)]
REGULAR_CODES = [f"{number:06d}" for number in range(16)] + [
    "0e1250",
    "0E1250",
    "1250",
    " 7",
    "",
    "가",
]


def write_edge_case_market(output_dir, seed=7):
    rng = random.Random(seed)
    market_returns = {day: rng.gauss(0.0005, 0.008) for day in SESSIONS}
    # Force a positive return on the last day's momentum lookback bar, so that day has picks.
    market_returns[SESSIONS[-21]] = 0.01
    stock_bars = _stock_bars(rng, market_returns)
    last_close = {row["code"]: row["close"] for row in stock_bars if row["dt"] == LAST}
    tables = {
        "stock_bars": stock_bars,
        "index_bars": _index_bars(market_returns),
        "bar_updates": _updates(rng, stock_bars, last_close),
        "stock_responses": _stock_responses(rng, last_close),
        "index_responses": _index_responses(rng),
        "holiday_responses": _holiday_responses(),
        "load_requests": _load_requests(),
        "user_factors": _user_factors(rng),
        "saved_screens": _saved_screens(),
        "page_requests": _page_requests(random.Random(seed)),
        "corporate_actions": _corporate_actions(random.Random(seed)),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return write_tables(output_dir, **tables)


def _generate_random_walk(
    rng, code, market_returns, days, drift=0.002, volatility=0.012
):
    price = rng.uniform(2_000, 40_000)
    for day in days:
        price *= 1 + drift + market_returns.get(day, 0) + rng.gauss(0, volatility)
        close = round(price)
        spread = round(price * rng.uniform(0, 0.02))
        yield make_bar(
            day, code, close, high=close + spread, low=close - spread, volume=spread
        )


def _stock_bars(rng, market_returns):
    bars = []
    for i, code in enumerate(REGULAR_CODES):
        drift = (0.003, 0.001, -0.002)[i % 3]
        volatility = (0.002, 0.012, 0.02, 0.02)[i % 4]
        bars += _generate_random_walk(
            rng, code, market_returns, SESSIONS, drift, volatility
        )
    dates_by_code = {
        "LATE": SESSIONS[-30:],
        "NEW": SESSIONS[-1:],
        "JUST200": SESSIONS[-200:],
        "GONE": SESSIONS[:-40],
        "STALE": SESSIONS[:-1],
        "SKIPS": SESSIONS[:-3] + SESSIONS[-2:],
        "AWAY": SESSIONS[:210] + SESSIONS[-25:],
        "SPARSE": SESSIONS[::-3],
        "CLOSED": [
            FIRST,
            *SESSIONS[5:370],
            HOLIDAYS[0],
            *SESSIONS[400:420],
            date(2023, 8, 6),
        ],
    }
    for code, days in dates_by_code.items():
        bars += _generate_random_walk(rng, code, market_returns, sorted(days))
    for row in _generate_random_walk(rng, "DIRTY", market_returns, SESSIONS):
        for field in ("open", "high", "low", "close", "volume"):
            if rng.random() < 0.03:
                row[field] = rng.choice([None, 0, -5, row[field] * 10])
        bars.append(row)
    bars += [make_bar(day, "FLAT", 1_000) for day in SESSIONS]
    bars += [make_bar(day, "BLANK", None) for day in SESSIONS[-60:]]
    bars += [make_bar(day, "HALTED", 0, volume=0) for day in SESSIONS[-250:]]
    return bars


def _index_bars(market_returns):
    level, bars = 2_000.0, []
    for i, day in enumerate(SESSIONS):
        level = level if i % 41 == 0 else round(level * (1 + market_returns[day]), 2)
        if i % 53 and day not in SESSIONS[-2:]:
            bars.append(make_bar(day, "kospi", {100: None, 300: 0.0}.get(i, level)))
        bars.append(make_bar(day, "KOSPI", 1e6 / level))
    return [
        *bars,
        make_bar(MISSING_SESSION, "kospi", level),
        make_bar(june(3), "kospi", level + 1),
    ]


def _updates(rng, stock_bars, last_close):
    rows = [update(1, LAST, "FLAT", 1_000), update(2, june(3), "IPO", 500)]
    for seq in range(10, 1_500, 2):
        day, code = rng.choice(UPCOMING_DATES[:6]), rng.choice(
            REGULAR_CODES + REGULAR_CODES[:1] * 10
        )
        closes = [
            round(last_close[code] * multiplier) for multiplier in (1, 1.02, 1.05)
        ]
        close = rng.choice([None, *closes * 9])
        fetched_at = datetime.combine(day, time(9)) + timedelta(
            minutes=rng.randrange(0, 2_000, 15)
        )
        rows.append(update(seq, day, code, close, fetched_at=fetched_at))
    for seq, existing_bar in enumerate(rng.sample(stock_bars[-3_000:], 6), 2_000):
        rows.append(
            update(
                seq, max(existing_bar["dt"], SESSIONS[-120]), existing_bar["code"], 777
            )
        )
    # This timestamp falls in the daylight saving gap of the test session's time zone.
    rows.append(
        update(
            3_000, MISSING_SESSION, "AWAY", 9, fetched_at=datetime(2024, 3, 10, 2, 30)
        )
    )
    return rows + rng.sample(rows, 40)


def _stock_responses(rng, last_close):
    rows = []
    for day in [MISSING_SESSION, SESSIONS[-50], *UPCOMING_DATES, *UPCOMING_DATES[::4]]:
        records = [
            make_stock_record(
                code,
                f"{round(last_close[code] * rng.uniform(1, 1.1)):,}",
                MKT_NM=rng.choice(["MAIN", "MAIN", "MAIN", "main", None]),
            )
            for code in [*rng.sample(REGULAR_CODES, 20), "AWAY", REGULAR_CODES[0]]
        ]
        rows.append(make_stock_response(len(rows), day, *records))
    valid_record = make_stock_record("000001", "1")
    for raw_price in (
        "-",
        "",
        " 5",
        "5\n",
        "1e3",
        "NaN",
        "+1",
        ".5",
        "5.",
        "１２",
        None,
        "-1,2,.5",
    ):
        edge_case_record = make_stock_record("ODD", "1", TDD_LWPRC=raw_price)
        rows.append(
            make_stock_response(
                len(rows), june(4), make_stock_record("BESIDE", "2"), edge_case_record
            )
        )
    body = json.dumps({"OutBlock_1": [valid_record]})
    # Deliberately malformed response bodies.
    for text in (
        None,
        "",
        "<html>",
        "{}",
        body[:-1],
        f"{body} x",
        f"[{body}]",
        f"{body},{body}",
    ):
        rows.append(make_response(len(rows), june(5), text))
    rows.append(make_response(len(rows), june(5), body.replace('"', "'")))
    rows.append(make_response(len(rows), june(5), '{"OutBlock_1": {}}'))
    rows.append(make_stock_response(len(rows), june(5)))
    rows.append(make_stock_response(len(rows), june(5), valid_record, {}))
    rows.append(make_stock_response(len(rows), june(5), {"ISU_SRT_CD": "BARE"}))
    rows += [make_stock_response(len(rows) + 1, june(7), valid_record, status=429)]
    rows += [make_stock_response(len(rows) + 1, june(7), valid_record, status=None)]
    return rows + rows[::9]


def _index_responses(rng):
    other_index_records = [
        index_record("-", "코스피 200"),
        index_record("1", "코스피 "),
        index_record("2", unicodedata.normalize("NFD", "코스피")),
        index_record("x", None),
    ]
    rows = []
    for day in [SESSIONS[-2], *UPCOMING_DATES[:-2], *UPCOMING_DATES[:5]]:
        raw_prices = [f"{rng.uniform(2_500, 2_600):,.2f}" for _ in range(2)]
        rows.append(
            make_index_response(
                len(rows), day, *other_index_records, *map(index_record, raw_prices)
            )
        )
    rows.append(
        make_index_response(len(rows), june(4), index_record("1", CLSPRC_IDX="N/A"))
    )
    rows.append(make_index_response(len(rows), june(10), index_record(None)))
    rows.append(make_index_response(len(rows), june(11), *other_index_records))
    rows.append(make_index_response(len(rows), june(12), index_record("9"), status=500))
    return rows + rows[::7]


def _holiday_responses():
    invalid_dates = [
        "2024-02-30",
        "2024-6-5",
        " 2024-06-04",
        "2024-06-03\n",
        "0000-01-01",
        "",
        None,
    ]
    response = make_holiday_response(1, *map(str, HOLIDAYS[:3] * 2), *invalid_dates)
    truncated_response = make_holiday_response(
        3, body='{"block1": [{"calnd_dd_dy": "2024-06-10"}'
    )
    return [
        response,
        response,
        make_holiday_response(2, str(HOLIDAYS[3])),
        truncated_response,
        make_holiday_response(4),
    ]


def _load_requests():
    valid_dates = [
        MISSING_SESSION,
        MISSING_SESSION,
        june(1),
        june(4),
        june(5),
        june(6),
        date(2031, 1, 1),
    ]
    raw_dates = [
        *map(str, valid_dates),
        None,
        "",
        "2024-6-7",
        "2024-06-10 ",
        "2024-06-31",
        "today",
    ]
    return [
        (request_id, datetime(2024, 7, 1), raw_date)
        for request_id, raw_date in enumerate(raw_dates)
    ]


def _user_factors(rng):
    values = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        0.0,
        -0.0,
        -2.0,
        *[1.5, 3.0, 7.0] * 4,
    ]
    names = ["eps_growth", "roe", "float_ratio"] * 3 + ["ROE", "roe "]
    days = [FIRST, date(2023, 7, 1), SESSIONS[-70], LAST, june(20)]
    codes = [*REGULAR_CODES, "AWAY", "GONE", "UNLISTED", None]
    rows = [(seq, *map(rng.choice, (names, days, codes, values))) for seq in range(600)]
    return rows + rows[::11]


def _page_requests(rng):
    response_ids = [*range(70), *[None] * 20]
    rows = [
        (
            request_id,
            datetime(2024, 7, 1),
            rng.choice(UPCOMING_DATES),
            rng.randrange(6),
            rng.choice(response_ids),
        )
        for request_id in range(300)
    ]
    return rows + rows[::7]


def _corporate_actions(rng):
    codes = [
        *REGULAR_CODES[:3],
        "AWAY",
        "DIRTY",
        "GONE",
        "LATE",
        "HALTED",
        "A000001",
        None,
    ]
    actions = [*["split"] * 6, "dividend", "Split", "split ", None]
    days = [*SESSIONS[::70], *HOLIDAYS, FIRST, None]
    shares = [1, 2, 7, 11, 11, 12, 12, 0, -1, None]
    withdrawn = [False, False, None, True]
    choices = codes, actions, days, shares, shares, withdrawn
    rows = [
        (seq, datetime(2024, 1, 1), *map(rng.choice, choices)) for seq in range(400)
    ]
    return rows + rows[::9]


def factor(name):
    return {"op": "factor", "name": name}


def constant(value):
    return {"op": "constant", "value": value}


def rule(op, *args):
    return {"op": op, "args": list(args)}


def _saved_screens():
    above_sma50 = rule("gt", factor("close"), factor("sma50"))
    nested_rule = above_sma50
    for threshold in range(150):
        nested_rule = rule(
            "and", rule("gt", factor("close"), constant(threshold)), nested_rule
        )
    rules = [
        above_sma50,
        nested_rule,
        rule("and", rule("topk", factor("rs"), constant(5)), above_sma50),
        rule("topk", rule("mult", factor("sma_momentum"), constant(0)), constant(3.0)),
        rule("topk", constant(1), constant(4)),
        rule("topk", factor("low52"), constant(10**12)),
        rule("lt", constant(1), constant(2)),
        rule("topk", factor("rs"), constant(0)),
        rule("and"),
        factor("close"),
    ]
    return [
        (screen_id, None, json.dumps(screen_rule))
        for screen_id, screen_rule in enumerate(rules)
    ]
