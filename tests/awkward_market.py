"""A small, fully synthetic market dataset that covers edge cases for the tests."""

import math
from datetime import UTC, datetime, time, timedelta

import numpy as np
import pandas as pd

from tests.support import make_bar, day, utc

DAYS = [timestamp.date() for timestamp in pd.bdate_range(end="2025-11-14", periods=325)]

REGULAR_SYMBOLS = ["AAA", "BBB", "CCC", "DDD", "NA", "BRK-B", " PAD ", 'Q"1,\n2', ""]
# These two symbols sort differently by code point than by UTF-16 code unit.
REGULAR_SYMBOLS += ["\uff21", "\U0001f4c8"]
EDGE_CASE_SYMBOLS = [
    "GAPPY",
    "HALTED",
    "LATE",
    "GONE",
    "SPLIT",
    "TWIN",
    "FROZEN",
    "BLANK",
    "TODAY",
]

UNIVERSES = {
    "SP500": REGULAR_SYMBOLS + EDGE_CASE_SYMBOLS + ["NOWHERE", "aaa"],
    "DOW30": ["AAA", "BBB", "HALTED"],
    "007": ["AAA", "TWIN", "CCC", "DDD", "LATE"],
    "É a/b%20=c": ["NA", "GAPPY", "GONE", "SPLIT"],
    "": ["BBB", "CCC"],
    "UNPRICED": ["NOWHERE"],
    "NAMELESS": [None],
    None: ["AAA"],
}

MODELS = [
    ("alpha", "1"),
    ("alpha", "2"),
    ("Alpha", "1"),
    ("coarse", "1"),
    (None, "1"),
    ("b", None),
]


def tables():
    rng = np.random.default_rng(7)
    members = [
        (universe, s) for universe, symbols in UNIVERSES.items() for s in symbols
    ]
    return {
        "price_bars": _make_price_bars(rng),
        "price_panels": _make_price_panels(),
        "constituents": members + members[:3],
        "constituent_pages": _make_pages(),
        "membership_spans": _make_spans(),
        "risk_budgets": _make_budgets(),
        "prediction_files": _make_prediction_files(),
        "stored_predictions": _make_stored_predictions(rng),
        "stored_truth": _make_stored_truth(),
        "stored_membership": _make_stored_membership(),
        "stored_metrics": _make_stored_metrics(),
    }


def _make_price_bars(rng):
    market_rets = rng.normal(0, 0.01, len(DAYS))
    closes = {}
    for i, symbol in enumerate(REGULAR_SYMBOLS + EDGE_CASE_SYMBOLS + ["OUTSIDER"]):
        log_rets = (1.5 - i / 9) * market_rets + rng.normal(
            0, 0.004 + i / 1500, len(DAYS)
        )
        closes[symbol] = dict(
            enumerate((50 * np.exp(log_rets.cumsum())).round(4).tolist())
        )

    closes["TWIN"] = dict(closes["AAA"])
    closes["FROZEN"] = dict.fromkeys(closes["FROZEN"], 9.0)
    closes["BLANK"] = {3: None}
    closes["TODAY"] = {len(DAYS) - 1: 5.0}
    closes["GAPPY"].update(
        {0: None, 20: 0.0, 21: None, 40: -3.0, 41: -4.0, 300: math.nan}
    )
    closes["GAPPY"][310] = math.inf
    missing_days = {
        "GAPPY": range(100, 105),
        "HALTED": range(17, 23),
        "LATE": range(40),
        "GONE": range(280, len(DAYS)),
    }
    for symbol, day_indices in missing_days.items():
        for day_index in day_indices:
            del closes[symbol][day_index]

    split_closes = closes.pop("SPLIT")
    rows = [
        make_bar(DAYS[t], symbol, c)
        for symbol, series in closes.items()
        for t, c in series.items()
    ]
    rows += [
        make_bar(DAYS[t], "SPLIT", c, close=c * (2 if t < 150 else 1))
        for t, c in split_closes.items()
    ]
    return (
        rows
        + rows[:5]
        + [
            make_bar(DAYS[50], "BBB", 61.0, fetched_at=utc("2025-09-01T00:10")),
            make_bar(DAYS[60], "BBB", None, fetched_at=utc("2025-09-01T00:20")),
            make_bar(
                DAYS[70],
                "CCC",
                1.0,
                fetched_at=datetime.combine(DAYS[70], time(15), UTC),
            ),
            make_bar(
                DAYS[80], "DDD", 48.0, fetched_at=utc("2025-08-01T23:59"), close=0.0
            ),
            make_bar(DAYS[5], "LATE", 50.0, fetched_at=utc("2025-07-01T00:00")),
            make_bar(day("2009-12-31"), "AAA", 1.0),
            make_bar(day("1970-01-01"), "ANCIENT", 1.0),
            make_bar(None, "AAA", 1.0, fetched_at=utc("2025-01-01T00:00")),
            make_bar(day("2025-01-04"), None, 1.0),
            (
                DAYS[9],
                "CROSSED",
                2.0,
                1.0,
                3.0,
                2.0,
                2.0,
                None,
                utc("2025-11-13T23:00"),
            ),
        ]
    )


def _make_price_panels():
    def make_cell(ticker, close):
        return (ticker, 1.0, math.inf, math.nan, close, 7)

    evening_ts = datetime(2023, 8, 1, 23, 30)
    cells = [
        make_cell("A", 1.5),
        make_cell("B", math.nan),
        make_cell("X", 2.0),
        make_cell(None, -1.0),
        None,
    ]
    return [
        (1, evening_ts, ["A", "B", "A", "C", None], cells),
        (1, evening_ts, ["A", "B", "A", "C", None], cells),
        (2, None, ["A"], [make_cell("A", 3.0)]),
        (3, evening_ts, [], [make_cell(None, 4.0)]),
        (4, evening_ts, ["F"], [make_cell(None, 0.0), (None,) * 6]),
        (5, evening_ts, ["A"], None),
        (6, evening_ts, ["A"], []),
    ]


def _make_pages():
    def make_html(*symbols):
        rows = "".join(
            f"<TR><TD>x &amp; y</TD><td class='t'>{s}</td></TR>" for s in symbols
        )
        unrelated_table = (
            "<table><tr><th>Top picker</th></tr><tr><td>no</td></tr></table>"
        )
        header = "<tr><th>Name</th><th><i>Ticker</i></th></tr><tr><td>short</td></tr>"
        return f"{unrelated_table}<table>{header}{rows}</table>"

    return [
        (1, "NASDAQ100", utc("2025-01-01T23:30"), make_html("AAA", "BRK.B", "NA")),
        (2, "NASDAQ100", utc("2025-02-01T01:00"), make_html("DDD")),
        (3, "NASDAQ100", utc("2025-02-01T01:00"), make_html("AAA", "<b>NA</b>&nbsp;")),
        (4, "NASDAQ100", utc("2025-03-01T01:00"), "<h1>Unavailable</h1>"),
        (
            5,
            "NASDAQ100",
            utc("2025-04-01T01:00"),
            make_html("BRK&#46;B", " NA\n", "NA", "", "TODAY"),
        ),
        (6, "NASDAQ100", utc("2025-05-01T01:00"), make_html("")),
        (7, "DOW30", utc("2025-05-01T01:00"), None),
        (
            8,
            "PAGE_ONLY",
            utc("2025-05-01T01:00"),
            "<table><tr><th>Year</th></tr></table>",
        ),
    ]


def _make_spans():
    open_spans = [
        ("SP500", symbol, day("2000-01-01"), None) for symbol in REGULAR_SYMBOLS[2:]
    ]
    return open_spans + [
        ("SP500", "AAA", DAYS[10], DAYS[200]),
        ("SP500", "AAA", DAYS[10], DAYS[200]),
        ("SP500", "AAA", DAYS[20], DAYS[30]),
        ("SP500", "AAA", DAYS[40], DAYS[210]),
        ("SP500", "AAA", DAYS[210], DAYS[273]),
        ("SP500", "AAA", DAYS[294], None),
        ("SP500", "AAA", DAYS[300], DAYS[302]),
        ("SP500", "AAA", DAYS[305], day("9999-12-31")),
        ("DOW30", "BBB", day("2025-01-04"), day("2025-01-12")),
        ("DOW30", "CCC", DAYS[9], DAYS[9]),
        ("DOW30", "CCC", DAYS[9], DAYS[2]),
        ("DOW30", "DDD", day("2030-01-01"), None),
        ("FORMER", "NOWHERE", DAYS[0], DAYS[3]),
        ("FORMER", "GAPPY", DAYS[0], DAYS[50]),
        ("DOW30", "DDD", None, None),
        (None, "DDD", DAYS[0], None),
        ("DOW30", None, DAYS[0], None),
    ]


def _make_budgets():
    return [
        ("SP500", "AAA", 2.0),
        ("SP500", "AAA", 500.0),
        ("SP500", "BBB", 0.001),
        ("SP500", "CCC", math.nan),
        ("SP500", "DDD", math.inf),
        ("SP500", "NA", -1.0),
        ("SP500", "OUTSIDER", 9.0),
        ("007", "TWIN", 0.0),
        ("007", "CCC", None),
        (None, "CCC", 3.0),
    ]


def _make_prediction_files():
    header = "date,symbol,pred_log_ret,model_name,version,run_timestamp\n"
    base_csv = (
        header
        + "2025-11-10,aaa,0.5,alpha,1,2025-11-09T22:00:00\n2025-11-11,bbb,1e-3,,1,\n"
    )
    contents = {
        "SP500/a.csv": base_csv,
        "SP500/again/a.csv": base_csv.replace("0.5", "0.25"),
        "DOW30/b.csv": '\ufeff"Ticker",y_hat,Date,why\r\naaa,.5,11/11/2025,"a,\n""b"""\r\n\nna,x\n',
        "DOW30/c.csv": "as_of,SYM,y_pred,pred\n2025/11/12T23:00:00-04:00,ddd,9, -0.03 ,extra\n",
        "DOW30/d.csv": "date,symbol,score\n2025-11-12,gone,1\n2025-11-12,ccc,1\n,,\n",
        "DOW30/e.csv": "date,symbol,pred\n2025-11-12,aaa,1\n2025-02-30,aaa,1\n",
        "DOW30/f.csv": "date,name,pred\n2025-11-12,aaa,1\n",
        "DOW30/g.csv": "",
        "DOW30/h.csv": header,
        "DOW30/k.csv": "date,symbol,pred\n0001-01-01,aaa,1\n9999-12-31,aaa,1\n",
        "DOW30/i.CSV": base_csv,
        "j.csv": header + "2025-11-13 09:00,ccc,+1,m,v,2025-11-13 01:02:03.5+02:00",
    }
    return [
        (path, utc("2025-11-13T00:00") + timedelta(hours=i), content)
        for i, (path, content) in enumerate(contents.items())
    ]


def _make_stored_predictions(rng):
    rows = []
    for pred_date in DAYS[270:300:2] + DAYS[315:] + [day("2025-11-08")]:
        run_timestamp = datetime.combine(pred_date, time(22), UTC) - timedelta(days=1)
        for universe in ("SP500", "007", "UNLISTED"):
            for model in MODELS:
                for symbol in UNIVERSES.get(universe, ["AAA", "OUTSIDER"]):
                    value = round(
                        rng.normal(0, 0.004), 2 if model[0] == "coarse" else 6
                    )
                    if rng.random() < 0.8:
                        rows.append(
                            (pred_date, universe, symbol, value, *model, run_timestamp)
                        )
    key = (DAYS[274], "SP500", "AAA")
    return (
        rows
        + rows[:9]
        + [
            (*key, 0.3, "alpha", "1", utc("2025-11-01T00:00")),
            (*key, 0.2, "alpha", "1", utc("2025-11-01T00:00")),
            (*key, math.nan, "alpha", "1", utc("2025-11-02T00:00")),
            (*key, -math.inf, "alpha", "2", utc("2025-11-02T00:00")),
            (*key, 0.9, "alpha", "1", None),
            (*key, 0.1, "once", "1", None),
            (
                day("2025-11-10"),
                "SP500",
                "AAA",
                0.7,
                "alpha",
                "1",
                utc("2025-11-09T22:00"),
            ),
            (day("2025-11-11"), "SP500", "BBB", None, None, "1", None),
            (None, "SP500", "AAA", 0.1, "alpha", "1", None),
            (day("0001-01-01"), "SP500", "AAA", 0.1, "alpha", "1", None),
            (day("9999-12-31"), "SP500", "AAA", 0.1, "alpha", "1", None),
            (DAYS[274], None, "AAA", 0.1, "alpha", "1", None),
            (DAYS[274], "SP500", None, 0.1, "alpha", "1", None),
        ]
    )


def _make_stored_truth():
    return [
        (DAYS[1], "SP500", "AAA", 1.0, 0.1, 0.1),
        (DAYS[1], "SP500", "AAA", 1.0, 0.1, 0.1),
        (DAYS[1], "SP500", "BBB", 9.0, math.nan, None),
        (DAYS[1], "SP500", "BBB", 2.0, 0.1, math.inf),
        (DAYS[1], "SP500", "BBB", None, 0.3, 0.3),
        (DAYS[1], "SP500", "LATE", 4.0, 0.0, 0.0),
        (DAYS[1], "DOW30", "RETIRED", 3.0, math.nan, None),
        (DAYS[1], "DOW30", "RETIRED", 3.0, None, -math.inf),
        (day("2020-02-03"), "OTHER", "AAA", None, None, None),
        (day("0001-01-01"), "OTHER", "AAA", None, None, None),
        (day("2019-05-06"), "SP500", None, 1.0, 1.0, 1.0),
        (None, "SP500", "AAA", 1.0, 1.0, 1.0),
        (DAYS[1], None, "AAA", 1.0, 1.0, 1.0),
    ]


def _make_stored_membership():
    return [
        (DAYS[1], "SP500", "AAA"),
        (DAYS[1], "SP500", "AAA"),
        (DAYS[1], "DOW30", "RETIRED"),
        (DAYS[2], "NASDAQ100", "NA"),
        (day("2020-02-03"), "OTHER", "AAA"),
        (None, "SP500", "AAA"),
    ]


def _make_stored_metrics():
    def make_metric(run_date, value, run_time, window="all"):
        return (
            day(run_date),
            "SP500",
            "pred_count",
            value,
            window,
            run_time and utc(run_time),
        )

    return [
        make_metric("2025-01-01", 5.0, "2025-01-01T10:00"),
        make_metric("2025-01-01", 4.0, "2025-01-01T10:00"),
        make_metric("2025-01-01", 9.0, None),
        make_metric("2025-01-01", math.nan, "2025-01-01T11:00"),
        make_metric("2025-03-01", 2.0, None),
        make_metric("2025-03-01", 2.0, None, window="21d"),
        make_metric("2025-03-02", 2.0, None, window=None),
        (None, "SP500", "pred_count", 1.0, "all", None),
    ]
