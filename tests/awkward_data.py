"""A small but complete edge-case dataset, as dirty as its key constraints allow. All names and texts are synthetic."""

import datetime as dt
import math
import random
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import make_arrow_table
from tickertone.functions.text import ENGLISH_STOP_WORDS
from tickertone.schemas import FEATURES, INPUT_TABLES
from tickertone.sources.tables import table_path

START_TIME = dt.datetime(2025, 8, 20)
NUM_DAYS = 140
UTC_OFFSET_MINUTES = {
    "ACME.NS": 330,
    "acme.ns": 330,
    "^IDX": 0,
    "BÖRSE": -300,
    'A,"B"': 765,
    " PAD ": -210,
    "FLAT": 0,
    "VOID": 60,
}
KEYWORDS = {
    "ACME.NS": "Acme",
    "acme.ns": "ACME",
    "^IDX": "Idx50",
    "BÖRSE": "Börse",
    "FLAT": None,
    "GONE": "Kite",
}
CHANNELS = ("Zeta", "zeta", "alpha", "börse", "Ａwide", "\U0001f680moon")
WORDS = (
    *(
        "gain",
        "GAIN",
        "loss",
        "flat",
        "steady",
        "not",
        "up",
        "the",
        "don't",
        "q3",
        "+12.5%",
        "|||",
        "[deleted]",
    ),
    *(
        "Acme",
        "$ACME",
        "acme's",
        "Acmeish",
        "#Idx50_fans",
        "Idx500",
        "Börse",
        "\u212aite",
        "kite",
        "caféacme",
    ),
    *(
        "gonna",
        "cannot",
        "Cannots",
        "wanna,",
        "awww!",
        "www",
        "http",
        "https://x.example/acme",
        "www.x\u00a0gain",
    ),
    *(
        '"quoted"',
        "a,b",
        "back\\slash",
        '\\"',
        "tab\tbed",
        "two\nlines",
        "cr\r\nlf",
        "lone\rcr",
        "\u2003",
        "NULL",
    ),
)
NUMERIC_STRINGS = (
    *("1.5", " 2 ", "310.0", "1.25e2", "+7", "-.5", "5."),
    *("", "N/A", "1d", "2f", "inf", "NaN", "0x1F", "1e999", "1.2.3"),
)
TIMESTAMP_TEMPLATES = (
    "{}",
    "{} 23:59:59",
    "{} 00:00:00+05:30",
    "{} 22:00:00-04:00",
    "{}T00:00:00",
    "{} 24:00:00",
    "2025-02-30",
    "",
)
HEADERS = (
    "Date,Open,High,Low,Close,Volume,Dividends,Stock Splits,Ticker",
    "Ticker, Date ,Close,Capital Gains,Volume",
    "Date,close,Volume,Ticker",
    "Date,Close",
)


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    tables = {
        "price_bars": _generate_price_bars(rng),
        "quote_files": _generate_quote_files(rng),
        "watchlist": [*KEYWORDS.items(), ('A,"B"', ""), (" PAD ", "\u212aite")],
        "forum_posts": _add_duplicates(rng, _generate_posts(rng)),
        "forum_comments": _add_duplicates(rng, _generate_comments(rng)),
        "tone_labels": [
            (i, rng.choice(("Neutral", "Positive", "Negative")))
            for i in range(0, 1200, 4)
        ],
        "tracked_channels": [(name,) for name in (*CHANNELS[1:], "silent")],
        "stop_words": [(word,) for word in ENGLISH_STOP_WORDS],
        "tone_lexicon": [
            ("gain", 0.0, 0.5, 0.0),
            ("loss", 0.0, 0.0, 1.5),
            ("flat", 1.0, 0.0, 0.0),
            ("steady", 900.0, 899.9375, 0.0),
            ("not", 0.0, 0.0, 9.0),
            ("gon", 0.25, 0.25, 0.25),
        ],
        "scaler_ranges": [
            (
                name,
                index,
                1.0,
                {"volume": 1e10, "obv": 1e11, "count_total": 1.0}.get(
                    name, 90.0 + index
                ),
            )
            for index, name in enumerate(FEATURES)
        ],
        "net_weights": [
            (
                f"{prefix}{layer}",
                shape,
                [rng.uniform(-0.1, 0.1) for _ in range(math.prod(shape))],
            )
            for layer, (in_features, out_features) in enumerate(
                [(600, 64), (64, 64), (64, 1)], 1
            )
            for prefix, shape in (
                ("w", [out_features, in_features]),
                ("b", [out_features]),
            )
        ],
    }
    tables["unadjusted_bars"] = _add_corporate_actions(
        random.Random(seed), tables["price_bars"]
    )
    for name, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(
            make_arrow_table(INPUT_TABLES[name], rows),
            table_path(str(output_dir), name),
        )
    return str(output_dir)


def _add_duplicates(rng: random.Random, rows: list) -> list:
    """Duplicate a sample of the rows, and add skew by repeating one row until it is about a third of the table."""
    return [*rows, *rng.sample(rows, len(rows) // 10), *[rows[0]] * (len(rows) // 2)]


def _generate_price_bars(rng: random.Random) -> list[dict]:
    def maybe_corrupt(value: float) -> float | None:
        return (
            rng.choice((None, math.nan, math.inf, -math.inf))
            if rng.random() < 0.02
            else value
        )

    rows = []
    for ticker, offset in {**UTC_OFFSET_MINUTES, "ONE": 0, "SHORT": 0}.items():
        price = rng.uniform(20, 80)
        for day in range(
            NUM_DAYS - {"ONE": 1, "SHORT": 45}.get(ticker, NUM_DAYS), NUM_DAYS
        ):
            if ticker != "FLAT" and not 60 < day < 95:
                price += rng.choice((-1.1, -0.3, 0, 0.7, 1.3))
            for _ in range(
                700
                if (ticker, day) == ("^IDX", 50)
                else rng.choice((0, 1, 1, 1, 1, 1, 1, 1, 2, 3))
            ):
                bar_time = START_TIME + dt.timedelta(
                    days=day,
                    minutes=-offset,
                    seconds=rng.choice((0, 0, 0, 0, 35_000.25)),
                )
                missing_close = ticker == "VOID" or (
                    ticker == "acme.ns" and (day < 4 or 100 < day < 108)
                )
                rows.append(
                    {
                        "ticker": ticker,
                        "bar_time": bar_time,
                        "utc_offset": offset,
                        "open": maybe_corrupt(rng.choice((0, price, price + 1))),
                        "high": maybe_corrupt(price + rng.uniform(-0.2, 2)),
                        "low": maybe_corrupt(price - rng.uniform(-0.2, 2)),
                        "close": (
                            None
                            if missing_close
                            else (
                                0.0
                                if (ticker, day) == ("BÖRSE", 120)
                                else maybe_corrupt(price)
                            )
                        ),
                        "volume": (
                            None
                            if rng.random() < 0.004
                            else rng.choice((0, 5, 2**33 + day))
                        ),
                        "dividends": maybe_corrupt(0.1),
                        "stock_splits": None,
                        "loaded_at": bar_time
                        + dt.timedelta(hours=rng.choice((1, 48, 49, 900))),
                        "arrival": day + rng.choice((*[0] * 30, 25)) + rng.random() / 2,
                    }
                )
    rows.sort(key=lambda row: row["arrival"])
    return [{**row, "bar_id": 3 * index - 500} for index, row in enumerate(rows)]


def _add_corporate_actions(rng: random.Random, bars: list[dict]) -> list[dict]:
    def sample_action(*values: float) -> float | None:
        return (
            rng.choice((*values, -2.0, math.nan, math.inf, None))
            if rng.random() < 0.1
            else 0.0
        )

    low_volume_bars = (
        {**bar, "volume": bar["volume"] and bar["volume"] % 1000} for bar in bars
    )
    return [
        {
            **bar,
            "stock_splits": sample_action(1, 2, 1.5, 0.1),
            "dividends": sample_action(0.3, 2.5, 900),
        }
        for bar in low_volume_bars
    ]


def _generate_quote_files(rng: random.Random) -> list[tuple]:
    def generate_field(column: str) -> str:
        if column == "Date":
            return rng.choice(TIMESTAMP_TEMPLATES).format(
                (START_TIME + dt.timedelta(days=rng.randrange(8))).date()
            )
        return rng.choice(
            ("ACME.NS", " ^IDX ", "NEW", "NEW", "")
            if column == "Ticker"
            else NUMERIC_STRINGS
        )

    contents = ["", "\n", HEADERS[0], f"\n{HEADERS[0]}\n"]
    for _ in range(30):
        header = rng.choice(HEADERS)
        lines = [
            ",".join(generate_field(name.strip()) for name in header.split(","))
            for _ in range(rng.randrange(25))
        ]
        lines += rng.sample(["", " ", header, "2025-09-01", "1," * 12], 2)
        rng.shuffle(lines)
        line_ending = rng.choice(("\n", "\r\n"))
        contents.append(
            line_ending.join([header, *lines]) + rng.choice(("", line_ending))
        )
    offsets = ("+0530", "-04", "+24", "+053", "+05:30")
    dates = ((START_TIME + dt.timedelta(days=i)).date() for i in range(60))
    contents.append(
        "Date,Close\n"
        + "\n".join(
            f"{date} 02:00:00{offsets[date.day % 5]},{date.day}" for date in dates
        )
    )
    file_names = ("quotes.csv", "_1.csv", "A_B_1.csv", "a_b_2.csv", "NEW_.csv")
    return [
        (index, file_names[index % len(file_names)], content)
        for index, content in enumerate(contents)
    ]


def _generate_text(rng: random.Random) -> str | None:
    if rng.random() < 0.15:
        return rng.choice((None, "", " ", "\n", '"', "\\", "NaN", " it is "))
    return " ".join(rng.choices(WORDS, k=rng.choice((1, 2, 3, 5, 8, 13))))


def _generate_timestamps(rng: random.Random) -> dict:
    created_at = START_TIME + dt.timedelta(
        days=rng.randrange(10, NUM_DAYS, 3), seconds=rng.choice((0, 0, 40_000, 86_399))
    )
    fetched_at = created_at + dt.timedelta(days=rng.choice((0, 1, 40)))
    return {
        "created_utc": int((created_at - dt.datetime(1970, 1, 1)).total_seconds()),
        "fetched_at": fetched_at,
    }


def _generate_posts(rng: random.Random) -> list[dict]:
    return [
        {
            "post_id": post_id,
            "channel": rng.choice(CHANNELS),
            "title": _generate_text(rng),
            "body": _generate_text(rng),
            "score": rng.choice((None, -3, 2**40)),
            "num_comments": rng.choice((None, 0, 7)),
            "url": rng.choice((None, "", "https://forum.example/a,b")),
            **_generate_timestamps(rng),
        }
        for post_id in range(150)
    ]


def _generate_comments(rng: random.Random) -> list[dict]:
    rows = [
        {
            "comment_id": comment_id,
            "post_id": 0 if comment_id % 3 == 0 else rng.randrange(20, 160),
            "parent_id": rng.choice((None, None, None, 1)),
            "list_pos": rng.randrange(-5, 40),
            "body": _generate_text(rng),
            **_generate_timestamps(rng),
        }
        for comment_id in range(1, 900)
    ]
    return [
        {
            **rows[0],
            "comment_id": 0,
            "parent_id": None,
            "body": "gain " * 510 + "loss " * 400,
        },
        *rows,
    ]
