"""A small fund dataset of edge cases. All data, including the malformed text, is synthetic."""

import math
import random
from datetime import date, timedelta

from tests.builders import LEDGER_HEADER, make_raw_line_rows, make_profile, record
from tidebook.periods import to_compact_date
from tidebook.sources.schemas import RECORD_COLUMNS, TENOR_COLUMNS, YIELD_COLUMN

SKEWED_USER_ID = 7
_FIRST_DAY = date(2013, 5, 20)
_DAYS = [_FIRST_DAY + timedelta(offset) for offset in range(520)]
_BAD_DATES = [
    None,
    "",
    "201408",
    "20140832",
    "20140229",
    "20141301",
    "00000000",
    "2014-08-15",
    " 20140815",
    "2014081 ",
    "+2014081",
    "-2014081",
    "20140815\n",
    "201408150",
    "２０１４０８１５",
]
_MEMOS = [
    "",
    " ",
    "null",
    "a,b",
    '"',
    '""',
    'say "hi"',
    "back\\",
    '\\"',
    "two\nlines",
    "cr\r\nlf",
    "转入 🌱",
]
_BAD_NUMBERS = [
    "N/A",
    "12.5",
    "-0.75",
    ".5",
    "7.",
    " 42 ",
    "+8",
    " ",
    "1e3",
    "NaN",
    "\t5",
    '"1,200"',
    '""',
]


def _generate_ledger_rows(rng: random.Random) -> list[dict]:
    def maybe_null(value: object) -> object:
        return None if rng.random() < 0.03 else value

    rows = []
    for _ in range(3000):
        user_id = (
            SKEWED_USER_ID
            if rng.random() < 1 / 3
            else rng.choice([*range(1, 30), 2**40])
        )
        day = rng.choice(_DAYS if rng.random() < 0.5 else _DAYS[400:500])
        loaded_at = f"{day + timedelta(rng.choice([0, 1, 1, 1, 9, 40]))} {rng.choice(['00:00', '23:59'])}"
        prev_balance, purchase, redeem = (
            rng.choice([0, 500, rng.randint(-900, 90_000)]) for _ in range(3)
        )
        values = [
            user_id,
            to_compact_date(day),
            prev_balance + purchase - redeem + (rng.random() < 0.05),
            purchase,
            redeem,
        ]
        memo = rng.choice(_MEMOS) if rng.random() < 0.1 else None
        rows.append(
            record(
                *map(maybe_null, values),
                loaded_at,
                prev_balance=prev_balance,
                memo=memo,
            )
        )
    rows += [dict(row) for row in rng.sample(rows, 100)]
    rows += [
        row | {"loaded_at": row["loaded_at"] + timedelta(50)}
        for row in rng.sample(rows, 100)
    ]
    rows += [
        record(SKEWED_USER_ID, "20140812", 9, 4, 1, "2014-08-13 00:00", prev_balance=6)
    ] * 250
    rows += [record(3, bad_date, 5, 5, 5) for bad_date in _BAD_DATES]
    rows += [record(user_id, "20140301", user_id) for user_id in (1, 2, 2, 9, 29)]
    rows += [record(user_id, "20140820", 10, 3_000_000_000, 0) for user_id in (31, 35)]
    rows += [
        record(32, "20140820", None, None, 4),
        record(33, "20140301", None, None, None),
    ]
    return rows


def _generate_profile_rows(rng: random.Random) -> list[dict]:
    constellations = [
        "leo",
        "leo",
        "aries",
        "aries",
        "Leo",
        " leo",
        "",
        None,
        "￮",
        "🌱",
    ]
    cities = [100, 100, 200, None]
    user_ids = [*range(1, 27), 2**40, 99]
    rows = [
        make_profile(
            user_id,
            cities[user_id % 4],
            rng.choice(["0", "0", "1", "1", "U", None]),
            rng.choice(constellations),
        )
        for user_id in user_ids
        if user_id != SKEWED_USER_ID
    ]
    unique_city_profiles = [make_profile(32, 400), make_profile(33, 500)]
    return [
        *rows,
        make_profile(SKEWED_USER_ID, 300),
        make_profile(31, 100),
        make_profile(35, 100),
        *unique_city_profiles,
    ]


def _generate_rate_rows(
    rng: random.Random, days: list[date], columns: tuple[str, ...]
) -> list[dict]:
    def generate_rate() -> float | None:
        return (
            rng.choice([None, math.nan])
            if rng.random() < 0.02
            else round(rng.uniform(1, 5), 4)
        )

    dates = [to_compact_date(day) for day in days if rng.random() > 0.03] + [
        "20140832",
        "2014-08-15",
    ]
    return [
        {"mfd_date": date_str, **{name: generate_rate() for name in columns}}
        for date_str in dates
    ]


def _generate_ledger_files(rng: random.Random) -> dict[str, list[str]]:
    def generate_line(columns: tuple[str, ...]) -> str:
        day = rng.choice(
            [
                "20140301",
                f"201408{rng.randint(1, 33):02d}",
                f"201408{rng.randint(1, 9):02d}",
            ]
        )
        fields = {
            name: str(rng.choice([0, 50, rng.randint(-99, 9999)])) for name in columns
        }
        fields["user_id"] = str(rng.choice([SKEWED_USER_ID, rng.randint(1, 25)]))
        fields["report_date"] = day
        fields["memo"] = rng.choice(
            ["", " x ", '"a,b"', '"say ""hi"""', "back\\", '""""', "20140301"]
        )
        if rng.random() < 0.25:
            fields[rng.choice(columns)] = rng.choice(["", *_BAD_NUMBERS])
        values = [fields[name] for name in columns]
        if rng.random() < 0.05:
            values = [value if '"' in value else f'"{value}"' for value in values]
        return ",".join(
            rng.choice([values] * 20 + [values[:2], values[:6], [*values, "stray"]])
        )

    def generate_file(columns: tuple[str, ...], header: str, n_lines: int) -> list[str]:
        body = [generate_line(columns) for _ in range(n_lines)] + [
            header,
            "",
            "# end of export",
            LEDGER_HEADER,
        ]
        rng.shuffle(body)
        return [header, *body, *body[:3]]

    truncated_columns = RECORD_COLUMNS[:-1]
    reversed_columns = RECORD_COLUMNS[::-1]
    data_as_header = "5,20140805,1,1,70,0,0,0,30"
    return {
        "a.csv": generate_file(RECORD_COLUMNS, LEDGER_HEADER, 400),
        "b.csv": generate_file(
            truncated_columns, ",".join(truncated_columns).title(), 150
        ),
        "c.csv": generate_file(
            reversed_columns,
            ",".join(f'"{name.upper()}"' for name in reversed_columns),
            150,
        ),
        "d.csv": [data_as_header, "5,20140806,1,1,2,0,0,0,3", data_as_header],
        "e.csv": [LEDGER_HEADER],
        "f.csv": [
            "user_id,report_date",
            f"{2**63},20140801",
            f"{2**63 - 1},20140801",
            data_as_header,
        ],
    }


_PROFILE_FILES = {
    "p1.csv": [
        "user_id,sex,city,constellation",
        *[
            f"{user_id},{user_id % 2},{100 * (1 + user_id % 3)},leo"
            for user_id in range(1, 20)
        ],
        "7,1,200,leo",
        '20,,,"cusp, aries"',
        "21,1,unknown,leo",
        f"22,1,{2**31},leo",
        " +23 ,U, 100 , leo",
        ",1,100,leo",
        "u24,1,100,leo",
        "24,1,100",
        "32,1,400,leo",
        "",
        "user_id,sex,city,constellation",
    ],
    "p2.csv": [
        "CITY,USER_ID,CONSTELLATION,SEX",
        "300,7,virgo,0",
        "100,500,,",
        "200,500,leo,1",
        "1,2,3,4,5",
    ],
}
_RATE_FILES = {
    "yields_1.csv": [
        "mfd_date,mfd_daily_yield",
        "20130101,1.5",
        "20140801,",
        "20140802,n/a",
        "20140803",
    ],
    "yields_2.csv": [
        "MFD_DAILY_YIELD,MFD_DATE",
        " -1.25 ,20130101",
        "2,2014-08-04",
        "NaN,20140805",
        "",
    ],
    "rates_1.csv": [
        ",".join(["mfd_date", *TENOR_COLUMNS]).title(),
        "20140804,1,2,3,4,5,6,7,8",
        "20140804,1,2,3,4,5,6,7,",
        "20150101,1,2,3,4,5,6,7,8",
        "20140805,1,2,3,4,5,6,7,x",
    ],
    "other_1.csv": ["mfd_date,mfd_daily_yield", "20120101,9"],
}


def generate_tables(seed: int = 2014) -> dict[str, list[dict]]:
    """Generate rows for all seven tables. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    return {
        "ledger": _generate_ledger_rows(rng),
        "user_profiles": _generate_profile_rows(rng),
        "fund_yields": _generate_rate_rows(rng, _DAYS[10:-10], (YIELD_COLUMN,)),
        "bank_rates": _generate_rate_rows(
            rng, [day for day in _DAYS[20:-15] if day.weekday() < 5], TENOR_COLUMNS
        ),
        "ledger_lines": make_raw_line_rows(_generate_ledger_files(rng)),
        "profile_lines": make_raw_line_rows(_PROFILE_FILES),
        "rate_lines": make_raw_line_rows(_RATE_FILES),
    }
