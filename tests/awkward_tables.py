"""A small test dataset with a high proportion of edge cases.

All of the data is synthetic, and much of it is deliberately malformed.
"""

import random
from datetime import date, datetime, timedelta

from linemill.layouts.football import PLAYER_FIELDS
from tests.support import build_comment_xml, player, write_tables, build_xml_row

COMBINING_ACUTE = "\N{COMBINING ACUTE ACCENT}"
BOM = "\N{BYTE ORDER MARK}"
LINE_SEPARATOR = "\N{LINE SEPARATOR}"

DELIVERY_DATES = [date(2023, month, 1) for month in (2, 3, 7, 8, 10, 11, 12)] + [
    date(2024, 1, 1)
]

EDGE_CASE_IDS = [
    "",
    "007",
    "7 ",
    "10",
    "2",
    "a\tb",
    "\\N",
    "ｚ",
    "🙂",
    "é",
    "x=",
    BOM + "1",
    "\x00",
]
EDGE_CASE_INTS = [
    "",
    "+5",
    "-3",
    "-0",
    " 5",
    "5.0",
    "2147483647",
    "2147483648",
    "0" * 70 + "9",
    "٣",
    "x",
]
EDGE_CASE_NUMBERS = ["", "0", "007.50", "1.", ".5", "-1", "1e3", "NaN", "\\N", " 2"]
EDGE_CASE_TIMESTAMPS = [
    "",
    "junk",
    "0000-01-01T00:00:00.000",
    "0001-01-01T00:00:00.000",
    "1582-10-10T12:00:00.000",
    "1969-12-31T23:59:59.999",
    "9999-12-31T23:59:59.999",
    "2023-02-29T10:00:00.000",
    "2024-02-29T10:00:00.000",
    "2023-13-01T10:00:00.000",
    "2023-01-01T24:00:00.000",
    "2023-01-01T23:59:60.000",
    "2023-03-12T02:30:00.000",
    "2023-01-01 10:00:00.000",
    "2023-01-01T10:00:00.000Z",
    "2023-01-01T10:00:00",
]
EDGE_CASE_DUMP_LINES = [
    "",
    "   ",
    '<?xml version="1.0" encoding="utf-8"?>',
    "<comments>",
    "<row />",
    '<row Id="1" CreationDate="2023-01-05T08:30:00.000" UserId="3',
    '<row UserId="1" CreationDate="2023-01-05T08:30:00.000" UserId="2" Id="4" Id=""/>',
    '<row Text="ends in UserId=" Id="5" CreationDate="2023-01-05T08:30:00.000" />',
    '<row Text="a "quoted" word" UserId="3" CreationDate="2023-01-05T08:30:00.000" Id="6"/>',
    '<row EditorUserId="9" CreationDate="2023-01-05T08:30:00.000" Version="1" />',
    '<row UserId="3" CreationDate="2023-01-05T08:30:00.000" version="" />',
    'UserId="4"CreationDate="2023-01-05T08:30:00.000"Id="7"\tPostId="1"\x0bScore="2"',
    'x=UserId="5" ="CreationDate="no" ==CreationDate="2023-01-05T08:30:00.000"',
    f'<row Text="a{LINE_SEPARATOR}b" UserId="3" CreationDate="2023-01-06T08:30:00.000" Id="8" />',
    "x" * 20_000,
]

COUNTRIES = [
    "Alba",
    "Kestria",
    "Lumia",
    "Zeta Isles",
    "Ten",
    "Delta",
    "Nowhere",
    "Éire",
    "A",
]
EDGE_CASE_COUNTRIES = [
    *(
        "",
        " ",
        "alba",
        " Alba",
        "Alba ",
        "Albá",
        "Alb",
        "Aalba",
        "Laba",
        "Lumi🙂",
        "B",
        "\\N",
    ),
    *(
        '"Alba"',
        "Al\tba",
        f"Alba{LINE_SEPARATOR}",
        "Straße",
        "STRASSE",
        "Kestri",
        "Alda",
        "*",
    ),
]
CHAMPION_LINES = [
    *(
        BOM + "Alba,1",
        "Alba,3",
        "Alba,5",
        "Alba,x",
        "Alca,1",
        "Kestria,+2,extra",
        "Lumia,",
    ),
    *(
        "Ten,10",
        "Zeta Isles",
        "Delta,1",
        "Delta,1",
        "Éire,1",
        "Silent,-4",
        "",
        ",2",
        "\\N,1",
    ),
    *(
        "Straße,02",
        "A,2147483648",
        "Al\tba,1",
        '"Alba",\\N',
        "X win: 1 times,7",
        "#Comment, 5",
    ),
]

WORDS = [
    "bus",
    "Car",
    " bus ",
    "red car",
    "straße",
    "STRASSE",
    "ｚ",
    "🙂",
    "é",
    "e" + COMBINING_ACUTE,
]
EDGE_CASE_WORDS = [
    "",
    " ",
    "\tbus\x01",
    "a\tb",
    '"q"',
    "\\N",
    "\xa0bus",
    "1\t2",
    BOM + "x",
    "ς",
    "a\0b",
]


def write_edge_case_tables(folder):
    rng = random.Random(20)
    archive_lines = _generate_player_lines(rng)
    return write_tables(
        folder,
        comment_lines=_assign_delivery_dates(rng, _generate_comment_lines(rng)),
        user_lines=_assign_delivery_dates(rng, _generate_user_lines(rng)),
        player_lines=_assign_delivery_dates(rng, _generate_player_lines(rng)),
        champion_lines=_assign_delivery_dates(rng, CHAMPION_LINES),
        token_lines=_assign_delivery_dates(rng, _generate_token_lines(rng)),
        player_archive=[
            _generate_archive_row(rng, *row)
            for row in enumerate(archive_lines, start=-20)
        ],
        customer=[
            {
                "c_custkey": key,
                "c_nationkey": rng.choice([None, 10, 3]),
                "c_acctbal": balance,
            }
            for key, balance in enumerate(
                [9000.0, 9000.01, None, float("nan"), 1e6, 9500.0] * 3
            )
        ],
        orders=[
            {
                "o_orderkey": key,
                "o_custkey": rng.choice([None, 99, *range(12)]),
                "o_orderpriority": rng.choice(
                    ["1-URGENT", "1-URGENT", "1-urgent", None]
                ),
            }
            for key in range(80)
        ],
    )


def _maybe_edge_case(rng, normal_value, edge_cases):
    return normal_value if rng.random() < 0.8 else rng.choice(edge_cases)


def _assign_delivery_dates(rng, lines):
    """Duplicate 10% of the lines to simulate redelivery, and give each a random delivery date."""
    return [
        (rng.choice(DELIVERY_DATES), line)
        for line in lines + rng.sample(lines, len(lines) // 10)
    ]


def _random_timestamp(rng):
    """Generate a timestamp. Values often tie or fall exactly 30 minutes or one week apart."""
    timestamp = datetime(2023, rng.choice([1, 6, 9, 10]), 17, 23) + timedelta(
        days=rng.choice([0, 0, 7]),
        minutes=30 * rng.randrange(5),
        milliseconds=rng.choice([0, 0, 1]),
    )
    return _maybe_edge_case(
        rng, timestamp.isoformat(timespec="milliseconds"), [None, *EDGE_CASE_TIMESTAMPS]
    )


def _generate_comment_lines(rng):
    rows = []
    for _ in range(500):
        user_id = rng.choice([7, rng.randrange(40), rng.randrange(40)])
        rows.append(
            build_xml_row(
                Id=_maybe_edge_case(
                    rng,
                    3_000_000_000 + rng.randrange(300),
                    [None, "9" * 19, *EDGE_CASE_IDS],
                ),
                PostId=_maybe_edge_case(rng, rng.randrange(30), [None, *EDGE_CASE_IDS]),
                Score=_maybe_edge_case(rng, rng.randrange(9), [None, *EDGE_CASE_INTS]),
                Text=rng.choice(
                    [None, "", "a &amp; b", "version=2", "$1 \\ 🙂", "long " * 40]
                ),
                CreationDate=_random_timestamp(rng),
                UserId=_maybe_edge_case(rng, user_id, [None, *EDGE_CASE_IDS]),
            )
        )
    chained_rows = [
        build_xml_row(
            PostId=f"c{(n + 1) // 2}",
            UserId=f"c{n // 2}",
            CreationDate=_random_timestamp(rng),
        )
        for n in range(40)
    ]
    padded_id_rows = [
        build_comment_xml(f"{padding}{user_id}")
        for padding in ("0", " 00")
        for user_id in range(12)
    ]
    return [
        BOM + 'UserId="1" CreationDate=""',
        *rows,
        *chained_rows,
        *padded_id_rows,
        *EDGE_CASE_DUMP_LINES,
    ]


def _generate_user_lines(rng):
    rows = [
        build_xml_row(
            Id=_maybe_edge_case(rng, rng.randrange(5, 60), [None, *EDGE_CASE_IDS]),
            Reputation=_maybe_edge_case(
                rng, rng.choice([1, 5, 999, 1000, 5000]), [None, *EDGE_CASE_INTS]
            ),
            CreationDate=_random_timestamp(rng),
            Location=_maybe_edge_case(rng, rng.choice(COUNTRIES), [None, "", "alba"]),
        )
        for _ in range(120)
    ]
    return rows + EDGE_CASE_DUMP_LINES


def _generate_player_lines(rng):
    rows = [
        player(
            _maybe_edge_case(rng, rng.choice(COUNTRIES), EDGE_CASE_COUNTRIES),
            player_name=_maybe_edge_case(
                rng, f"P{rng.randrange(12)}", ["", '"Doe, J"', "#1", "ｚ", "🙂"]
            ),
            club=_maybe_edge_case(
                rng, f"Club {rng.randrange(5)}", ["", " pad ", '""', 'a"b\\', "\\N"]
            ),
            age=_maybe_edge_case(rng, rng.randrange(17, 38), EDGE_CASE_INTS),
            field_position=rng.choice(["GK", "CB", "", "*"]),
            market_value=_maybe_edge_case(
                rng, rng.randrange(1, 40) / 4, EDGE_CASE_NUMBERS
            ),
            page_views=rng.randrange(5000),
            fpl_sel=rng.choice(["2.30%", "7%", "2.3", "%", "1%%"]),
            fpl_points=rng.randrange(200),
            club_id=_maybe_edge_case(
                rng, rng.randrange(5), ["", "05", str(2**63 - 1), str(2**63)]
            ),
        )
        for _ in range(400)
    ]
    malformed_rows = [
        "",
        " ",
        "," * 10,
        "," * 11,
        "," * 11 + "Alba",
        "a;b;c",
        player("Alba") + ",more,more",
    ]
    return [BOM + ",".join(PLAYER_FIELDS), *rows, *malformed_rows]


def _generate_archive_row(rng, row_id, line):
    fields = zip(PLAYER_FIELDS, line.split(","))
    return {"row_id": row_id} | {
        name: value for name, value in fields if rng.random() > 0.03
    }


def _generate_token_lines(rng):
    rows = [
        ",".join(
            _maybe_edge_case(rng, rng.choice(WORDS), EDGE_CASE_WORDS)
            for _ in range(rng.randrange(8))
        )
        for _ in range(300)
    ]
    long_rows = [
        ",".join(["bus", *(f"w{n}" for n in range(start, start + 300))])
        for start in (0, 290)
    ]
    return [
        BOM + "first",
        *rows,
        *long_rows,
        "",
        ",,,",
        "a,,b,,",
        ",a",
        "a, ",
        "w0,w1,w295,w500",
    ]
