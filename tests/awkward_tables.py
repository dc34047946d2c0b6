"""Small edge-case tables with nulls, duplicates, ties, boundary values and malformed lines.

All data is synthetic, including the deliberately corrupted text.
"""

import math
from datetime import date, datetime

from tests.support import make_document_line


def make_trip(medallion="T1", hack_license="D1", **overrides):
    """Build a trip whose defaults pass every filter, then apply ``overrides``."""
    return {
        "medallion": medallion,
        "hack_license": hack_license,
        "pickup_datetime": datetime(2023, 3, 31, 23, 59, 59),
        "trip_secs": "600",
        "trip_distance": "4.0",
        "payment_type": "CSH",
        "fare_amount": "12.50",
        "surcharge": "0.50",
        "tolls_amount": "5.75",
        "total_amount": "19.25",
        **overrides,
    }


def make_wine(sample_id, split, label, **overrides):
    """Build a fully populated wine sample whose alcohol value depends on its label."""
    return {
        "sample_id": sample_id,
        "split_name": split,
        "fixed_acidity": 7.0 + sample_id % 3,
        "volatile_acidity": 0.3,
        "citric_acid": 0.0,
        "residual_sugar": 2.0 + sample_id % 5,
        "chlorides": 0.05,
        "free_sulfur_dioxide": 30.0,
        "total_sulfur_dioxide": 100.0,
        "density": 0.995,
        "ph": 3.2,
        "sulphates": 0.5,
        "alcohol": 12.5 if label == 1 else 9.5,
        "red": sample_id % 2,
        "label": label,
        **overrides,
    }


NUMERIC_EDGE_CASES = [
    " 7.50 ",
    "+.5",
    "1.2e+01",
    "7.",
    "NaN",
    "Infinity",
    "N/A",
    "$7.50",
    "",
    None,
    "7d",
]
NUMERIC_EDGE_CASES += ["0x1p3", "1e999", "7\n", "\t7", "٧", "-7", "0"]

TAXI_TRIPS = [
    make_trip(),
    make_trip(),
    make_trip(
        trip_distance="9", fare_amount="25", pickup_datetime=datetime(2023, 4, 1)
    ),
    make_trip("T2", "D2", pickup_datetime=datetime(2023, 9, 24, 2, 30, 0, 123456)),
    make_trip("t1", "D1 ", trip_distance="50", fare_amount="200", trip_secs="3600"),
    make_trip(
        "T3",
        "D3",
        trip_distance="1",
        fare_amount="3",
        trip_secs="120",
        tolls_amount="3",
    ),
    make_trip("T3", "D4", trip_distance="75", fare_amount="180", pickup_datetime=None),
    make_trip("T3", None, tolls_amount="2.99"),
    make_trip(None, "D5", trip_distance="7", pickup_datetime=None, tip_amount=math.nan),
    make_trip("", 'a,"b"\\', total_amount="1e6"),
    make_trip("\U0001f695", "￮", trip_secs="61"),
    make_trip("line\nbreak", "\U0001f695", trip_secs="61"),
    make_trip(trip_secs="60"),
    make_trip(trip_distance="0.10"),
    *(make_trip("T4", "D6", fare_amount=text) for text in NUMERIC_EDGE_CASES),
    *(
        make_trip("T5", "D7", surcharge=text, trip_distance="6")
        for text in NUMERIC_EDGE_CASES
    ),
    *(make_trip("T6", "D8", total_amount=text) for text in NUMERIC_EDGE_CASES),
    *(make_trip(f"tie{i}", f"tie{i}") for i in range(12)),
    {"medallion": "cut short"},
    {},
]

MALFORMED_LINES = [
    None,
    "",
    "no tag at all",
    '<doc id="9" href="x">wrong mark</doc>',
    '<doc id="9" url="x',
    '<doc id="9" url="x">12345',
    '"> " url= id="marks out of order',
]

EDGE_CASE_TEXTS = [
    "",
    "   ",
    "12345 -- 678",
    "  The  cat,\tDon't x2y IT'S the, \x0b end \r\n",
    "\N{KELVIN SIGN}elvin İstanbul ΟΔΟΣ café\N{NO-BREAK SPACE}noir",
    '"> <b>markup</b> \U0001f642\N{LINE SEPARATOR}',
]

WIKI_LINES = [
    make_document_line(1, "Sport basketball soccer the"),
    make_document_line(1, "Sport basketball soccer the"),
    make_document_line(2, "The capital city of Australia"),
    make_document_line(10, "The capital city of Australia"),
    make_document_line(3, "the city scored many goals last year"),
    make_document_line(3, "the revised page on volleyball"),
    make_document_line(4, "the city of sport"),
    make_document_line(5, "forgotten words"),
    make_document_line(5, "1984"),
    make_document_line("", "the nameless city"),
    '"> x id="6" url=">the cut closing tag\U0001f642\U0001f642',
    *(make_document_line(20 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS)),
    *(make_document_line(f"copy{i}", "the soccer city") for i in range(14)),
    *MALFORMED_LINES,
]

CATEGORY_LINES = [
    '"1","Sports"',
    '"1","Sports"',
    '"2","Towns, old"',
    '"2","Say ""no"""',
    "3,sports,extra",
    '"3","back\\"',
    '"10"," Padded "',
    '" 4","Sports"',
    '"404","Unknown page"',
    *(f'"copy1","Tie {i}"' for i in range(12)),
    None,
    "",
    '"7"',
    '"7",""',
    '"7","unclosed',
    '"7","closed"early',
    '7,bare"quote',
    ",empty",
]

CORPUS_LINES = [
    ("train", make_document_line("AU1", "The applicant appealed and the court ruled")),
    ("train", make_document_line("AU1", "The applicant appealed and the court ruled")),
    ("train", make_document_line("AU2", "court costs in appeal")),
    ("train", make_document_line("XAU3", "the court sat")),
    ("train", make_document_line("au4", "a car in the city")),
    ("train", make_document_line(5, "protein and car")),
    ("train", make_document_line(5, "city car")),
    ("test", make_document_line("AU1", "court applicant")),
    ("test", make_document_line(6, "car city")),
    ("test", make_document_line(6, "car court")),
    ("test", make_document_line(7, "wholly unseen vocabulary")),
    ("held back", make_document_line(8, "court car")),
    *(
        ("train", make_document_line(20 + i, text))
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ),
    *(
        ("test", make_document_line(30 + i, text))
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ),
    *((split, line) for split in ("train", "test") for line in MALFORMED_LINES),
]

LARGEST_ID = 2**63 - 1
DAY = date(2023, 1, 2)

EDGE_CASE_TABLES = {
    "taxi_trips": TAXI_TRIPS,
    "wiki_lines": list(enumerate(WIKI_LINES)),
    "category_lines": list(enumerate(CATEGORY_LINES)),
    "corpus_lines": [(line_no, *line) for line_no, line in enumerate(CORPUS_LINES)],
    "documents": [
        (1, "red fox"),
        (2, "red fox"),
        (3, None),
        (4, "Red hen"),
        (10, "red fox"),
    ],
    "benchmark": [(1, "fox and hen"), (2, None), (3, "123"), (4, "wolf")],
    "post_creators": [
        (1, 1),
        (2, 2),
        (3, None),
        (4, 1),
        (5, 3),
        (LARGEST_ID, -LARGEST_ID),
    ],
    "comment_creators": [(1, 14), (2, None), (3, 1), (4, LARGEST_ID)],
    "comment_replies": [(1, 2), (2, 3), (3, 1), (99, 3), (98, 404)],
    "person_likes": [
        *((person_id, 1) for person_id in range(1, 14)),
        *((person_id, 2) for person_id in range(2, 14)),
        *((person_id, 3) for person_id in range(1, 13)),
        *((person_id, 404) for person_id in range(5, 25)),
        *((person_id, 405) for person_id in range(100, 120)),
        (1, 1, datetime(2023, 1, 1)),
    ],
    "person_knows": [
        (1, 2),
        (1, 2),
        (2, 1),
        (2, 3),
        (3, 3),
        (3, 4),
        (4, LARGEST_ID),
        (8, 9),
    ],
    "flights": [
        (DAY, 1, "AA", "0012", "T,1", "LAX", "HUB", 5, 10, 2500, 0),
        (DAY, 1, "AA", "0012", "T,1", "LAX", "HUB", 5, 10, 2500, 0),
        (DAY, 1, "aa", "", 'T"2"', "HUB", "JFK", 905, 20, 2499, 1),
        (DAY, 2, "AA ", " 7", "T\\3", "LAX", "JFK", 905, -30, 3000, 1),
        (DAY, 2, "BB", "8", "T\n4", "JFK", "JFK", 905, 20, 3000, None),
        (DAY, 2, "CC", "9", None, "LAX", "LAX", None, None, None, 0),
        (None, 3, None, None, None, "LAX", None, None, 99, 4000, 0),
        (DAY, None, "DD", "1", None, None, "JFK", 1, 99, 4000, 1),
        (DAY, 3, "EE", "1", None, "lax", "10423", 1, 20, 4000, 0),
        {},
    ],
    "wines": [
        *(make_wine(i, "train", int(i % 4 == 0)) for i in range(16)),
        *(make_wine(i, "test", int(i % 3 == 0)) for i in range(20, 26)),
        make_wine(30, "train", None),
        make_wine(31, "train", 2),
        make_wine(32, "train", 1, density=math.nan),
        make_wine(33, "test", 0, red=None),
        make_wine(34, "test", 1, alcohol=math.inf),
        make_wine(35, "test", None),
    ],
    "plan_prices": [
        *(
            (f"m{n}", "Land", 3 * n + n % 4, 2 * n, n + n % 4, 2 + n / 4)
            for n in range(30)
        ),
        ("comma", 'Ünter, "Upper"', 30, 20, 10, 99.0, 1.5, 2.5),
        ("nulls", None, None, 20, 10, 5.0),
        ("nan", "", 30, 20, 10, math.nan),
        ("blank",),
    ],
}
