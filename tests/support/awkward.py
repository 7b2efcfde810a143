"""Small input tables covering the edge cases that the jobs must handle.

All rows are synthetic, and the malformed lines and strings are intentional.
"""

import random
from datetime import date, datetime, timedelta

from tests.support.tables import number_lines

LARGE_ID = 2**40

EDGE_CASE_MOVIES = [
    (1, 2003, "Alpha"),
    (2, None, "Beta"),
    (3, 1999, "Good, Bad, Odd"),
    (4, 2001, "Café À LA Crème"),
    (5, 1966, "Echo"),
    (6, 1989, "Echo"),
    (7, 2002, "Saga - Part Two"),
    (8, 1989, "Echo"),
    (9, 1989, "echo"),
    (10, None, "Echo - 1989"),
    (11, 2000, '100% "Pure" _ & + * ~ \\'),
    (12, 2000, "Trailing  spaces  "),
    (13, None, "X"),
    (14, 1950, "Long " * 70 + "ending"),
    (15, None, ""),
    (-16, 2004, "Negative id"),
    (LARGE_ID + 17, 2005, "Wide id"),
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "NULL",
    '"',
    '""',
    '"quoted"',
    'a,"b",\\',
    "back\\\\slash\\",
    "line\nfeed",
    "carriage\rreturn",
    "both\r\nkinds\r",
    "\n",
    " padded ",
    "#comment",
    "🎬 emoji",
    "long " * 3000,
]

MALFORMED_RATINGS = [
    "",
    "7,3",
    "7,3,",
    ",3,2005-08-01",
    " 7,3,2005-08-01",
    "7,3 ,2005-08-01",
    "7,3,2005-08-01 ",
    "7,3,2005-08-01\x85",
    "7,4.0,2005-08-01",
    "7,3,2005/08/01",
    "7,3,2005-02-30",
    "7,3,0000-08-01",
    "7,3,12005-08-01",
    "7,3,2005-08",
    "7,3,2005-08-01T10",
    '"7",3,2005-08-01',
    "\x007\x00,3,2005-08-01",
    "٧,3,2005-08-01",
    "7,2147483648,2005-08-01",
    "9223372036854775808,3,2005-08-01",
    "7,3,2005-08-017,3,2005-08-01",
    "," * 30_000,
]

EDGE_CASE_RATINGS = [
    "+7,-3,2005-8-1",
    "-7,+9,2005-12-31",
    "0000000000000000000007,03,2005-07-01",
    "9223372036854775807,2147483647,2005-06-30",
    "7,3,0001-01-01",
    "7,3,1582-10-10",
    "7,3,9999-12-31",
]

CATALOG_LINES = [
    b"1,2003,Alpha",
    b"2,1999,Beta",
    b"3,NULL,Good, Bad, Odd",
    b"4,2001,Caf\xe9 \xc0 LA Cr\xe8me",
    b'500,1990,"Quoted, with ""inner"" quotes"',
    b'501,1990,"Unclosed',
    b'502,1990,"',
    b'503,1990,""',
    b"504,199,Short year",
    b"505,,Control \x00\x01\x85\xff bytes\x85",
    b"506,1990,",
    b"507,1990",
    b"",
    b"-508,1990,Signed id",
    b"1234567890123456789,1990,Too wide",
    b"000509,0999, padded ",
    b"500,1991,Corrected",
]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    movies = EDGE_CASE_MOVIES + [
        (n, 1900 + n % 100, f"Film {n}") for n in range(100, 260)
    ]
    items = [movie[0] for movie in movies[:-5]] + [900, 901]
    users = [-3, 0, 5, LARGE_ID + 1, *range(20, 70)]
    labels = [
        title if year is None else f"{title} - {year}" for _, year, title in movies
    ]
    return {
        "movies": movies,
        "ratings": _make_ratings(rng, users, items),
        "rating_block_lines": _make_block_lines(rng, users, items),
        "rating_csv_lines": _make_csv_lines(rng, users, items),
        "catalog_lines": number_lines("b.csv", CATALOG_LINES)
        + number_lines("B.csv", [b"500,1800,Early"]),
        "submissions": _make_submissions(rng, labels),
        "search_terms": _make_search_terms(labels),
        "metadata_cache": _make_cache_rows(rng, labels),
        "search_hits": _make_hits(rng, movies),
        "served_recs": [
            (user, item, rng.choice([-1.0, 0.0, 2.25, 2.5, 3.0, 4.5, 7.0]))
            for user in [*users[:40], 9999]
            for item in rng.sample([*items, 902], rng.choice([1, 12, 150]))
        ],
        "prior_user_factors": _make_vectors(rng, [*users[:45], 9999]),
        "prior_item_factors": _make_vectors(rng, [*items[:-20], 259, 903]),
    }


def _random_date(rng: random.Random) -> date:
    boundary_dates = [
        date(2005, 6, 30),
        date(2005, 9, 30),
        date(2005, 11, 15),
        date(2005, 11, 16),
    ]
    uniform_date = date(2005, 6, 1) + timedelta(days=rng.randrange(225))
    return rng.choice(boundary_dates) if rng.random() < 0.1 else uniform_date


def _make_ratings(
    rng: random.Random, users: list[int], items: list[int]
) -> list[tuple]:
    rows = [
        (rng.choice(users), rng.randint(0, 6), _random_date(rng), rng.choice(items))
        for _ in range(2500)
    ]
    early, late = date(2005, 8, 1), date(2005, 12, 1)
    rows += [(5, 4, early, item) for item in items[4:]] + [
        (5, 5, late, item) for item in items[:3]
    ]
    rows += [(20, 5, early, 1)] * 700 + [(21, 1, late, 1)] * 500
    rows += [
        (700, 5, late, 1),
        (701, 4, early, 700),
        (702, 2, early, 700),
        (701, 1, late, 701),
    ]
    rows += [
        (None, 5, early, 1),
        (LARGE_ID + 9, None, early, 259),
        (5, 5, None, 2),
        (5, 5, late, None),
    ]
    rng.shuffle(rows)
    return rows


def _make_block_lines(
    rng: random.Random, users: list[int], items: list[int]
) -> list[tuple]:
    def make_valid_lines(n: int) -> list[str]:
        return [
            f"{rng.choice(users)},{rng.randint(1, 5)},{_random_date(rng)}"
            for _ in range(n)
        ]

    first_file = [
        *make_valid_lines(2),
        "1:",
        *MALFORMED_RATINGS,
        *EDGE_CASE_RATINGS,
        "2:",
        "3:",
        *make_valid_lines(300),
    ]
    for header in [
        ":",
        "4::",
        "id 4:",
        "4: ",
        "4:5",
        "7,3,2005-08-01 10:30",
        "+5:",
        "006:",
        "1:",
    ]:
        first_file += [header, *make_valid_lines(3)]
    second_file = (
        make_valid_lines(3)
        + [line for item in items[:60] for line in [f"{item}:", *make_valid_lines(12)]]
        + ["9:"]
    )
    rows = number_lines("combined_data_1.txt", first_file) + number_lines(
        "combined_data_2 [copy].txt", second_file
    )
    rows += number_lines("combined_data_3.txt", make_valid_lines(4))
    rng.shuffle(rows)
    return rows


def _make_csv_lines(
    rng: random.Random, users: list[int], items: list[int]
) -> list[tuple]:
    header = "user,rating,date,item"
    valid_lines = [
        f"{rng.choice(users)},{rng.randint(1, 5)},{_random_date(rng)},{rng.choice(items)}"
        for _ in range(400)
    ]
    edge_cases = [f"{line},1" for line in MALFORMED_RATINGS + EDGE_CASE_RATINGS]
    edge_cases += ["", header, "7,3,2005-08-01,", "7,3,2005-08-01,1,"]
    edge_cases += ["7,3,2005-08-01,x", "7,3,2005-8/1,1"]
    same_day = ["20,1,2005-08-01,1", "20,2,2005-08-01,1"]
    rows = number_lines(
        "a.csv", [header, *valid_lines, *edge_cases, *same_day, *valid_lines[:5]]
    )
    rows += number_lines("_b.csv", valid_lines[:3]) + number_lines(
        "c.csv", ["", *valid_lines[:3]]
    )
    rows += number_lines("d.csv", [header])
    rng.shuffle(rows)
    return rows


def _make_submissions(rng: random.Random, labels: list[str]) -> list[tuple]:
    unknown_labels = [
        None,
        "",
        " ",
        "e",
        " echo ",
        "ECHO - 1989",
        "Echo - 2001",
        "Echo - 1989\n",
        "Echo",
    ]
    unknown_labels += [
        "Beta - NULL",
        "Café À LA Crème - 2001",
        "Alpha – 2003",
        "🎬",
        " - 1999",
        "%",
    ]
    rating_values = [
        None,
        -1.5,
        0.0,
        0.9,
        1.0,
        2.5,
        3.0,
        4.25,
        4.35,
        4.75,
        4.96,
        5.0,
        10.0,
    ]
    rows = []
    for session in [-1, 0, *range(LARGE_ID, LARGE_ID + 25)]:
        candidate_labels = rng.sample(
            labels[:40] + labels[-8:] + unknown_labels, 40 if session == 0 else 6
        )
        for seq in rng.sample(range(1000), 150 if session == 0 else rng.randint(1, 12)):
            submitted_at = datetime(2006, 1, 1) + timedelta(
                minutes=rng.randrange(40_000)
            )
            rows.append(
                (
                    session,
                    seq,
                    rng.choice(candidate_labels),
                    rng.choice(rating_values),
                    submitted_at,
                )
            )
    noon = datetime(2006, 1, 2, 12)
    rows += [
        (77, seq, label, 4.0, noon) for seq, label in enumerate(unknown_labels[2:])
    ]
    return rows + rng.choices(rows, k=60)


def _make_search_terms(labels: list[str]) -> list[tuple]:
    terms = [
        None,
        "",
        "e",
        "🎬",
        "EC",
        "ec",
        "ec",
        "  ",
        "% ",
        "_ &",
        ".*",
        " - ",
        " - 19",
    ]
    terms += ["café à", "CAFE", "Film 1", "film 123 - 1923"]
    terms += ["long ending", "long long long!", labels[13].upper()]
    return list(enumerate(terms))


def _make_cache_rows(rng: random.Random, labels: list[str]) -> list[tuple]:
    cached_labels = [None, "Beta - NULL", "No such movie", *labels[:150:2]]
    mostly_blank_texts = EDGE_CASE_TEXTS[:4] * 5 + EDGE_CASE_TEXTS
    rows = [
        (rng.choice(cached_labels), *rng.choices(mostly_blank_texts, k=4))
        for _ in range(200)
    ]
    rows += [(text,) * 5 for text in EDGE_CASE_TEXTS]
    return [
        (row_no, *row) for row_no, row in zip(rng.sample(range(5000), len(rows)), rows)
    ]


def _make_hits(rng: random.Random, movies: list[tuple]) -> list[tuple]:
    rows = []
    for title, year in {title: year for _, year, title in movies[:120]}.items():
        dates = [
            None,
            "",
            f"{year or 1970}",
            f"{year or 1970}-05-06",
            "1966-07-30",
            "1800-01-01",
        ]
        for rank in range(1, rng.randint(2, 5)):
            texts = (
                *rng.choices(EDGE_CASE_TEXTS, k=2),
                rng.choice([None, "", "/0a1b.jpg"]),
            )
            rows.append(
                (title, rank, rng.randrange(LARGE_ID), rng.choice(dates), *texts)
            )
    return rows + rng.choices(rows, k=30)


def _make_vectors(rng: random.Random, ids: list[int]) -> list[tuple]:
    pool = [[0.0] * 8] + [
        [rng.randint(-300, 400) / 256 for _ in range(8)] for _ in range(len(ids))
    ]
    return [(ids[0], pool[0])] + [(id_, rng.choice(pool)) for id_ in ids[1:]]
