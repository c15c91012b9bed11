"""Generate a small synthetic dataset of edge cases for the tests, including malformed JSON lines."""

import json
import math
import random
from pathlib import Path

from tests.support import MS_PER_DAY, review, write_tables

TITLES = [
    None,
    "",
    " ",
    "One Star",
    "one star",
    "ONE-STAR!!!",
    "onestar",
    "One stars",
    "Someone started",
    "Five Star",
]
TITLES += [
    "just one star, sadly",
    "éone star",
    "one star_",
    "Not good",
    "N/A",
    "great but bad",
    "one star\n",
]
WORDS = [
    "good",
    "GREAT",
    "bad!",
    "awful,",
    "very",
    "so",
    "slightly",
    "not",
    "isn't",
    "never",
    "but",
    "...",
    "the",
]
WORDS += [
    '"love"',
    "PÉSIMO",
    "😍",
    "a\\b",
    "good good",
    "bad　",
    "\r\n",
    "\t",
    "!!",
    "it’s",
    "good\x1cbad",
]
RATINGS = [1.0, 2.0, 3.0, 4.0, 4.0, 5.0, 5.0, 5.0, 5.0, 4.5, 0.0, None, math.nan]
STORES = [
    None,
    "",
    "Unknown",
    "Other",
    "Acme",
    "acme",
    "Acme ",
    "Zoë",
    "O'Hara `&` Co.",
]
STORES += [f"Shop {number}" for number in range(30)]
DETAILS = [
    None,
    {},
    {"Brand": "Acme", "brand": "x"},
    {"Brand": None, "Form": ""},
    {"Form": "Gel", "Brand": "Acme"},
]


def _generate_reviews(rng: random.Random) -> list[dict]:
    rows = []
    for i in range(70):
        product = f"{i:010}"
        start = f"{rng.choice([2012, 2013, 2016, 2020, 2021])}-{i % 12 + 1:02}-28T23:50"
        all_five_star = i % 3 == 0
        for _ in range(rng.choice([1, 2, 4, 7, 12, 16]) if i else 250):
            words = rng.choices(WORDS, k=rng.choice([0, 3, 12, 60, 200]))
            rows.append(
                review(
                    product,
                    rng.choice(
                        [
                            0,
                            0,
                            0.01,
                            0.9,
                            6,
                            7,
                            13,
                            26,
                            27,
                            27.5,
                            28,
                            40,
                            54,
                            55,
                            56,
                            90.5,
                            91,
                            400,
                        ]
                    ),
                    start,
                    asin=rng.choice([product, product, f"{product}v", "shared"]),
                    user_id=f"user {int(rng.paretovariate(0.5))}",
                    rating=5.0 if all_five_star else rng.choice(RATINGS),
                    title=rng.choice(TITLES),
                    text=" ".join(words) if words else rng.choice([None, "", "  "]),
                    helpful_vote=rng.choice([0, 0, 0, 0, 1, 2, -1, 12, 13, 14, 300]),
                    verified_purchase=rng.random() < 0.8,
                )
            )
    rows += [review("unrated", day, rating=None) for day in (0, 1, 2, 30)]
    rows += [review("one day", 0, rating=4.3) for _ in range(3)]
    rows += [
        review("before 1970", day, "1969-12-30T23:59:59") for day in (0, 1.5, 2, 29)
    ]
    rows += [review("at cut-off", day, "2023-07-07") for day in (0.000005, 1, 2)]
    rows += [review("after cut-off", day, "2023-07-07T10:00") for day in (0, 1, 2)]
    rows += [review("newest", day, "2023-08-30T12:00:00.750") for day in (0, 0.5, 1)]
    return rows + rows[::17]


def _generate_pages(rng: random.Random, reviews: list[dict]) -> list[dict]:
    products = sorted(
        {row["parent_asin"] for row in reviews} - {"0000000003", "unrated"}
    )
    return [
        {
            "parent_asin": product,
            "main_category": rng.choice([None, "", "Hair", "hair", "Skin"]),
            "title": rng.choice(TITLES),
            "average_rating": rng.choice(RATINGS),
            "rating_number": rng.choice([None, -1, 0, 3, 900]),
            "features": rng.choice([None, [], [None], ["a", " "]]),
            "description": rng.choice(
                [None, [], [None, ""], [" long 😍 ", None, "text"]]
            ),
            "price": rng.choice([None, math.nan, 0.0, 5.0, 5.01, 250.0]),
            "store": rng.choice(STORES),
            "details": rng.choice(DETAILS),
        }
        for product in [*products, *(f"unreviewed {i}" for i in range(40))]
    ]


def _generate_feed(rng: random.Random, reviews: list[dict]) -> list[dict]:
    rows = [row | {"helpful_vote": 99, "title": None} for row in reviews[::11]]
    rows += [
        row | {"timestamp": row["timestamp"] - 30 * MS_PER_DAY} for row in reviews[::41]
    ]
    rows += [
        row | {"parent_asin": "moved here"}
        for row in reviews
        if row["parent_asin"] == "unrated"
    ]
    rows += [
        review(
            f"new {day % 6}",
            day,
            "2023-09-01",
            rating=rng.choice(RATINGS),
            text=rng.choice(WORDS),
        )
        for day in range(60)
    ]
    rows += [
        row | {"rating": rng.choice([None, math.nan, row["rating"]])}
        for row in rows[::3] * 2
    ]
    rng.shuffle(rows)
    return [
        row | {"delivery_id": delivery_id}
        for row, delivery_id in zip(rows, rng.sample(range(-50, 5_000), len(rows)))
    ]


def _generate_dump_lines(reviews: list[dict], pages: list[dict]) -> list[dict]:
    def to_json_lines(rows: list[dict]) -> list[str]:
        return [
            json.dumps(row, ensure_ascii=i % 2 == 0).replace("NaN", "null")
            for i, row in enumerate(rows)
        ]

    valid = '{"parent_asin": "007", "timestamp": 5}'
    malformed = [
        "",
        "  ",
        "[]",
        "null",
        "<p>timed out</p>",
        valid[:-1],
        f"{valid} tail",
        valid * 2,
        f"[{valid}]",
    ]
    malformed += [
        f"{valid}]",
        f"{valid}]}}",
        f"{valid},{valid}",
        f"{valid},",
        valid.replace('"', "'"),
        "5",
        '"text"',
    ]
    schema_mismatches = [
        '{"parent_asin": 7, "timestamp": 5}',
        '{"parent_asin": "a", "timestamp": "5"}',
        '{"parent_asin": "a", "timestamp": 5.5}',
        '{"parent_asin": "a", "timestamp": 9223372036854775808}',
        '{"Parent_Asin": "a", "timestamp": 5}',
        ' { "timestamp" : -5 , "parent_asin" : "" , "locale" : "de" , "rating" : 4 , "price" : 1e1 } ',
        '{"parent_asin": "a", "timestamp": 9007199254740993, "rating": "5", "title": 5, "text": ["x"], "images": {}}',
        '{"parent_asin": "a", "timestamp": 5, "helpful_vote": 1.5, "verified_purchase": "true"}',
        '{"parent_asin": "a", "timestamp": 5, "images": [1, null, {}]}',
        '{"parent_asin": "a", "price": "from 8.49", "store": true, "features": "x", "details": [], "videos": [[]]}',
        '{"parent_asin": "a", "details": {"Brand": 5}}',
        '{"parent_asin": "a", "details": {"Brand": {"name": "Acme"}}}',
    ]
    lines_by_file = {
        "Hair & Nails.jsonl": to_json_lines(reviews[::9])
        + malformed
        + schema_mismatches
        + [valid, valid],
        "meta_Hair & Nails.jsonl": to_json_lines(pages[::2])
        + malformed
        + schema_mismatches,
        "007 [50%+].jsonl": to_json_lines(reviews[:3]),
        "meta_007 [50%+].jsonl": malformed,
        "Lonely.jsonl": to_json_lines(reviews[3:6]),
        "meta_lonely.jsonl": to_json_lines(pages[:3]),
        "Heavy_metal.jsonl": to_json_lines(reviews[6:9]),
        "meta_Heavy_metal.jsonl": to_json_lines(pages[3:6]),
        "Partial.jsonl.tmp": to_json_lines(reviews[9:12]),
    }
    file_lines = [
        (name, line) for name, lines in lines_by_file.items() for line in lines
    ]
    return [
        {"line_id": line_id, "file_name": name, "line": line}
        for line_id, (name, line) in enumerate(file_lines)
    ]


def write_edge_case_tables(folder: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    reviews = _generate_reviews(rng)
    pages = _generate_pages(rng, reviews)
    return write_tables(
        folder,
        reviews=reviews,
        product_meta=pages,
        review_feed=_generate_feed(rng, reviews),
        dump_lines=_generate_dump_lines(reviews, pages),
    )
