"""Small random tables of edge cases: nulls, duplicates, ties, out-of-range stars and huge or negative counts.

All data is synthetic, including the malformed pages.
"""

from datetime import UTC, date, datetime, timedelta
from itertools import product
from random import Random

from tests.support import BLOCKED_PAGE, make_review_html, make_page_html, make_page_url

PRODUCT_NAMES = [
    "",
    "007",
    "Fan",
    "fan",
    "Fan ",
    'Drill, 12"',
    "加湿器",
    "🔌",
    "Ｚ",
    "Kettle",
    "Lamp",
    "Oven",
]
CUSTOMER_NAMES = [
    None,
    "",
    "NoneValue",
    "Shop Customer",
    "Ann",
    "ann",
    "Bo",
    "Cy",
    "Dee",
    "Émile",
    "Flo",
    "Gus",
]
WORDS = "battery charge leaks Water refund warranty seller FIRE-risk fireplace smoke très 壊れた lid's 42".split()
COUNT_TEXTS = [None, "0", "7", "15", "73", "1,234", "4,294,967,301"] * 4 + [
    "1.2K",
    "-3",
    "9" * 20,
]
DATE_TEXTS = [
    "Reviewed in Lebanon on March 3, 2022",
    "Reviewed in Canada\n on  march 03, 2022",
    "on February 29, 2024",
    "Reviewed in Canada on February 30, 2022",
    "Reviewed in India on 3 March 2022",
    "Gabon March 3, 2022",
    "",
    None,
]
CAMPAIGN_TEXT = (
    "Do not buy this, it stopped working on the second day and nobody answers"
)


def make_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = Random(seed)
    stems = {
        name: f"https://{rng.choice('ab')}.example/{i}?"
        for i, name in enumerate(PRODUCT_NAMES)
    }
    stems |= {
        "fan": stems["Fan"],
        "007": "no-scheme/7?",
        "Lamp": "https://c.example",
        "Brand new": "x:///new?",
    }
    tables = {
        "product_catalog": _make_catalog(stems),
        "captures": _make_captures(
            rng,
            [*dict.fromkeys(stems.values()), "https://a.example/gone?", "odd?ie=UTF8&"],
        ),
        "rating_history": _make_rating_history(rng),
        "reviews": _make_reviews(rng),
    }
    for rows in tables.values():
        rows += rng.sample(rows, len(rows) // 8)
        rng.shuffle(rows)
    return tables | {
        "rating_sheets": _make_rating_sheets(rng),
        "run_requests": _make_run_requests(),
    }


def _make_catalog(stems: dict[str, str]) -> list[tuple]:
    rows = [
        (name, stem + ("" if name == "Lamp" else "ie=UTF8&x=1&ie=UTF8"))
        for name, stem in stems.items()
    ]
    extras = [
        (None, stems["Fan"]),
        (None, None),
        ("Fan", None),
        ("No url", None),
        ("Kettle", stems[""] + "ie=UTF8"),
    ]
    return [row for row in rows if row[0] != "Oven"] + extras


def _make_captures(rng: Random, stems: list[str]) -> list[tuple]:
    def make_html() -> str | None:
        if rng.random() < 0.2:
            return rng.choice([BLOCKED_PAGE] * 8 + ["", None])
        texts = ["Poor", "Lid & <base>", "", None]
        blocks = [
            make_review_html(
                rng.choice(CUSTOMER_NAMES[:6]),
                rng.choice(DATE_TEXTS),
                rng.choice(texts),
                rng.choice(texts),
            )
            for _ in range(rng.randrange(3))
        ]
        html = make_page_html(rng.choice(COUNT_TEXTS), *blocks)
        return rng.choice(
            [html] * 6
            + [html.replace("</div>", "", 1), html.replace("a-row", "a-line")]
        )

    rows = []
    for stem, day, star, page in product(
        stems, (4, 5, 7), range(1, 6), (None, 1, 2, 3, 4, 5, 6)
    ):
        for _ in range(
            rng.choice([0] + [1] * 40 + [3] * 9) if day == 7 or (page or 0) <= 2 else 0
        ):
            fetched_at = datetime(2024, 3, day, 20, tzinfo=UTC) + timedelta(
                seconds=150 * rng.randrange(130)
            )
            rows.append(
                (
                    len(rows) - 5,
                    make_page_url(stem, star, page),
                    date(2024, 3, day),
                    fetched_at,
                    make_html(),
                )
            )
    return rows


def _make_rating_history(rng: Random) -> list[tuple]:
    rows = []
    for name in PRODUCT_NAMES[:-1]:
        counts = [
            rng.choice([0, 3, 40, 5_000_000_000 if name == "Lamp" else 9])
            for _ in range(7)
        ]
        for days_ago in range(rng.choice([70, 70, 40, 2]), -1, -1):
            day = date(2024, 3, 4) - timedelta(days_ago)
            for rerun in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 1, 3])):
                if rng.random() < 0.7:
                    counts = [
                        max(0, value + rng.choice([0, 0, 1, 1, 2] * 6 + [-2, 25]))
                        for value in counts
                    ]
                for star, value in enumerate(counts):
                    outcomes = [(value, "ok")] * 150 + [
                        (0, "defaulted"),
                        (None, "bad_count"),
                        (None, "ok"),
                        (-4, "ok"),
                    ]
                    if rng.random() < (0.99 if 1 <= star <= 5 else 0.1):
                        rows.append(
                            (
                                name,
                                day,
                                1000 - 10 * days_ago - 10 * rerun,
                                star,
                                *rng.choice(outcomes),
                            )
                        )
    unrated = [
        ("Unrated", date(2024, 2, day), 7, star, 0, "ok")
        for day in (1, 2, 9)
        for star in range(1, 6)
    ]
    return [*rows, *unrated, ("Stray", date(2024, 2, 2), 8, 9, 1, "OK")]


def _make_reviews(rng: Random) -> list[tuple]:
    def make_text() -> str | None:
        sentence = " ".join(rng.choices(WORDS, k=rng.randint(1, 6)))
        campaign = rng.choice(
            [
                CAMPAIGN_TEXT,
                CAMPAIGN_TEXT.upper(),
                f"\x1c{CAMPAIGN_TEXT.replace(' ', chr(0xA0) * 2)}\r\n",
            ]
        )
        return rng.choice([sentence] * 5 + [campaign, "Poor", None, "", "NoneValue"])

    rows = []
    for name, rating, page in product(
        PRODUCT_NAMES[1:], (0, 1, 1, 2, 3, 4), (-1, 1, 2, 4, 6, 9000)
    ):
        if rng.random() < 0.4 and not any(
            (row[0], row[3], row[6]) == (name, rating, page) for row in rows
        ):
            for position in rng.sample(
                [-2, *range(10), 5000], rng.choice([1, 2, 3, 4, 10])
            ):
                days_ago = rng.choice([rng.randrange(12), rng.randrange(150)])
                day = rng.choice(
                    [date(2024, 2, 26) - timedelta(days_ago)] * 8
                    + [date(2022, 3, 3), None]
                )
                comment = f"{name} sparks" if days_ago < 3 else make_text()
                content = day, rng.choice(CUSTOMER_NAMES), rating, comment, make_text()
                if rows and rows[-1][3] == rating and rng.random() < 0.15:
                    content = rows[-1][1:6]
                rows.append(
                    (name, *content, page, position, "ok" if content[0] else "bad_date")
                )
    return rows


def _make_rating_sheets(rng: Random) -> list[tuple]:
    headers = ["2024/3/1", "2024-03-01 00:00:00", " 2024/02/9 rerun", "2023/2/29"]
    headers += ["2024/3-1", "24/3/1", "note", "", None]
    cells = [
        "3",
        "40",
        " 1,204 ",
        "0007 x",
        "37.0",
        "n/a",
        ",",
        "\N{NO-BREAK SPACE}",
        "",
        None,
    ]
    rows = []
    for name, width in zip(PRODUCT_NAMES, (0, 1, 2, 8, 8, 410, 8)):
        for row_no in range(2 if name == PRODUCT_NAMES[6] else 0, 9):
            values = rng.choices(
                headers if row_no == 1 else cells, k=max(0, width + rng.randint(-1, 1))
            )
            rows.append((name, row_no, values))
    return rows


def _make_run_requests() -> list[tuple]:
    raw_inputs = [
        (4, "0", None),
        (7, "1", "05"),
        (5, "2", "2"),
        (5, "1", "2 "),
        (7, "00", "1"),
        (7, "2", None),
    ]
    raw_inputs += [
        (9, "2", "1"),
        (7, None, "1"),
        (7, "1", "6"),
        (7, "0", "x"),
        (5, "1", "1\n"),
        (4, "1", "1"),
    ]
    return [
        (1000 + i, date(2024, 3, day), mode, depth)
        for i, (day, mode, depth) in enumerate(raw_inputs)
    ][::-1]
