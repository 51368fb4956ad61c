from datetime import date
from fractions import Fraction

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starledger.functions import dates, parsing, ratings, text, urls
from starledger.operators.snapshots import build_run_snapshots
from tests.support import DAY, collect_sorted_rows, make_snapshot

NBSP = "\N{NO-BREAK SPACE}"
MARCH_3 = date(2022, 3, 3)

CASES = {
    parsing.parse_count: {
        "1,234 total ratings": 1234,
        f"\n 3,000,000,000{NBSP}ratings": 3_000_000_000,
        "0": 0,
        "0" * 30 + "7": 7,
        str(2**63 - 1): 2**63 - 1,
        **dict.fromkeys(
            [
                str(2**63),
                "",
                ",",
                "1.234 ratings",
                "1.2K",
                "-3",
                "+3",
                "1_000",
                "１２",
                "37.0",
                None,
            ]
        ),
    },
    parsing.parse_review_date: {
        "Reviewed in Canada on March 3, 2022": MARCH_3,
        "Reviewed in Lebanon on March 3, 2022": MARCH_3,
        f"Reviewed in Gabon\n on{NBSP}mARCH  03,\t2022": MARCH_3,
        "on May 1, 2020, edited on March 3, 2022": MARCH_3,
        "on February 29, 2024": date(2024, 2, 29),
        **dict.fromkeys(
            [
                "Gabon March 3, 2022",
                "on 3 March 2022",
                "on February 30, 2022",
                "on Mar 3, 2022",
                "",
                None,
            ]
        ),
        **dict.fromkeys(
            [
                "on March 3,2022",
                "on March 3, 2022.",
                "on March 3, 0000",
                "on March 0, 2022",
            ]
        ),
        "March 3, 2022": None,
    },
    parsing.parse_header_date: {
        **dict.fromkeys(
            ["2022/3/3", "2022-03-03 00:00:00", " 2022/03/3 rerun"], MARCH_3
        ),
        **dict.fromkeys(
            [
                "2022/3-3",
                "22/3/3",
                "2023/2/29",
                "2022-03-03T00:00",
                "2022/3",
                "Stars",
                "",
                None,
            ]
        ),
    },
    parsing.is_blocked: {
        '<form id="robot-check">': True,
        "<form id='robot-check'>": False,
        None: False,
    },
    text.words: {
        "FIRE-risk, très 2x lid's": ["fire", "risk", "très", "x", "lid", "s"],
        "İyi ΟΔΟΣ 壊れた": ["İyi".lower(), "οδος", "壊れた"],
        **dict.fromkeys(["NoneValue", "", "42 😡", None], []),
    },
    text.wording: {f"\x1c Too{NBSP}\N{EM SPACE}LOUD\r\n": "too loud", None: None},
    text.or_placeholder: {None: "NoneValue", "": "", "a": "a"},
    text.is_named: {
        "Ann": True,
        " ": True,
        **dict.fromkeys(["Shop Customer", "NoneValue", "", None], False),
    },
    urls.stem: {
        "h/r?a=1&ie=UTF8&b&ie=UTF8": "h/r?a=1&",
        "h/r?IE=UTF8": "h/r?IE=UTF8",
        "ie=UTF8": "",
        None: None,
    },
    urls.host: {
        "https://a.example/x://y": "a.example",
        "x://a?b": "a?b",
        "x:///y": "",
        "a.example/x": None,
    },
    urls.request_stem: {"é?ie=UTF8&a&ie=UTF8&b": "é?ie=UTF8&a&", "h/r": None},
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_text_functions(spark, function):
    df = spark.createDataFrame(pa.table({"text": list(CASES[function])})).repartition(1)
    assert dict(df.select("text", function(F.col("text"))).collect()) == CASES[function]


def test_date_labels_have_no_leading_zeros(spark):
    labels = [
        dates.date_label(F.lit(day)) for day in (date(2022, 1, 5), date(2022, 10, 10))
    ]
    assert tuple(spark.range(1).select(*labels).first()) == ("2022/1/5", "2022/10/10")


def test_snapshot_totals_and_exact_and_float_averages(make_inputs):
    cases = [
        ([10, 5, 20, 65, 100], 200, 4.2, 4.2),
        ([15, 1, 0, 0, 0], 16, 1.063, 1.062),
        ([73, 7, 0, 0, 0], 80, 1.088, 1.087),
        ([71, 9, 0, 0, 0], 80, 1.113, 1.113),
        ([0, 0, 0, 77, 3], 80, 4.038, 4.037),
        ([0, 0, 0, 0, 0], 0, None, None),
        ([4, None, 1, 1, 1], None, None, None),
        ([4, 1, 1, 1], None, None, None),
        ([49, -33, 0, 0, 0], 16, -1.063, -1.062),
        ([15 * 2**58, 2**58, 0, 0, 0], 2**62, 1.063, 1.062),
        ([2**62] * 5, None, None, None),
    ]
    history = [
        row
        for run_seq, (counts, *_) in enumerate(cases)
        for row in make_snapshot("A", DAY, run_seq, counts)
    ]
    result_df = build_run_snapshots(make_inputs(rating_history=history).history())
    assert collect_sorted_rows(
        result_df, "run_seq", "total", "average", "average_float"
    ) == [(run_seq, *expected) for run_seq, (_, *expected) in enumerate(cases)]


def test_rounding_matches_exact_and_float_arithmetic(spark):
    n = F.col("id")
    points = F.col("points").cast("decimal(25,0)")
    pairs_df = spark.range(1, 161).withColumn("points", F.explode(F.sequence(n, 5 * n)))
    rounded_df = pairs_df.select(
        "*", ratings.average_thousandths(points, n), ratings.average_float(points, n)
    )
    for total, star_points, thousandths, float_average in rounded_df.collect():
        assert thousandths == int(Fraction(1000 * star_points, total) + Fraction(1, 2))
        assert float_average == round(star_points / total, 3)
