"""Unit tests for the column functions. The malformed names and numbers are synthetic."""

import math
import random
import sys
import unicodedata

import pytest
from pyspark.sql import functions as F

from tallymap.functions import geo, numbers, text
from tests import brute_force


def evaluate(spark, function, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function("value")).collect()]


CASES = {
    text.match_key: {
        None: "",
        "  São\t joão\xa0": "SAO JOAO",
        "Jose\u0301": "JOSE",
        "SALĂO": "SALAO",
        "straße": "STRASSE",
        "Nº 1ª, Ø": "Nº 1ª, Ø",
        "a \u0301 b": "A B",
    },
    text.strip: {
        None: None,
        "": "",
        "\u3000\t": "",
        "\xa0a b\u2003": "a b",
        "à": "à",
        "~a ": "~a",
        "a\x85": "a",
    },
    text.repair_misdecoded: {
        "ĂăŐőĘęŃńŔŕşŞ": "ÃãÕõÊêÑñÀàºª",
        "JOÃO Ç": "JOÃO Ç",
        None: None,
    },
    text.slug: {"POCO D'AGUA": "poco_d_agua", "A - B.": "a_b_"},
    numbers.parse_integer: {"12": 12, "-0.00": 0}
    | dict.fromkeys(["12.5", "12.", " 1", "1\n", "2147483648"]),
    numbers.parse_zone: {
        "031": "31",
        "31.0": "31",
        "000": "0",
        "9" * 30: "9" * 30,
        "-1": None,
        "S/Z": None,
        "": None,
    },
    numbers.parse_coordinate: {
        "-4,75": -4.75,
        "1.234,5": 1.234,
        "1,2,3": 1.2,
        "\xa012abc": 12.0,
        "1e999": None,
        "x": None,
    },
    numbers.parse_voter_count: {
        "412.0": 412,
        "1.27": 1270,
        "1.001": 1001,
        "19": 19000,
        "20.9": 20,
        "1.2345": None,
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_known_values(spark, function):
    assert evaluate(spark, function, CASES[function]) == list(CASES[function].values())


def test_match_key_matches_reference_across_unicode_scripts(spark):
    # Python and the JVM use different Unicode versions, so exclude characters that were added or revised.
    old_category = unicodedata.ucd_3_2_0.category
    new_category = unicodedata.category
    chars = [
        c
        for c in map(chr, range(sys.maxunicode))
        if old_category(c) == new_category(c) and new_category(c)[0] != "C"
    ]
    chars = [c for c in chars if c not in "ƛɤ"]
    random.Random(0).shuffle(chars)
    texts = ["".join(chars[start : start + 20]) for start in range(0, len(chars), 20)]
    assert evaluate(spark, text.match_key, texts) == [
        brute_force.match_key(value) for value in texts
    ]


def test_whitespace_matches_unicode_white_space_property():
    spaces = {chr(code) for code in range(sys.maxunicode) if chr(code).isspace()}
    assert set(text.WHITE_SPACE) == spaces - set("\x1c\x1d\x1e\x1f")


def test_zero_coordinate_creates_point_but_is_not_mappable(spark):
    points = [(-4.75, -42.5), (0.0, -42.5), (None, -42.5), (math.nan, 1.0), (95.0, 1.0)]
    df = spark.createDataFrame(points, "latitude double, longitude double")
    assert [
        tuple(row)
        for row in df.select(
            geo.make_point(), geo.is_mappable(), geo.has_valid_coordinates()
        ).collect()
    ] == [
        ((-42.5, -4.75, 4326), True, True),
        ((-42.5, 0.0, 4326), False, False),
        (None, False, False),
        (None, False, False),
        ((1.0, 95.0, 4326), True, False),
    ]


def test_z_order_keeps_each_grid_cell_contiguous(spark):
    rng = random.Random(0)
    points = [(rng.uniform(-0.5, 0.5), rng.uniform(-0.5, 0.5)) for _ in range(2000)]
    points += [(-90.0, -180.0), (90.0, 180.0)]
    sorted_df = spark.createDataFrame(
        points, "latitude double, longitude double"
    ).orderBy(geo.z_order())
    cells = [
        tuple(row)
        for row in sorted_df.select(
            *(F.floor(F.col(name) * 8) for name in geo.COORDINATES)
        ).collect()
    ]
    assert (
        sum(previous != current for previous, current in zip(cells, cells[1:]))
        == len(set(cells)) - 1
    )
