from hashlib import md5

from pyspark.sql import functions as F

from tastemill.functions import cleaning, numeric, shuffling
from tastemill.functions.columns import recode


def evaluate_expression(frame, values: list, expression) -> list:
    return [
        row[0]
        for row in frame([(value,) for value in values], "x string")
        .select(expression)
        .collect()
    ]


def test_null_if_missing_requires_exact_marker_match(frame):
    non_markers = [" NA", "na", "NONE", "NAN", " "]
    values = [*cleaning.MISSING_MARKERS, None, *non_markers]
    assert [
        value
        for value in evaluate_expression(frame, values, cleaning.null_if_missing("x"))
        if value is not None
    ] == non_markers


def test_parse_integer_accepts_only_valid_in_range_values(frame):
    valid = {"7": 7, "007": 7, "-7": -7, "7.0": 7, "32767": 32767}
    invalid = [
        "32768",
        "7.5",
        "7.00",
        "7.",
        ".0",
        "+7",
        " 7",
        "7\n",
        "1e1",
        "1,024",
        "٧",
        "9" * 20,
        "",
        None,
    ]
    assert evaluate_expression(
        frame, [*valid, *invalid], cleaning.parse_integer("x", "smallint")
    ) == [*valid.values(), *[None] * len(invalid)]
    digits_only = cleaning.parse_integer("x", "int", signed=False, point_zero=False)
    assert evaluate_expression(frame, ["7", "-7", "7.0"], digits_only) == [
        7,
        None,
        None,
    ]


def test_html_entities_are_replaced_in_order(frame):
    cases = {
        "Tom &amp; Jo&#039;s": "Tom & Jos",
        "a &gt; b &lt; c": "a >; b &lt; c",
        "&amp;quot;X&amp;quot;": '"X"',
        "&amp;amp;": "&amp;",
        "It's": "Its",
        None: None,
    }
    assert evaluate_expression(
        frame, list(cases), cleaning.replace_entities(F.col("x"))
    ) == list(cases.values())


def test_recode_returns_null_for_unmapped_values(frame):
    assert evaluate_expression(
        frame, ["TV", "", "tv", None], recode("x", {"TV": 1, "": 7})
    ) == [1, 7, None, None]


def test_ratio_rounding_uses_exact_quotient(frame):
    ratios_df = frame(
        [(41, 40), (-41, 40), (207, 200), (2, 3), (10**15 + 1, 10**13)],
        "total bigint, n bigint",
    )
    rounded_df = ratios_df.select(
        numeric.ratio_half_up("total", "n"),
        numeric.ratio_half_even(F.col("total"), F.col("n")),
    )
    assert list(map(tuple, rounded_df.collect())) == [
        (1.03, 1.02),
        (-1.03, -1.02),
        (1.04, 1.04),
        (0.67, 0.67),
        (100, 100),
    ]


def test_estimates_round_half_to_even_despite_floating_point_error(frame):
    estimates_df = frame(
        [(x,) for x in (8.125, 8.135, 8.145, 1.005 + 1e-13, 1.005 + 1e-8)], "x double"
    )
    assert [
        x
        for (x,) in estimates_df.select(
            numeric.round_two_decimals(F.col("x"))
        ).collect()
    ] == [8.12, 8.14, 8.14, 1, 1.01]


def test_unseeded_shuffle_key_is_md5_of_key_columns(frame):
    key = (
        frame([(-5, 2**40)], "a bigint, b bigint")
        .select(shuffling.shuffle_key(["a", "b"]))
        .first()[0]
    )
    assert key == md5(f"-5:{2**40}".encode()).hexdigest()
