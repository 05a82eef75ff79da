from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from forecourt.functions.text import terms, whole_number_text, words


def evaluate_on_literal(spark, function, value):
    return spark.range(1).select(function(lit(value))).first()[0]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (" a b  a ", ["", "a", "b", "a", ""]),
        ("", [""]),
        ("x\t\x0b\x0c\r\nX.", ["x", "X."]),
        ("a\u00a0b\u3000c\x1cd\x85e", ["a\u00a0b\u3000c\x1cd\x85e"]),
        (None, None),
    ],
)
def test_words_splits_on_ascii_whitespace_without_normalizing(spark, text, expected):
    assert evaluate_on_literal(spark, words, text) == expected


def test_terms_lowercases_and_strips_punctuation(spark):
    assert evaluate_on_literal(spark, terms, " Très BON, 90kW! 🚗") == [
        "très",
        "bon",
        "90kw",
    ]


@pytest.mark.parametrize(
    ("number", "expected"),
    [
        ("1234.50", "1,234"),
        ("1235.50", "1,236"),
        ("-1234567.89", "-1,234,568"),
        ("0.49", "0"),
    ],
)
def test_whole_number_text_rounds_half_to_even(spark, number, expected):
    assert evaluate_on_literal(spark, whole_number_text, Decimal(number)) == expected
