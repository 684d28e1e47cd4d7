"""Tests for column expressions. The malformed JSON, secrets and forged signatures are synthetic test data."""

import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col, parse_json, to_json

from orderlake.errors import UnreadableNumberError
from orderlake.functions.json_values import json_type, parse_strict, quote_numbers
from orderlake.functions.numbers import (
    translate_number_errors,
    parse_number_or_fail,
    rounded_quotient,
)
from orderlake.functions.signatures import has_valid_signature
from orderlake.functions.times import parse_iso_timestamp
from orderlake.schemas import MONEY, MONEY_TOTAL
from orderlake.session import create_local_dataframe
from tests.shop import parse_utc, collect_sorted_rows, sign


def evaluate(spark, expression, inputs) -> dict:
    df = create_local_dataframe(spark, [(text,) for text in inputs], "text string")
    return dict(collect_sorted_rows(df.withColumn("value", expression)))


def test_parse_strict_returns_null_for_malformed_json(spark):
    malformed = [
        "",
        "{",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
        '{"a": 01}',
        '{"a": 1} x',
        '{"a": 1}]',
        '{"a": 1},"b":2',
        "1,2",
        '{"a": 1},"end of the JSON document"] <html>',
    ]
    expected = {
        ' {"a": [1]}\n': '{"a":[1]}',
        "null": "null",
        '"x"': '"x"',
        **dict.fromkeys(malformed),
    }
    assert evaluate(spark, to_json(parse_strict(col("text"))), expected) == expected


def test_json_types(spark):
    expected = {
        '"5"': "string",
        "-5": "number",
        "1e3": "number",
        "false": "boolean",
        "null": "null",
        "{}": "object",
        "[]": "array",
    }
    assert evaluate(spark, json_type(parse_json(col("text"))), expected) == expected


def test_quote_numbers_preserves_strings(spark):
    long_text = "1\\n" * 50_000
    expected = {
        '{"a": 24.50, "b\\"1": [-1E+3, true], "c": "x 7"}': '{"a": "24.50", "b\\"1": ["-1E+3", true], "c": "x 7"}',
        f'["{long_text}",0.10]': f'["{long_text}","0.10"]',
    }
    assert evaluate(spark, quote_numbers(col("text")), expected) == expected


def test_parse_iso_timestamp_accepts_only_valid_timestamps(spark):
    invalid = [
        "2026",
        "2026-06-01T10:00:00",
        "2026-06-01 10:00:00Z",
        "2026-02-30T00:00:00Z",
        "2026-06-01T24:00:00Z",
        "2026-06-01T10:00:00.1234567Z",
        "2026-06-01T10:00:00Z\n",
        "2026-06-01T10:00:00+0200",
        None,
    ]
    expected = {
        "2026-06-01T00:30:00.5+05:30": parse_utc("2026-05-31T19:00:00.500"),
        **dict.fromkeys(invalid),
    }
    assert evaluate(spark, parse_iso_timestamp(col("text")), expected) == expected


def test_amounts_are_rounded_half_away_from_zero(spark):
    expected = {
        "12.345": Decimal("12.35"),
        "-0.005": Decimal("-0.01"),
        "15": Decimal("15.00"),
        None: None,
    }
    assert (
        evaluate(spark, parse_number_or_fail(col("text"), MONEY, "total"), expected)
        == expected
    )


@pytest.mark.parametrize("text", ["", "N/A", "12,50", "9999999999.995"])
def test_unparseable_amount_raises_with_field_and_value(spark, text):
    with pytest.raises(
        UnreadableNumberError, match=f"total: '{text}'"
    ), translate_number_errors():
        evaluate(spark, parse_number_or_fail(col("text"), MONEY, "total"), [text])


def test_rounded_quotient_avoids_double_rounding(spark):
    rng = random.Random(1)
    pairs = [
        (
            Decimal(rng.randint(-(10**6), 10**6)) / 100,
            rng.choice([-8, -3, 2, 7, 40, 1000]),
        )
        for _ in range(300)
    ]
    pairs += [
        (Decimal("4999999999.99"), 10**12),
        (Decimal("5000000000.00"), 10**12),
        (Decimal("1.00"), 0),
    ]
    quotients_df = create_local_dataframe(
        spark, pairs, "a decimal(22,2), b bigint"
    ).withColumn("quotient", rounded_quotient(col("a"), col("b"), MONEY_TOTAL))
    for a, b, quotient in quotients_df.collect():
        assert quotient == (
            (a / b).quantize(Decimal("0.01"), ROUND_HALF_UP) if b else None
        )


def verify_signatures(spark, rows, secret):
    deliveries_df = create_local_dataframe(spark, rows, "body binary, signature string")
    return deliveries_df.select(
        has_valid_signature(spark, col("body"), col("signature"), secret)
    )


# Dummy secrets. The long ones are at and just over the 64-byte block size, above which HMAC hashes the key first.
@pytest.mark.parametrize("secret", ["s", "sécret", "k" * 64, "k" * 65])
def test_signature_verification_matches_stdlib_hmac(spark, secret):
    valid = [
        (body, sign(body, secret)) for body in (b"", b"\xff\x00", b'{"id": 1}' * 500)
    ]
    body, signature = valid[-1]
    bad_signatures = [
        None,
        "",
        signature.lower(),
        signature.rstrip("="),
        f" {signature}",
        sign(body, "other"),
    ]
    invalid = [
        (body + b" ", signature),
        *((body, bad_signature) for bad_signature in bad_signatures),
    ]
    assert [
        row[0] for row in verify_signatures(spark, valid + invalid, secret).collect()
    ] == [True] * 3 + [False] * 7


def test_empty_secret_fails_verification(spark):
    assert verify_signatures(spark, [(b"x", sign(b"x", ""))], "").first()[0] is False


def test_secret_is_not_exposed_in_query_plan(spark, capsys):
    secret = "made-up-for-this-test"
    result_df = verify_signatures(spark, [(b"x", "y")], secret)
    result_df.collect()
    result_df.explain("extended")
    plan = capsys.readouterr().out.lower()
    for pad in (0, 0x36, 0x5C):
        padded_key = bytes(byte ^ pad for byte in secret.encode())
        assert padded_key.hex() not in plan and padded_key.decode().lower() not in plan
