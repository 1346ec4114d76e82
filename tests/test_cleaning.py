"""Cell cleaning: missing values, date grammar and number text."""

import datetime as dt

from pyspark.sql import functions as F

from referlens.functions.cells import decoded_cell_text
from referlens.functions.cleaning import blank_to_null, date_is_malformed, number_text, parse_date_text
from referlens.schema import MISSING_TOKENS

DATES = [
    ("2023-03-01", dt.datetime(2023, 3, 1), False),
    ("2023-3-1", dt.datetime(2023, 3, 1), False),
    (" 2023-03-01 ", dt.datetime(2023, 3, 1), False),
    ("2023-03-01 10:30:00", dt.datetime(2023, 3, 1, 10, 30), False),
    ("2023-03-01T10:30:00-05:00", dt.datetime(2023, 3, 1, 10, 30), False),
    ("2023-03-01T10:30:00+01:00", dt.datetime(2023, 3, 1, 10, 30), False),
    ("2023-03-01 10:30Z", dt.datetime(2023, 3, 1, 10, 30), False),
    ("2023-03-01 7:05:09.25", dt.datetime(2023, 3, 1, 7, 5, 9, 250000), False),
    ("2024-02-29", dt.datetime(2024, 2, 29), False),
    ("01/03/2023", None, True),
    ("2023/03/01", None, True),
    ("2023-02-30", None, True),
    ("2023-13-05", None, True),
    ("2023-03", None, True),
    ("44986", None, True),
    ("yesterday", None, True),
    ("2023-03-01 24:00:00", None, True),
    ("23-03-01", None, True),
    ("2023-03-01 10:30:00 +05:00", None, True),
    ("", None, False),
    ("   ", None, False),
    ("N/A", None, False),
    ("#N/A", None, False),
    (None, None, False),
]


def test_date_grammar(spark):
    df = spark.createDataFrame([(s,) for s, _, _ in DATES], "s string")
    got = df.select(parse_date_text(F.col("s")).alias("t"), date_is_malformed(F.col("s")).alias("bad")).collect()
    for (text, want, bad), row in zip(DATES, got):
        assert row["t"] == want, text
        assert row["bad"] is bad, text


def test_dates_ignore_session_zone(spark):
    df = spark.createDataFrame([("2023-03-01T23:30:00-05:00",)], "s string")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        values = []
        for zone in ("UTC", "Asia/Tokyo", "America/Bogota"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            values.append(df.select(parse_date_text(F.col("s")).cast("string")).first()[0])
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert values == ["2023-03-01 23:30:00"] * 3


def test_missing_tokens_and_blanks(spark):
    texts = MISSING_TOKENS + ["", " ", "\t\n", "NA ", "none", "0", " active", "Ana", "multi\nline"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(blank_to_null(F.col("s"))).collect()]
    n = len(MISSING_TOKENS)
    assert got[: n + 3] == [None] * (n + 3)
    assert got[n + 3:] == ["NA ", "none", "0", " active", "Ana", "multi\nline"]


def test_number_text(spark):
    values = [3001234567.0, 573001234567.0, 1.5, 0.1, float("nan"), None, -2.0, 0.0, 1e-7]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(number_text(F.col("x"))).collect()]
    assert got == ["3001234567", "573001234567", "1.5", "0.1", None, None, "-2", "0", "0.0000001"]


def test_decoded_cells(spark):
    rows = [
        ("e", "#N/A", False, False, None),
        ("b", "1", False, False, "TRUE"),
        ("b", "0", False, False, "FALSE"),
        ("s", "  ", False, False, None),
        ("s", "n/a", False, False, None),
        ("inlineStr", "Ana ", False, False, "Ana "),
        ("str", "REF-1", False, False, "REF-1"),
        ("n", "44986", True, False, "2023-03-01"),
        ("n", "43524", True, True, "2023-03-01"),
        ("n", "44986.4375", True, False, "2023-03-01 10:30:00"),
        ("n", "44986.99999999", True, False, "2023-03-02"),
        ("n", "3.001234567E9", False, False, "3001234567"),
        ("n", "2.5", False, False, "2.5"),
    ]
    df = spark.createDataFrame(rows, "t string, v string, ds boolean, d1904 boolean, want string")
    got = df.select(decoded_cell_text(F.col("t"), F.col("v"), F.col("ds"), F.col("d1904")).alias("x"), "want")
    for r in got.collect():
        assert r["x"] == r["want"]


def test_dataframe_typing_helpers(spark):
    from referlens.operators.typing import parse_dates, stringify_ids

    df = spark.createDataFrame([("2023-3-1", " 2023-03-02 10:00 ", 3001234567.0, "007"),
                                ("N/A", None, float("nan"), "  ")],
                               "created_at string, installed_at string, phone double, referral_code string")
    rows = stringify_ids(parse_dates(df)).collect()
    assert rows[0]["created_at"] == dt.datetime(2023, 3, 1)
    assert rows[0]["installed_at"] == dt.datetime(2023, 3, 2, 10, 0)
    assert (rows[0]["phone"], rows[0]["referral_code"]) == ("3001234567", "007")
    assert tuple(rows[1]) == (None, None, None, None)
