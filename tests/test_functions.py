"""Tests for parsers and other column expressions. The malformed inputs are synthetic."""

import csv
import io
import random
from datetime import date

import pytest
from pyspark.sql.functions import explode, lit

from tests.brute_force import parse_date_or_none
from tidebook.functions.dates import (
    count_distinct_days_in_month,
    format_compact_date,
    parse_compact_date,
)
from tidebook.functions.delimited import (
    split_csv_fields,
    format_line,
    parse_header,
    unquote,
)
from tidebook.functions.numbers import parse_decimal, parse_integer, truncated_mean
from tidebook.periods import Period


def evaluate(spark, texts, column):
    return [
        row[0]
        for row in spark.createDataFrame(zip(texts), "text string")
        .select(column)
        .collect()
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_compact_date_accepts_only_valid_dates(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    years = (0, 1, 999, 1582, 1900, 2000, 2014, 2016, 9999)
    texts = [
        f"{y:04d}{m:02d}{d:02d}" for y in years for m in range(14) for d in range(33)
    ]
    rng = random.Random(0)
    for _ in range(2000):
        pos = rng.randrange(9)
        texts.append(
            "20140815"[:pos]
            + rng.choice(" +-.eT\n\t٣")
            + "20140815"[pos + rng.randrange(2) :]
        )
    texts += [None, "", "0010101 ", "+0010101", "-0010101"]
    assert evaluate(spark, texts, parse_compact_date("text")) == [
        parse_date_or_none(text) for text in texts
    ]


def test_format_compact_date_handles_day_skipped_by_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "Pacific/Apia"})
    dates_df = spark.createDataFrame(
        [(date(2011, 12, 30),), (date(987, 6, 5),)], "report_date date"
    )
    assert [row[0] for row in dates_df.select(format_compact_date()).collect()] == [
        "20111230",
        "09870605",
    ]


def test_parse_integer_accepts_only_digits_sign_and_padding(spark):
    valid = {
        "7": 7,
        " -7 ": -7,
        "+007": 7,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    invalid = [
        None,
        "",
        " ",
        "-",
        "7.",
        "7.0",
        "1e3",
        "\t7",
        "7\n",
        "7\x7f",
        "- 7",
        "1 2",
        "7L",
        "٣",
        str(2**63),
    ]
    assert evaluate(spark, [*valid, *invalid], parse_integer("text")) == [
        *valid.values(),
        *[None] * len(invalid),
    ]
    assert evaluate(
        spark, [str(2**31 - 1), str(2**31)], parse_integer("text", "int")
    ) == [2**31 - 1, None]


def test_parse_decimal_accepts_only_fixed_point_notation(spark):
    valid = {"7": 7.0, " -7.25 ": -7.25, ".5": 0.5, "+3.": 3.0}
    invalid = [
        None,
        "",
        ".",
        "1e3",
        "NaN",
        "Infinity",
        "1d",
        "0x10",
        "1,200",
        "1.2.3",
        "\t7",
    ]
    assert evaluate(spark, [*valid, *invalid], parse_decimal("text")) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_split_csv_fields_round_trips_csv_writer_output(spark, quoting):
    rng = random.Random(1)
    records = [
        [
            "".join(rng.choices('a ,"\\é', k=rng.randrange(5)))
            for _ in range(rng.randint(1, 5))
        ]
        for _ in range(500)
    ]
    records.append(['x, "y" ' * 20_000, ""])
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    lines_df = spark.createDataFrame(
        enumerate(buffer.getvalue().splitlines()), "n int, line string"
    )
    fields_df = lines_df.select(
        "n", explode(split_csv_fields("line")).alias("field")
    ).select("n", unquote("field"))
    assert fields_df.collect() == [
        (n, field) for n, record in enumerate(records) for field in record
    ]


def test_parse_header_unquotes_and_lowercases_names(spark):
    assert evaluate(spark, ['User_Id,"A ""b"", c","",'], parse_header("text")) == [
        ["user_id", 'a "b", c', "", ""]
    ]


def test_format_line_writes_null_as_empty_field(spark):
    assert evaluate(spark, [None], format_line(lit(1), "text", lit(3))) == ["1  3"]


def test_truncated_mean_rounds_toward_zero_without_precision_loss(spark):
    rows = [
        ("negative", -1),
        ("negative", -2),
        ("large", 2**60 + 1),
        ("large", 2**60 + 2),
        ("none", None),
    ]
    means_df = (
        spark.createDataFrame(rows, "key string, n long")
        .groupBy("key")
        .agg(truncated_mean("n"))
    )
    assert dict(means_df.collect()) == {
        "negative": -1,
        "large": 2**60 + 1,
        "none": None,
    }


def test_count_distinct_days_handles_31_day_month_with_duplicates(spark):
    dates_df = spark.createDataFrame(
        [(date(2014, 8, d),) for d in [*range(1, 32), 31]], "report_date date"
    )
    assert dates_df.agg(count_distinct_days_in_month()).first()[0] == 31


@pytest.mark.parametrize(
    ("text", "period"),
    [
        ("2016-02", Period(date(2016, 2, 1), date(2016, 2, 29))),
        ("2014-03-01", Period.day(date(2014, 3, 1))),
        ("2014-07-01:2014-08-31", Period(date(2014, 7, 1), date(2014, 8, 31))),
        (":2014-08-31", Period.through(date(2014, 8, 31))),
    ],
)
def test_period_parse_and_str_round_trip(text, period):
    assert Period.parse(text) == period == Period.parse(str(period))


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError, match="after its end"):
        Period.parse("2014-08-02:2014-08-01")
