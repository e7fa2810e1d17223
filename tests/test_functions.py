from datetime import date, timedelta

import pytest
from pyspark.sql.functions import lit

from starload.functions import dates
from starload.functions.draws import deterministic_randint
from starload.functions.text import (
    matches_pattern,
    lower_ascii,
    replace_delimiters,
    split_fields,
)
from tests.support import parse_timestamp, to_multiset, day, create_df, create_session


def test_date_dimension_has_inclusive_bounds_and_sequential_keys(spark):
    days = dates.build_date_dimension(spark).orderBy("date").collect()
    assert [row.date_sk for row in days] == list(range(1, 14_612))
    assert tuple(days[0]) == (1, day("2010-01-01"), 1, "January", 1, 2010)
    assert tuple(days[5172]) == (5173, day("2024-02-29"), 2, "February", 1, 2024)
    assert days[-1].date == dates.OPEN_END_DATE


def test_date_dimension_is_empty_for_reversed_bounds(spark):
    assert dates.build_date_dimension(
        spark, day("2024-01-03"), day("2024-01-01")
    ).isEmpty()


def test_parse_day_accepts_dates_without_leading_zeros():
    assert (
        dates.parse_day("2018-1-5")
        == dates.parse_day("2018-01-05")
        == day("2018-01-05")
    )


def test_get_load_day_returns_day_before_run_date():
    assert dates.get_load_day(day("2024-03-01")) == day("2024-02-29")
    yesterday = date.today() - timedelta(days=1)
    assert yesterday <= dates.get_load_day() < date.today()


def test_timestamp_functions_ignore_session_time_zone_in_dst_gap(spark):
    session = create_session(spark, {"spark.sql.session.timeZone": "America/New_York"})
    timestamps = [
        (
            parse_timestamp("2024-03-10 02:30:00.5"),
            parse_timestamp("2024-03-10 01:30:01"),
        )
    ]
    df = create_df(session, "a timestamp_ntz, b timestamp_ntz", timestamps).select(
        dates.truncate_to_hour("a"),
        dates.seconds_between("a", "b"),
        dates.is_on_day("a", day("2024-03-10")),
    )
    assert tuple(df.first()) == (parse_timestamp("2024-03-10 02:00"), -3599, True)


def test_in_time_range_includes_start_and_excludes_end(spark):
    timestamps = [
        "2024-02-29 23:59:59.999999",
        "2024-03-01",
        "2024-03-02 23:59:59",
        "2024-03-03",
    ]
    df = create_df(
        spark,
        "t timestamp_ntz",
        [(None,), *((parse_timestamp(text),) for text in timestamps)],
    )
    filtered = df.filter(dates.in_time_range("t", day("2024-03-01"), day("2024-03-03")))
    assert to_multiset(filtered) == to_multiset(
        (parse_timestamp(text),) for text in timestamps[1:3]
    )


@pytest.mark.parametrize("separator", ["\t", "\x01", ",", "|", ".", "x"])
def test_split_fields_preserves_empty_fields(spark, separator):
    line = lit(separator.join(["", "a", "", ""]))
    assert spark.range(1).select(split_fields(line, separator)).first()[0] == [
        "",
        "a",
        "",
        "",
    ]


def test_text_expressions(spark):
    df = spark.range(1).select(
        replace_delimiters(lit("a\r\nb\x01c\td"), "\t"),
        replace_delimiters(lit("a\tb,c"), ","),
        lower_ascii(lit("ÉLM St")),
        matches_pattern(lit("12\n"), "[0-9]+"),
    )
    assert tuple(df.first()) == ("a  b c d", "a\tb c", "Élm st", False)


def test_deterministic_randint_rejects_empty_range(spark):
    with pytest.raises(ValueError, match="empty"):
        deterministic_randint("id", 0, "amounts", 5, 4)
