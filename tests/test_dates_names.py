"""Publication months and stored person lists."""

from pyspark.sql import functions as F

from newslens.functions.dates import utc_month
from newslens.functions.names import parse_name_list


def _months(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "d string")
    return [r.m for r in df.select(utc_month(F.col("d")).alias("m")).collect()]


def test_month_examples(spark):
    assert _months(spark, ["2021-03-04", "2021-03-31T23:30:00-02:00", "junk",
                           "19 November 2020"]) == ["2021-03", "2021-04", None, None]


def test_month_forms_and_bad_dates(spark):
    values = ["2021-03-04 10:00", "2021-03-04T10:00:00.123456+01:00", "2021-01-01T00:30:00+01:00",
              "2021-12-31T23:59:59Z", "2021-02-30", "", " 2021-03-04", None, "0000-00-00",
              "2021-13-01", "2021-03-04T25:00:00"]
    assert _months(spark, values) == ["2021-03", "2021-03", "2020-12", "2021-12", None, None,
                                      None, None, None, None, None]


def test_month_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert _months(spark, ["2021-03-01", "2021-03-31T23:30:00+00:00"]) == ["2021-03", "2021-03"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_parse_name_list(spark):
    rows = [("['Ann Lee', \"Pat O'Neil\", 'Bo Wu']",), ("[]",), ("",), (None,),
            ("['Zoë Ö', 'Zoë Ö']",)]
    df = spark.createDataFrame(rows, "p string")
    got = [r.n for r in df.select(parse_name_list(F.col("p")).alias("n")).collect()]
    assert got == [["Ann Lee", "Pat O'Neil", "Bo Wu"], [], [], None, ["Zoë Ö", "Zoë Ö"]]


def test_a_final_newline_makes_a_date_unreadable(spark):
    from newslens.functions.dates import utc_month

    rows = spark.createDataFrame([("2021-03-04\n",), ("2021-03-04",)], "d string")
    assert [r[0] for r in rows.select(utc_month(rows["d"])).collect()] == [None, "2021-03"]
