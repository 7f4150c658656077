import datetime as dt

from pyspark.sql import functions as F

from wardline.functions import codes, dates, text


def one(spark, col, data, schema):
    return [r[0] for r in spark.createDataFrame(data, schema).select(col).collect()]


def test_text_matching_ignores_case_and_trailing_spaces(spark):
    got = one(spark, text.text_is("a", "phone consultation"), [("Phone Consultation ",), (" Phone Consultation",), (None,)],
              "a string")
    assert got == [True, False, None]
    assert one(spark, text.text_contains("a", "CONS"), [("F2F consultation",)], "a string") == [True]


def test_concat_and_replace(spark):
    data = [("a", None), ("a", "b")]
    assert one(spark, text.concat_strict("x", "y"), data, "x string, y string") == [None, "ab"]
    assert one(spark, text.concat_lenient("x", "y"), data, "x string, y string") == ["a", "ab"]
    assert one(spark, text.replace_chain("x", [(" Insertion", ""), ("IUD/IUS", "IUD")]),
               [("IUD/IUS Insertion",)], "x string") == ["IUD"]
    assert one(spark, text.normalize_code("x"), [("ab1 2cd",)], "x string") == ["AB12CD"]
    assert one(spark, text.flatten_newlines("x"), [("a\nb\nc",)], "x string") == ["a|b|c"]


def test_year_boundaries_count_calendar_years(spark):
    got = one(spark, dates.year_boundaries("b", "s"), [(dt.date(2000, 12, 31), dt.date(2024, 1, 1))], "b date, s date")
    assert got == [24]


def test_weeks_days_label(spark):
    assert one(spark, dates.weeks_days_label("d"), [(65,), ((64 + 67) // 2,), (None,)], "d int") == \
        ["9w 2d", "9w 2d", "w d"]


def test_combine_date_time_rejects_bad_times(spark):
    data = [(dt.datetime(2025, 10, 2, 9), "13:45:00"), (dt.datetime(2025, 10, 2), "25:99:00"),
            (dt.datetime(2025, 10, 2), None), (dt.datetime(2025, 10, 2), "1pm")]
    got = one(spark, dates.combine_date_time("d", "t"), data, "d timestamp_ntz, t string")
    assert got == [dt.datetime(2025, 10, 2, 13, 45), None, None, None]


def test_previous_quarter():
    assert dates.previous_quarter("2025-08-15") == (dt.date(2025, 4, 1), dt.date(2025, 6, 30))
    assert dates.previous_quarter("2025-02-01") == (dt.date(2024, 10, 1), dt.date(2024, 12, 31))


def test_fallback_code_does_not_retry(spark):
    data = [("  ", "P1", None), (None, None, "X9"), (None, None, None), ("BAD", "P2", None)]
    got = one(spark, codes.fallback_code(["a", "b", "c"], ["BAD"], "V81999"), data, "a string, b string, c string")
    assert got == ["V81999", "X9", "V81999", "V81999"]


def test_recode_passes_unmapped_through(spark):
    col = codes.recode_values("e", {"mixed": "D"}, key=lambda c: F.lower(F.trim(c)))
    assert one(spark, col, [(" Mixed ",), ("Other",), (None,)], "e string") == ["D", "Other", None]
