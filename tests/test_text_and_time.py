from pyspark.sql import functions as F

from citycast.functions.text import city_page_path, slugify, strip_text
from citycast.functions.time import epoch_date, epoch_datetime, epoch_hour


def test_strip_text_removes_unicode_outer_space_only(spark):
    rows = [("  Port Amsel\n",), ("\tNorth  Veldt\r\n",), ("plain",), (None,), ("　",)]
    df = spark.createDataFrame(rows, "s string")
    once = df.select(strip_text(F.col("s")).alias("t"))
    twice = once.select(strip_text(F.col("t")).alias("t"))
    got = [r.t for r in once.collect()]
    assert got == ["Port Amsel", "North  Veldt", "plain", None, ""]
    assert [r.t for r in twice.collect()] == got


def test_slugify_keeps_punctuation_and_each_space(spark):
    df = spark.createDataFrame([("Côte d'Ivoire",), ("Tarn & Vessel  Isles",), ("ÉIRE",)], "s string")
    got = [r.x for r in df.select(slugify(F.col("s")).alias("x")).collect()]
    assert got == ["côte-d'ivoire", "tarn-&-vessel--isles", "éire"]
    path = df.select(city_page_path(slugify(F.col("s"))).alias("p")).first().p
    assert path == "/cities/côte-d'ivoire"


def test_epoch_text_is_utc_in_any_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("America/New_York", "Asia/Kolkata", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            df = spark.createDataFrame([(1710037800,), (0,), (-1,), (None,)], "s bigint")
            got = df.select(epoch_date(F.col("s")).alias("d"), epoch_hour(F.col("s")).alias("h"),
                            epoch_datetime(F.col("s")).alias("t")).collect()
            assert [tuple(r) for r in got] == [
                ("2024-03-10", "02:30:00", "2024-03-10 02:30:00"),
                ("1970-01-01", "00:00:00", "1970-01-01 00:00:00"),
                ("1969-12-31", "23:59:59", "1969-12-31 23:59:59"),
                (None, None, None),
            ]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
