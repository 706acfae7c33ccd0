import datetime


from citycast.operators import diagnostics as D
from citycast.operators import geography as G

# Lookup rows made up for the test, with repeated and null keys.
CODES = [(0, "NV", None), (1, "NV", "Europe"), (2, "NA", "Africa"), (3, "na", "Asia"),
         (4, "QX", "Oceania"), (5, "QX", "Asia"), (6, None, "Europe")]
NAMES = [(0, "North Veldt", "Europe"), (1, "North Veldt ", "Asia"), (2, "Micas", "Antarctica"),
         (3, "Micas", "Oceania"), (4, None, "Asia"), (5, "Telgar", None), (6, "Ulnes", "oceania")]


def codes(spark):
    return spark.createDataFrame(CODES, "row_pos bigint, cca2 string, continent string")


def names(spark):
    return spark.createDataFrame(NAMES, "row_pos bigint, country string, continent string")


def test_lookup_continent_first_match_and_unknown(spark):
    docs = spark.createDataFrame([(1, "NV"), (2, "NA"), (3, "na"), (4, "ZZ"), (5, None), (6, "QX")],
                                 "response_id bigint, country string")
    got = {r.response_id: r.continent for r in G.lookup_continent(docs, codes(spark)).collect()}
    assert got == {1: None, 2: "Africa", 3: "Asia", 4: "unknown", 5: "unknown", 6: "Oceania"}


def test_join_by_code_multiplies_and_keeps_unmatched(spark):
    rows = spark.createDataFrame([(1, 0, "QX"), (2, 0, "ZZ"), (3, 0, None)],
                                 "response_id bigint, entry_pos int, country string")
    got = sorted((r.response_id, r.lookup_row_pos, r.continent)
                 for r in G.join_continent_by_code(rows, codes(spark)).collect())
    assert got == [(1, 4, "Oceania"), (1, 5, "Asia"), (2, None, None), (3, None, None)]


def test_join_by_name_routing_and_filter(spark):
    d = datetime.date(2026, 6, 1)
    cities = spark.createDataFrame(
        [(d, "North Veldt", 1, 0, "A", "1"), (d, "Micas", 2, 0, "B", "2"), (d, "Telgar", 3, 0, "C", ""),
         (d, "Ulnes", 4, 0, "D", "4"), (d, "Nowhere", 5, 0, "E", "5")],
        "run_date date, country_name string, page_id bigint, row_pos int, city string, population string")
    routed = G.join_continent_by_name(cities, names(spark))
    assert routed.count() == 6
    kept = sorted((r.city, r.route_continent) for r in G.filter_continents(routed).collect())
    assert kept == [("A", "Europe"), ("B", "Oceania")]
    unrouted = sorted((r.country_name, r.route_continent, r.n_city_rows)
                      for r in D.unrouted_cities(routed).collect())
    assert unrouted == [("Micas", "Antarctica", 1), ("Nowhere", None, 1), ("Telgar", None, 1),
                        ("Ulnes", "oceania", 1)]


def test_lookup_key_conflicts(spark):
    got = sorted(tuple(r) for r in D.lookup_key_conflicts(codes(spark), names(spark)).collect())
    assert got == [("code", "NV", 2, 1, None), ("code", "QX", 2, 2, "Oceania"),
                   ("name", "Micas", 2, 2, "Antarctica")]


def test_run_index_fetch_takes_latest_even_if_failed(spark):
    d1, d2 = datetime.date(2026, 6, 1), datetime.date(2026, 6, 2)
    t = lambda h: datetime.datetime(2026, 6, 1, h)
    pages = spark.createDataFrame(
        [(1, d1, t(6), 200, "x", None), (2, d1, t(7), 503, "", None),
         (3, d2, t(6), 200, "y", None), (4, d2, t(6), 200, "z", None)],
        "fetch_id bigint, run_date date, fetched_at timestamp, status int, body string, error string")
    got = sorted(r.fetch_id for r in G.run_index_fetch(pages).collect())
    assert got == [2, 4]


def test_union_aligns_by_name(spark):
    from pyspark.sql import types as T
    a = spark.createDataFrame([(1, 2)], "x int, y int")
    b = spark.createDataFrame([(3.5, "q")], "x double, z string")
    schema = T.StructType([T.StructField("z", T.StringType()), T.StructField("x", T.DoubleType()),
                           T.StructField("y", T.IntegerType())])
    got = [tuple(r) for r in G.union_forecasts([a, b], schema).collect()]
    assert got == [(None, 1.0, 2), ("q", 3.5, None)]
    assert G.ensure_column(a).select("continent").first()[0] == "Unknown"
    with_col = spark.createDataFrame([(None,)], "continent string")
    assert G.ensure_column(with_col).first()[0] is None


def test_missing_lookup_file_fails_at_once(spark, scratch):
    import pytest

    from citycast.sources import tables
    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        tables.scan_continent_codes(spark, f"{scratch}/no-such-folder")


def test_scan_lookup_csv_keeps_text_and_file_order(spark, scratch):
    import os

    import pytest

    from citycast.sources import tables
    # A small lookup file made up for the test.
    folder = os.path.join(scratch, "lookup")
    os.makedirs(folder)
    with open(os.path.join(folder, "codes.csv"), "w") as f:
        f.write("cca2,Continent,note\nNV,Europe,x\nNA,Africa,\nNV,,dup\nna,Asia,\"a, b\"\n")
    df = tables.scan_lookup_csv(spark, folder, ["cca2", "Continent"])
    assert [tuple(r) for r in df.orderBy("row_pos").collect()] == [
        (0, "NV", "Europe"), (1, "NA", "Africa"), (2, "NV", None), (3, "na", "Asia")]
    with pytest.raises(Exception):
        tables.scan_lookup_csv(spark, folder, ["cca2", "missing"]).collect()
