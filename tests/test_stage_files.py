import datetime

from citycast.operators import loading
from citycast.sources import stage_csv

HEADER = "city,date,hour,temperature,windspeed,winddirection,weathercode"
AT = datetime.datetime(2026, 6, 1, 7, 0)


def stage_files(spark):
    # Stage files made up for the test; "mixed.csv" is deliberately corrupted line by line.
    good = (HEADER + "\r\n" + '"Port, ""Amsel""",2026-06-01,03:00:00,1.5,2.0,270.0,801\r\n'
            + "Kessary,,06:00:00,,,,\r\n\r\n")
    mixed = (HEADER.upper() + "\n" + "A,2026-06-01,00:00:00,1,2,3,4\n" + "B,2026-06-01,00:00:00,1,2\n"
             + "C,2026-02-30,00:00:00,1,2,3,4\n" + "D,2026-06-01,00:00:00,n/a,2,3,4\n"
             + 'E,"2026-06-01,00:00:00,1,2,3,4\n' + "F,2026-06-01,00:00:00,1,2,270.5,4\n"
             + "G,2026-06-01,00:00:00, 1,2,3,4\n" + "H,2026-06-01,00:00:00,1,2,3,4,5\n")
    rows = [(1, "good.csv", "basic", AT, good), (2, "mixed.csv", "basic", AT, mixed),
            (3, "blank.csv", "basic", AT, ""), (4, "header.csv", "basic", AT, HEADER + "\n"),
            (5, "other.csv", "enriched", AT, HEADER + ",country,continent\nA,2026-06-01,x,1,2,3,4,NV,\n")]
    return spark.createDataFrame(rows, "file_id bigint, file_name string, layout string, "
                                       "written_at timestamp, content string")


def test_scan_by_position(spark):
    rows = {(r.file_name, r.line_no): r for r in
            stage_csv.scan_stage_csv(stage_files(spark), "basic").collect()}
    assert sorted(rows) == [("good.csv", 2), ("good.csv", 3)] + [("mixed.csv", i) for i in range(2, 10)]
    first = rows[("good.csv", 2)]
    assert (first._corrupt, first.city, first.winddirection) == (False, 'Port, "Amsel"', "270.0")
    assert rows[("good.csv", 3)].date is None
    assert rows[("mixed.csv", 3)]._corrupt and rows[("mixed.csv", 3)].city is None
    assert rows[("mixed.csv", 6)]._corrupt
    assert rows[("mixed.csv", 9)]._corrupt
    empty = stage_csv.scan_skip_empty(stage_files(spark).filter("file_id in (3, 4)"), "basic")
    assert empty.count() == 0 and empty.columns == ["file_name", "line_no", "city", "date", "hour"]


def test_cast_rules(spark):
    scanned = stage_csv.scan_stage_csv(stage_files(spark), "basic")
    cast = {(r.file_name, r.line_no): r for r in loading.cast_to_sink(scanned).collect()}
    assert cast[("good.csv", 2)].winddirection == 270.0 and not cast[("good.csv", 2)].bad
    assert cast[("good.csv", 2)].date == datetime.date(2026, 6, 1)
    assert not cast[("good.csv", 3)].bad
    bad = sorted(k[1] for k, r in cast.items() if k[0] == "mixed.csv" and r.bad)
    assert bad == [3, 4, 5, 6, 8, 9]


def test_bulk_load_policies_and_report(spark):
    files = stage_files(spark)
    skip = loading.bulk_load_skip_file(files, None, "basic")
    assert sorted(r.line_no for r in skip.loaded.collect()) == [2, 3]
    assert (skip.loaded_count, skip.rejected_count) == (2, 8)
    cont = loading.bulk_load_continue(files, None, None, "basic")
    loaded = {(r.file_name, r.line_no): r.loaded for r in cont.loaded.collect()}
    assert sum(loaded.values()) == 4 and len(loaded) == 10
    assert cont.loaded_count + cont.rejected_count == len(loaded)
    assert sorted(r.line_no for r in cont.rejected.collect()) == [3, 4, 5, 6, 8, 9]
    report = {r.file_name: tuple(r)[1:] for r in loading.bulk_load_report(files).collect()}
    assert report == {"good.csv": ("basic", 2, 0, 2, 2), "mixed.csv": ("basic", 8, 6, 0, 2),
                      "blank.csv": ("basic", 0, 0, 0, 0), "header.csv": ("basic", 0, 0, 0, 0),
                      "other.csv": ("enriched", 1, 0, 1, 1)}
