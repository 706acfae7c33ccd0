"""Each job with reference SQL equals, as a bag of rows, that SQL run by DuckDB."""

import datetime
import math
import os

import duckdb
import pytest

from citycast import jobs
from citycast.oracles import ORACLE_SQL

TABLES = ["index_pages", "city_pages", "forecast_responses", "continent_codes",
          "continent_names", "country_stats", "stage_files"]


def _norm(v):
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def _bag(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def _duck(root, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t)}.parquet')")
    return con.sql(sql).fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_reference_sql(spark, data_dir, name, folder):
    root = os.path.join(data_dir, folder)
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    got = getattr(jobs, name)(spark, root).collect()
    want = _duck(root, ORACLE_SQL[name])
    assert len(got) == len(want)
    assert _bag(got) == _bag(want)
