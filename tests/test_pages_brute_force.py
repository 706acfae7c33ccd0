"""Listing extraction compared with a regex re-extraction of the same stored pages."""

import html as htmllib
import os
import re

import pytest

from citycast import jobs
from citycast.session import read_table

# Characters with the Unicode White_Space property.
WHITE = ("\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
         "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")


def cell_text(fragment):
    return htmllib.unescape(re.sub(r"<[^>]*>", "", fragment)).strip(WHITE)


def rows_of(body, class_token):
    tables = re.findall(r"<table([^>]*)>(.*?)</table>", body or "", re.S)
    for attrs, inner in tables:
        m = re.search(r'class="([^"]*)"', attrs)
        if class_token is None or (m and class_token in m.group(1).split()):
            tb = re.search(r"<tbody[^>]*>(.*?)</tbody>", inner, re.S)
            if tb is None:
                return "no_tbody", []
            out = []
            for tr in re.findall(r"<tr[^>]*>(.*?)</tr>", tb.group(1), re.S):
                th = re.search(r"<th[^>]*>(.*?)</th>", tr, re.S)
                td = re.search(r"<td[^>]*>(.*?)</td>", tr, re.S)
                out.append((cell_text(th.group(1)) if th else None,
                            cell_text(td.group(1)) if td else None))
            return "ok", out
    return "no_table", []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_city_pages(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    pages = read_table(spark, root, "city_pages").select("page_id", "status", "body").distinct().collect()
    want = []
    for p in pages:
        if p.status != 200:
            continue
        outcome, rows = rows_of(p.body, None)
        if outcome == "ok" and rows and all(th is not None and td is not None for th, td in rows):
            want += [(p.page_id, i, th, td) for i, (th, td) in enumerate(rows)]
    got = [tuple(r) for r in jobs.extract_cities(spark, root)
           .select("page_id", "row_pos", "city", "population").collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_index_pages(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    pages = read_table(spark, root, "index_pages").filter("status = 200").collect()
    want = []
    for p in pages:
        outcome, rows = rows_of(p.body, "wpr-table")
        want += [(p.fetch_id, i, td) for i, (_, td) in enumerate(rows)]
    got = [tuple(r) for r in jobs.extract_countries(spark, root)
           .select("fetch_id", "row_pos", "country_name").collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_skipped_city_page_reasons(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    pages = read_table(spark, root, "city_pages").select("page_id", "status", "body").distinct().collect()
    want = {}
    for p in pages:
        if p.status != 200:
            want[p.page_id] = "fetch_failed"
            continue
        outcome, rows = rows_of(p.body, None)
        if outcome != "ok":
            want[p.page_id] = outcome
        elif any(th is None or td is None for th, td in rows):
            want[p.page_id] = "bad_row"
        elif not rows:
            want[p.page_id] = "empty"
    got = {r.page_id: r.reason for r in jobs.skipped_city_pages(spark, root).collect()}
    assert got == want


def test_fail_policy_fails_on_stored_unparseable_pages(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    reasons = {r.reason for r in jobs.skipped_city_pages(spark, root).collect()}
    assert reasons & {"no_tbody", "bad_row"}
    with pytest.raises(Exception, match="unparseable city page"):
        jobs.extract_cities(spark, root, "fail").collect()
