import datetime

import pytest

from citycast.sources import html

# Pages made up for the test, with decoy tables, nested tags and entities.
INDEX = """<html><body>
<table class="wide"><tbody><tr><th>Updated</th><td>decoy</td></tr></tbody></table>
<table class="wide wpr-table"><thead><tr><th>#</th><th>Country</th></tr></thead><tbody>
<tr><th>1</th><td> <a href="/cities/x"><span class="nm">North</span> &amp; Veldt<br></a>&nbsp;</td><td>9,100</td></tr>
<tr><th>2</th><td>
Côte d'Ombrelle </td><td>5</td></tr>
</tbody></table></body></html>"""

CITY = """<table class="promo"><tbody><tr><th>Promo</th><td>1</td></tr></tbody></table>
<table><tbody><tr><th>Port Amsel</th><td>1,204,000</td></tr></tbody></table>"""


def test_ranking_table_skips_decoy_and_joins_descendant_text():
    outcome, rows = html.parse_listing(INDEX, "wpr-table", need_th=False, need_td=True)
    assert outcome == html.OK
    assert rows == [["1", " North & Veldt "], ["2", "\nCôte d'Ombrelle "]]


def test_first_table_of_any_class_is_taken():
    outcome, rows = html.parse_listing(CITY, None, need_th=True, need_td=True)
    assert (outcome, rows) == (html.OK, [["Promo", "1"]])


@pytest.mark.parametrize("body,outcome", [
    ("<p>nothing</p>", html.NO_TABLE),
    ("<table class='wide'><tbody><tr><td>a</td></tr></tbody></table>", html.NO_TABLE),
    ("<table class='wpr-table'><tr><td>a</td></tr></table>", html.NO_TBODY),
    ("<table class='wpr-table'><tbody><tr><th>1</th></tr></tbody></table>", html.BAD_ROW),
    ("<table class='wpr-table'><tbody></tbody></table>", html.EMPTY),
    (None, html.NO_TABLE),
])
def test_page_outcomes(body, outcome):
    assert html.parse_listing(body, "wpr-table", need_th=False, need_td=True)[0] == outcome


def _pages(spark, rows):
    return spark.createDataFrame(rows, "page_id bigint, slug string, page_no int, run_date date, "
                                       "fetched_at timestamp, status int, body string, error string")


def test_extract_cities_policies(spark):
    d = datetime.date(2026, 6, 1)
    t = datetime.datetime(2026, 6, 1, 6, 0)
    good = "<table><tbody><tr><th>&nbsp;Kessary </th><td>412,000</td></tr><tr><th>Kessary</th><td></td></tr></tbody></table>"
    footer = "<table><tbody><tr><th>A</th><td>1</td></tr><tr><td>total</td></tr></tbody></table>"
    rows = [(1, "a", 1, d, t, 200, good, None), (1, "a", 1, d, t, 200, good, None),
            (2, "b", 1, d, t, 200, footer, None), (3, "c", 1, d, t, 404, "gone", None),
            (4, "d", 1, d, t, None, None, "timeout"), (5, "e", 1, d, t, 200, "<p/>", None)]
    pages = _pages(spark, rows)
    got = sorted(tuple(r) for r in html.extract_cities(pages, "skip")
                 .select("page_id", "row_pos", "city", "population").collect())
    assert got == [(1, 0, "Kessary", "412,000"), (1, 1, "Kessary", "")]
    reasons = dict((r.page_id, r.outcome) for r in html.parse_city_pages(pages)
                   .select("page_id", "outcome").distinct().collect())
    assert reasons == {1: "ok", 2: "bad_row", 3: "fetch_failed", 4: "fetch_failed", 5: "no_table"}
    with pytest.raises(Exception, match="unparseable city page"):
        html.extract_cities(pages, "fail").collect()


def test_extract_countries_fails_on_table_without_tbody(spark):
    d = datetime.date(2026, 6, 1)
    t = datetime.datetime(2026, 6, 1, 6, 0)
    schema = "fetch_id bigint, run_date date, fetched_at timestamp, status int, body string, error string"
    ok = spark.createDataFrame([(1, d, t, 200, INDEX, None)], schema)
    got = [tuple(r) for r in html.extract_countries(ok).select("row_pos", "country_name", "slug").collect()]
    assert got == [(0, "North & Veldt", "north-&-veldt"), (1, "Côte d'Ombrelle", "côte-d'ombrelle")]
    broken = spark.createDataFrame(
        [(2, d, t, 200, "<table class='wpr-table'><tr><td>x</td></tr></table>", None)], schema)
    with pytest.raises(Exception, match="unparseable index page"):
        html.extract_countries(broken).collect()
