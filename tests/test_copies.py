"""Stored copies are removed without shuffling what is wide."""

from citycast import jobs
from citycast.operators import copies


def exchanges(df):
    """Lines of the plan that shuffle or broadcast rows, with the columns below them."""
    plan = df._jdf.queryExecution().executedPlan()
    found = []

    def visit(node):
        if "Exchange" in node.nodeName():
            found.append([a.name() for a in _list(node.output())])
        for child in _list(node.children()):
            visit(child)

    visit(plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan)
    return found


def _list(seq):
    return [seq.apply(i) for i in range(seq.size())]


def test_no_exchange_carries_a_body(spark, data_dir):
    folder = f"{data_dir}/odd"
    for job in (jobs.flatten_core, jobs.flatten_full, jobs.parse_forecast, jobs.extract_cities):
        moved = exchanges(job(spark, folder))
        assert moved and not any({"body", "doc", "entries"} & set(columns) for columns in moved), job.__name__


def test_each_key_once(spark, scratch, monkeypatch):
    rows = spark.createDataFrame([(i % 70, f"body {i % 70}") for i in range(100)], "id long, body string").repartition(3)
    want = [(i, f"body {i}") for i in range(70)]
    rows.write.parquet(f"{scratch}/rows")
    stored = spark.read.parquet(f"{scratch}/rows")
    for source in (rows, stored, stored.filter("id >= 0").select("id", "body")):
        assert sorted(map(tuple, copies.each_once(source, "id").collect())) == want
    assert copies.each_once(stored.filter("id > 40"), "id").count() == 29
    monkeypatch.setattr(copies, "REPEATED_KEYS", 5)
    assert sorted(map(tuple, copies.each_once(stored, "id").collect())) == want
