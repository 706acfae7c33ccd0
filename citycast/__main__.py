"""Run one named job over a folder of landing tables and write its result as Parquet.

    python -m citycast <job> <landing-folder> <output-folder>
    python -m citycast --list
"""

from __future__ import annotations

import inspect
import sys

from citycast import jobs


def job_names() -> list[str]:
    """Jobs of the form ``job(spark, folder)`` defined in :mod:`citycast.jobs`."""
    out = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "root"]:
            out.append(name)
    return sorted(out)


def main(argv: list[str]) -> int:
    if argv[:1] == ["--list"]:
        print("\n".join(job_names()))
        return 0
    if len(argv) != 3 or argv[0] not in job_names():
        print(__doc__.strip(), file=sys.stderr)
        return 2
    from pyspark.sql import SparkSession

    from citycast import conf

    name, folder, output = argv
    spark = conf.apply(SparkSession.builder.appName(f"citycast-{name}")).getOrCreate()
    getattr(jobs, name)(spark, folder).write.mode("errorifexists").parquet(output)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
