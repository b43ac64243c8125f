"""Comparing results as multisets of rows, and counting how often rows are computed."""

import datetime as dt
import decimal
import math

import duckdb
from pyspark.sql import functions as F

TABLES = ["search_pages", "wire_lines", "landing_archive", "landing_capture"]


def duck(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return norm(int(v) if v == v.to_integral_value() else float(v))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", round(v, 6) if abs(v) < 1e6 else float(f"{v:.12g}"))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", v)
    if isinstance(v, (list, tuple)):
        return ("list", tuple(norm(x) for x in v))
    if isinstance(v, dict):
        return ("dict", tuple(sorted((k, norm(x)) for k, x in v.items())))
    if v is None:
        return ("null",)
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    return ("str", str(v))


def rows_of(records):
    return sorted((tuple(norm(x) for x in r) for r in records), key=repr)


def assert_same(spark_df, tables_dir: str, sql: str):
    names, expected = duck(tables_dir, sql)
    assert spark_df.columns == names, (spark_df.columns, names)
    got = rows_of(tuple(r) for r in spark_df.collect())
    exp = rows_of(expected)
    if got != exp:
        missing = [r for r in exp if r not in set(got)][:3]
        extra = [r for r in got if r not in set(exp)][:3]
        raise AssertionError(f"{len(got)} rows vs {len(exp)} expected; missing {missing}; extra {extra}")


def counting(spark, kind="string"):
    """A column function that returns its argument, and how often it has run."""
    runs = spark.sparkContext.accumulator(0)

    def same_value(value):
        runs.add(1)
        return value

    return F.udf(same_value, kind).asNondeterministic(), runs
