import collections
import datetime as dt
import decimal
import glob
import os

import duckdb


# Field names of the struct types in query outputs; other dicts are maps.
STRUCT_FIELDS = {"title", "date", "trial", "pubmed"}


def norm(v):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        if v and set(v) <= STRUCT_FIELDS:
            return tuple(norm(x) for x in v.values())
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def rows(df):
    return collections.Counter(tuple(norm(x) for x in r) for r in df.collect())


def duck_rows(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for p in glob.glob(os.path.join(folder, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(p)[:-8]} AS SELECT * FROM read_parquet('{p}')")
    return collections.Counter(tuple(norm(x) for x in r) for r in con.execute(sql).fetchall())
