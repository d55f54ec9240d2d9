import datetime
import decimal
import math


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def assert_same(df, con, sql):
    got = rows_of(df.collect())
    exp = rows_of(con.execute(sql).fetchall())
    assert len(got) == len(exp)
    assert got == exp


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
