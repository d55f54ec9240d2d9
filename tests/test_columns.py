"""Column expressions on small rows built here, including odd ones."""

from pyspark.sql import functions as F

from logweave.functions import text as T
from logweave.functions import times
from logweave.functions.fields import field, join_fields, split_line
from logweave.functions.network import ip_number


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_split_keeps_trailing_empty_fields_and_ignores_quotes(spark):
    assert one(spark, F.size(split_line("v", ",")), "x,,") == 3
    assert one(spark, F.size(split_line("v", ",")), '"a,b",c') == 3
    assert one(spark, split_line("v", "|"), "a|b||") == ["a", "b", "", ""]
    assert one(spark, split_line("v", "\t"), "a\tb") == ["a", "b"]
    assert one(spark, field(split_line("v", ","), 5), "a,b") is None


def test_words_follow_single_space_rule(spark):
    assert one(spark, T.words(F.col("v")), "a  b ") == ["a", "", "b"]
    assert one(spark, T.words(F.col("v")), " a") == ["", "a"]
    assert one(spark, T.words(F.col("v")), "   ") is None
    assert one(spark, T.words(F.col("v")), "a\tb　c") == ["a\tb　c"]


def test_collapse_tabs(spark):
    assert one(spark, T.collapse_tabs(F.col("v")), "a\t\t\tb\tc  d") == "a b c  d"


def test_ip_numbers(spark):
    assert one(spark, ip_number(F.col("v")), "1.2.3.4") == 16909060
    assert one(spark, ip_number(F.col("v")), "255.255.255.255") == 4294967295
    # malformed addresses made up for the test
    for bad in ["1.2.3", "256.1.1.1", " 1.2.3.4", "1.2.3.400", "1.2.3.4.5", "", "1.2.3.4000"]:
        assert one(spark, ip_number(F.col("v")), bad) is None


def test_keywords(spark):
    m = "http://www.seekr.example/s?wd="
    kw = lambda u, **k: one(spark, T.keyword_after(F.col("v"), **k), u)
    assert kw(m + "x&y=1") == "x"
    assert kw(m + "x") is None
    assert kw(m + "&y=1") is None
    assert kw(m + "x", allow_last=True) == "x"
    assert one(spark, T.decode_form(F.col("v")), "a+b%20c%E8%80%83") == "a b c考"
    # deliberately broken percent escapes, made up for the test
    assert one(spark, T.decode_form(F.col("v")), "bad%ZZ") is None
    assert one(spark, T.decode_form(F.col("v")), "bad%FF") is None


def test_hosts(spark):
    assert one(spark, T.url_host(F.col("v")), "http://a.b:80/x") == "a.b"
    assert one(spark, T.url_host(F.col("v")), "https://a_b c/x?y") == "a_b c"
    assert one(spark, T.url_host(F.col("v")), "a.b/x") is None
    assert one(spark, T.bare_host(F.col("v")), "www.a.org/p") == "www.a.org"
    assert one(spark, T.bare_host(F.col("v")), "www.a.org") is None


def test_noise_and_allowed_hosts(spark):
    urls = ["h/a.jsp", "h/a.css", "/a", "123", "h", "h/a", ""]
    df = spark.createDataFrame([(u,) for u in urls], "v string")
    kept = [r[0] for r in df.where(~T.is_noise_url(F.col("v"))).collect()]
    assert kept == ["h/a"]
    urls = ["xwww.a.org/p", "http://www.a.org/p", "www.a.org"]
    df = spark.createDataFrame([(u,) for u in urls], "v string")
    host = T.bare_host(F.col("v"))
    kept = [r[0] for r in df.where(~T.is_noise_url(F.col("v")) & T.ends_with_any(host, ["www.a.org"])).collect()]
    assert kept == ["xwww.a.org/p"]


def test_middle_token_removed(spark):
    assert one(spark, T.drop_middle_token(F.col("v")), "2020-01-07 (2) 10:00:00") == "2020-01-07 10:00:00"


def test_last_key_value(spark):
    line = "USERIP=1,USERIP=2,USERIP=3"
    assert one(spark, T.last_value(F.col("v"), "USERIP"), line) == "2"
    assert one(spark, T.last_value(F.col("v"), "ACCOUNTID"), line) is None


def test_first_label(spark):
    pairs = [("b", "B"), ("a", "A"), ("b", "C")]
    assert one(spark, T.first_label(F.col("v"), pairs), "xab") == "B"
    assert one(spark, T.first_label(F.col("v"), pairs), "zzz") is None


def test_join_fields_keeps_positions(spark):
    df = spark.createDataFrame([("a", None, "b")], "x string, y string, z string")
    assert df.select(join_fields(["x", "y", "z"], ",", "null")).first()[0] == "a,null,b"
    assert df.select(join_fields(["x", "z"], ",", "", leading_sep=True)).first()[0] == ",a,b"


def test_strict_times(spark):
    def ts(d, t):
        df = spark.createDataFrame([(d, t)], "d string, t string")
        return df.select(times.date_time_ts(F.col("d"), F.col("t"))).first()[0]

    assert str(ts("20250303", "10:00:00")) == "2025-03-03 10:00:00"
    # impossible or misformatted dates and times, made up for the test
    for d, t in [("20250303", "25:61:00"), ("2025-03-03", "10:00:00"), ("20250230", "10:00:00"),
                 ("20250303", "10:00:60"), ("", "10:00:00"), ("20250303", "1:00:00")]:
        assert ts(d, t) is None
    assert one(spark, times.packed_ts(F.col("v")), "202503031000") is None
    assert one(spark, times.dashed_ts(F.col("v")), "2025/03/03 10:00:00") is None


def test_epoch_seconds_ignore_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        # 02:30 does not exist on that day in New York; the zone-free value must not move.
        secs = one(spark, times.epoch_seconds(times.packed_ts(F.col("v"))), "20250309023000")
        assert secs == 1741487400
        hour = one(spark, times.truncate_hour(times.packed_ts(F.col("v"))), "20250309023000")
        assert str(hour) == "2025-03-09 02:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_day_number_in_local_zone(spark):
    assert one(spark, times.day_number(F.col("v").cast("long"), 8), "1740965031937") == 20250303
    # 2025-03-02 16:00:00 UTC is already 2025-03-03 at UTC+8.
    assert one(spark, times.day_number(F.col("v").cast("long"), 8), "1740931200000") == 20250303
