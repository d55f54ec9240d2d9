"""Small made-up log rows for the tests (addresses and ids are invented)."""


def action_line(fields: dict[int, str], width: int = 65) -> str:
    parts = [""] * width
    for i, v in fields.items():
        parts[i] = v
    return ",".join(parts)


def visit(seq, day, date8, hms, ip, url="http://news.example.com/a", host="news.example.com"):
    return (seq, day, action_line({17: date8, 49: hms, 64: ip, 59: url, 27: host}))


def actions_df(spark, rows):
    return spark.createDataFrame(rows, "seq long, log_day string, line string")


def logins_df(spark, rows):
    """rows: (seq, log_day, ip, 'yyyy-MM-dd HH:mm:ss', uid)"""
    return spark.createDataFrame([(s, d, f"{ip},{t},{u}") for s, d, ip, t, u in rows],
                                 "seq long, log_day string, line string")
