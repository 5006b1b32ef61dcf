"""The Spark parser against the independent DuckDB parser on generated, partly damaged lines.

Lines are assembled from CLF pieces, each drawn from well-formed and damaged
variants (odd whitespace, broken clocks and offsets, odd sizes and tails), so
most lines sit near the edge of the grammar. Both parsers must agree on every
field of every line.
"""

from __future__ import annotations

import duckdb
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.support import diff, normalized, spark_rows
from weblens.operators import parsing
from weblens.plans.line_queries import PARSE_LOG_LINES_SQL

NBSP = " "


def mostly(good: list[str], bad: list[str], weight: int = 12) -> st.SearchStrategy[str]:
    """Well-formed values most of the time, damaged ones now and then."""
    return st.sampled_from(good * weight + bad)


plain_chars = list("abcXYZ019.-:_/?=&%é中ß")
token = st.text(st.sampled_from(plain_chars * 20 + [NBSP, "\t"]), min_size=1, max_size=6)
sep = mostly([" "], ["  ", "\t", NBSP], weight=20)
day = mostly(["01", "05", "09", "12", "28", "31"], ["00", "30", "32", "5", "x1"], weight=4)
month = mostly(["Jan", "Feb", "Mar", "Jun", "Dec"], ["mar", "MAR", "Foo"], weight=4)
year = mostly(["2024", "2023", "1999"], ["0000", "99"], weight=6)
hour = mostly(["00", "09", "12", "23"], ["24", "99"], weight=6)
minute = mostly(["00", "30", "59"], ["60", "7"], weight=6)
second = mostly(["00", "17", "59"], ["60"], weight=8)
clock = st.builds(
    lambda d, m, y, h, mi, sec: f"{d}/{m}/{y}:{h}:{mi}:{sec}", day, month, year, hour, minute, second
) | st.sampled_from(["05/Mar/2024:23:30:00:01", "05/Mar/2024", "x"])
offset = mostly(["-0400", "+0700", "+0000", "+1800"], ["-1801", "+9900", "+0975", "0400", "-04"], weight=4)
protocol = mostly(["HTTP/1.1", "HTTP/1.0", ""], ["b", "HTTP/1.1 "], weight=6)
request = st.builds(
    lambda m, e, s1, p, s2: f"{m} {e}{s1}{p}{s2}",
    mostly(["GET", "POST"], ["get", "PROPFIND", "-"], weight=6),
    st.text(st.sampled_from(plain_chars * 20 + [NBSP, '"']), min_size=1, max_size=8),
    mostly([" "], ["", "  "], weight=8),
    protocol,
    mostly([""], [" "], weight=8),
) | st.sampled_from(["-", "GET /a b HTTP/1.1", "GET"])
status = mostly(["200", "404", "304", "999"], ["20", "2000", "abc"], weight=6)
size = mostly(["512", "-", "0", "007", "3000000000"], ["-5", "+7", "99999999999999999999", "abc", "1.5", "1_0"], weight=4)
tail = mostly(["", " 87", ' "-" "agent/1.0"'], [" 87\r", " 87 ", " 0000000000000000001", " 12x", "\r", "  9"], weight=4)
line = st.builds(
    lambda lead, h, s0, i, u, c, o, r, stt, sz, t: f'{lead}{h}{s0}{i} {u} [{c} {o}] "{r}" {stt} {sz}{t}',
    mostly([""], [" "], weight=20), token, sep, mostly(["-"], ["id"], 4), mostly(["-"], ["bob"], 4),
    clock, offset, request, status, size, tail,
) | st.sampled_from(["", "junk", " ", "\x00\x00##"])


def _duck_rows(lines: list[str]) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute("CREATE TABLE log_lines (value VARCHAR)")
    con.executemany("INSERT INTO log_lines VALUES (?)", [(v,) for v in lines])
    return normalized(con.execute(PARSE_LOG_LINES_SQL).fetchall())


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large, HealthCheck.large_base_example])
@given(st.lists(line, min_size=300, max_size=300))
def test_spark_and_duckdb_parsers_agree(spark, lines):
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    problem = diff(spark_rows(parsing.parse_logs(df)), _duck_rows(lines))
    assert not problem, problem
