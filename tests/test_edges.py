"""Edge cases of the line grammar, size, agent, tokenizer and rendering rules."""

import json

import pytest
from pyspark.sql import functions as F

from logloom.functions import browser_family, is_log_line, numbers, response_bytes, words
from logloom.functions.render import traffic_summary
from tests.conftest import java_double

# Made-up log lines for the test: each is accepted or not as marked.
ACCEPT = json.loads(r'''[
  ["ip1 - - [01/Jan/2024:00:00:00 +0000] \"GET /\" 200 5 \"-\" \"A/1\"", true],
  ["ip1 - - [01/Jan/2024:00:00:00 +0000] \"GET /\" 404 5 \"\" \"A/1\"", true],
  ["ip1 - - [01/Jan/2024:00:00:00 +0000] \"GET /a\"b\" 200 5 \"-\" \"A/1\"", true],
  ["ip01 x y [junk +0000] \"?\" 999 5 \"-\" \"-\"", true],
  ["10.0.0.1 - - [01/Jan/2024:00:00:00 +0000] \"GET /\" 200 5 \"-\" \"A/1\"", false],
  ["ip1 - - [01/Jan/2024:00:00:00 +0000] \"GET /\" 200 5 \"-\" \"\"", false],
  ["ip1 - - [01/Jan/2024:00:00:00 +0000] \"GET /\" 200 5 \"-\" \"A\\\"B\"", false],
  ["ip1 - - [01/Jan/2024:00:00:00 +0000] \"\" 200 5 \"-\" \"A/1\"", false],
  ["ip1 - - [01/Jan/2024:00:00:00 +0000] \"GET /\" 20 5 \"-\" \"A/1\"", false],
  ["ip1 - - [01/Jan/2024:00:00:00] \"GET /\" 200 5 \"-\" \"A/1\"", false],
  ["ip1 - - [01/Jan/2024:00:00:00 +0000] \"GET /\" 200 5", false],
  ["ip1 - - [01/Jan/2024:00:00:00 +0000] \"GET /\" 200 5 \"-\" \"A/1\" ", false],
  ["ip1 - - [01/Jan/2024:00:00:00 +0000] \"GET /\" 200 5 \"-\" \"A/1\"\n", false],
  ["ip1 - - [01/Jan/2024:00:00:00 +0000] \"GET /\" 200 5 \"-\" \"A/1\"\r", false],
  ["ip1 - - [01/Jan/2024:00:00:00\u000b+0000] \"GET /\" 200 5 \"-\" \"A/1\"", true],
  ["ip1 - - [01/Jan/2024:00:00:00 +0000] \"GET  /\" 200 5 \"-\" \"A/1\"", false],
  ["", false]
]''')

SIZES = json.loads('''[["12343", 12343], ["0", 0], ["007", 7], ["2147483647", 2147483647],
 ["2147483648", 2147483648], ["9223372036854775807", 9223372036854775807],
 ["9223372036854775808", 0], ["99999999999999999999", 0],
 ["-", 0], ["abc", 0], ["-5", 0], ["+5", 0], ["1.5", 0], ["1e3", 0], ["١٢", 0], [" 5", 0]]''')

AGENTS = json.loads('''[["Mozilla/5.0 (X11)", "Mozilla"], ["Mozilla/4.0 (compatible; MSIE 8.0)", "Mozilla"],
 ["Opera/9.80", "Opera"], ["spider+(+http://example.com)", "spider"],
 ["Feed Reader (v2)", "Feed Reader "], ["mozilla/5.0", "mozilla"], ["curl/", "curl"],
 ["-", "Other"], ["plainbot", "Other"], ["(compatible)/1", "Other"], ["Other/1.0", "Other"],
 ["A/b\\nc", "Other"], ["A\\nB/c", "A\\nB"], ["Моб/1", "Моб"]]''')

WORDS = json.loads(r'''[["a b a", ["a", "b", "a"]], ["  The the,\tthe\fend  ", ["The", "the,", "the", "end"]],
 ["one\r\ntwo", ["one", "two"]], ["a\u000bb", ["a\u000bb"]], ["a b　c", ["a b　c"]],
 ["say \"hi\"", ["say", "\"hi\""]], ["", []], [" \t ", []]]''')

NUMBERS = json.loads('''[["2024-01-05", ["2024", "-01", "-05"]], ["3.14", ["3", "14"]], ["1,000", ["1", "000"]],
 ["007 7 7", ["007", "7", "7"]], ["--5 +8 -0", ["-5", "8", "-0"]],
 ["a1b22", ["1", "22"]], ["99999999999999999999", ["99999999999999999999"]], ["none -", []],
 ["١٢ x", []]]''')


def _eval(spark, rows, schema, expr):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_line_acceptance(spark):
    got = _eval(spark, [(v,) for v, _ in ACCEPT], "x string", is_log_line)
    assert got == [ok for _, ok in ACCEPT]


def test_null_line_is_rejected(spark):
    assert _eval(spark, [(None,)], "x string", is_log_line) == [False]


def test_size_to_bytes(spark):
    assert _eval(spark, [(s,) for s, _ in SIZES], "x string", response_bytes) == [b for _, b in SIZES]


def test_agent_family(spark):
    assert _eval(spark, [(a,) for a, _ in AGENTS], "x string", browser_family) == [f for _, f in AGENTS]


def test_words(spark):
    assert _eval(spark, [(s,) for s, _ in WORDS], "x string", words) == [w for _, w in WORDS]


def test_numbers(spark):
    assert _eval(spark, [(s,) for s, _ in NUMBERS], "x string", numbers) == [n for _, n in NUMBERS]


def test_null_text_gives_no_tokens(spark):
    from logloom.operators import text

    df = spark.createDataFrame([(1, 1, None), (1, 2, "a 1")], "file_id long, line_no long, value string")
    assert text.explode_words(df).count() == 2
    assert text.explode_numbers(df).count() == 1


@pytest.mark.parametrize("keys,expected", [
    (["ip2", "ip10", "ip1"], ["ip1", "ip10", "ip2"]),
    (["9", "a", "10", "Z", "-1", "é", "e"], ["-1", "10", "9", "Z", "a", "e", "é"]),
])
def test_key_order_is_byte_order(spark, keys, expected):
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    assert [r.k for r in df.orderBy("k").collect()] == expected


@pytest.mark.parametrize("total,count,text", [
    (123, 5, "123,24.6"), (146, 7, "146,20.857142857142858"), (0, 1, "0,0.0"),
    (9999999, 1, "9999999,9999999.0"), (10000000, 1, "10000000,1.0E7"), (1, 2000, "1,5.0E-4"),
])
def test_summary_rendering(spark, total, count, text):
    df = spark.createDataFrame([(total, count)], "t long, n long")
    out = df.select(traffic_summary(F.col("t"), F.col("t").cast("double") / F.col("n"))).first()[0]
    assert out == text
    assert out.split(",")[1] == java_double(total / count)


# Made-up rejected lines for the test, each breaking one rule first.
REJECTED = [
    (None, "null"),
    ("", "empty"),
    (" \t", "empty"),
    ('ip1 - - [01/Jan/2024:00:00:00 +0000] "GET /" 200 5 "-" "A/1" ', "trailing_blank"),
    ('ip1 - - [01/Jan/2024:00:00:00 +0000] "GET /" 200 5 "-" "A/1"\r', "trailing_blank"),
    ('10.0.0.1 - - [01/Jan/2024:00:00:00 +0000] "GET /" 200 5 "-" "A/1"', "client_not_ipN"),
    ('ip1 - - [01/Jan/2024:00:00:00] "GET /" 200 5 "-" "A/1"', "bad_time"),
    ('ip1 - - [01/Jan/2024:00:00:00 +0000] "" 200 5 "-" "A/1"', "bad_request"),
    ('ip1 - - [01/Jan/2024:00:00:00 +0000] "GET /" 20 5 "-" "A/1"', "bad_request"),
    ('ip1 - - [01/Jan/2024:00:00:00 +0000] "GET /" 200 5 "-" "Mozilla/5.0 (Win', "truncated"),
    ('ip1 - - [01/Jan/2024:00:00:00 +0000] "GET /" 200 5 "-" ""', "bad_agent"),
    ('ip1 - - [01/Jan/2024:00:00:00 +0000] "GET /" 200 5 "-" "A"B"', "bad_agent"),
]


def test_rejection_reasons(spark):
    from logloom.operators.logs import rejection_reason

    got = _eval(spark, [(v,) for v, _ in REJECTED], "x string", rejection_reason)
    assert got == [r for _, r in REJECTED]
    assert not any(_eval(spark, [(v,) for v, _ in REJECTED], "x string", is_log_line))


def test_rejection_reasons_cover_all_rejected(spark, data_dir):
    from logloom.plans import access

    folder = f"{data_dir}/odd"
    total = sum(r.lines for r in access.rejection_reasons(spark, folder).collect())
    assert total == access.rejected_log_lines(spark, folder).count()
