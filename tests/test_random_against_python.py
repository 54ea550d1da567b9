"""Randomized checks: Spark rules against plain-Python statements of the same definitions."""

import random
import re

from pyspark.sql import functions as F

from logloom.functions import browser_family, is_log_line, numbers, response_bytes, words
from logloom.operators import logs

# Characters chosen to sit on the edges of the rules: the five word separators,
# other spaces, line terminators, digits of other scripts, quotes and delimiters.
ALPHABET = list("ab Z9 0-\t\n\r\f\x0b\xa0\u3000\u2028\u0085\u0661\"/+(é") + ["1", "-", " "]

WS = " \t\n\x0b\f\r"
EOL = "\n\r\u0085\u2028\u2029"


def _random_texts(seed: int, n: int, max_len: int = 12) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, max_len))) for _ in range(n)]


def py_words(s):
    return [w for w in re.split("[ \t\n\r\f]+", s) if w]


def py_numbers(s):
    return re.findall("-?[0-9]+", s, flags=re.ASCII)


def py_bytes(s):
    if s and all("0" <= c <= "9" for c in s) and int(s) <= 2**63 - 1:
        return int(s)
    return 0


def py_family(agent):
    for i, c in enumerate(agent):
        if c in "/+(":
            if i == 0 or any(e in agent[i + 1:] for e in EOL):
                return "Other"
            return agent[:i]
    return "Other"


def _eval(spark, texts, expr):
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_tokenizers_match_python(spark):
    texts = _random_texts(1, 400)
    assert _eval(spark, texts, words) == [py_words(t) for t in texts]
    assert _eval(spark, texts, numbers) == [py_numbers(t) for t in texts]


def test_size_rule_matches_python(spark):
    rng = random.Random(2)
    sizes = ["".join(rng.choice("0123456789-+.e\u0661 ") for _ in range(rng.randint(1, 21))) for _ in range(400)]
    sizes += ["9223372036854775807", "9223372036854775808", "00000000000000000000042"]
    assert _eval(spark, sizes, response_bytes) == [py_bytes(s) for s in sizes]


def test_family_rule_matches_python(spark):
    agents = [t for t in _random_texts(3, 400) if t and '"' not in t]
    assert _eval(spark, agents, browser_family) == [py_family(a) for a in agents]


NWS = f"[^{re.escape(WS)}]"
LINE = re.compile(
    f"(ip[0-9]+) ({NWS}+) ({NWS}+) \\[([A-Za-z0-9_:/]+[{re.escape(WS)}][+-][0-9]{{4}})\\] "
    f'"([^{re.escape(EOL)}]+?)" ([0-9]{{3}}) ({NWS}+) "([^"]*)" "([^"]+)"'
)


def _mutated_lines(seed: int, n: int) -> list[str]:
    # Made-up log lines for the test, each a valid template with random edits.
    rng = random.Random(seed)
    base = 'ip12 - u [01/Nov/2026:00:00:00 +0100] "GET /a?b HTTP/1.1" 200 512 "-" "Mozilla/5.0 (X)"'
    out = []
    for _ in range(n):
        line = list(base)
        for _ in range(rng.randint(0, 3)):
            pos = rng.randrange(len(line) + 1)
            op = rng.random()
            if op < 0.4 and line:
                del line[min(pos, len(line) - 1)]
            elif op < 0.8:
                line.insert(pos, rng.choice(ALPHABET))
            else:
                line[min(pos, len(line) - 1)] = rng.choice(ALPHABET)
        out.append("".join(line))
    return out


def test_line_grammar_matches_python(spark):
    lines = _mutated_lines(4, 600)
    expected_ok = [LINE.fullmatch(s) is not None for s in lines]
    assert _eval(spark, lines, is_log_line) == expected_ok
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "line_id long, value string")
    got = {r.line_id: tuple(r)[1:] for r in logs.parse_access_log(df, keep=["line_id"]).collect()}
    expected = {i: LINE.fullmatch(s).groups() for i, s in enumerate(lines) if LINE.fullmatch(s)}
    assert got == expected
    assert 50 < len(expected) < 600


MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def py_log_time(raw):
    import datetime as dt

    m = re.fullmatch(
        r"([0-9]{2})/(" + "|".join(MONTHS) + r")/([0-9]{4}):([0-9]{2}):([0-9]{2}):([0-9]{2})"
        f"[{re.escape(WS)}]([+-])([0-9]{{2}})([0-9]{{2}})",
        raw,
    )
    if not m:
        return None
    d, mon, y, hh, mi, ss, sign, oh, om = m.groups()
    if int(ss) > 59 or int(oh) > 18 or int(om) > 59:
        return None
    try:
        local = dt.datetime(int(y), MONTHS.index(mon) + 1, int(d), int(hh), int(mi), int(ss))
    except ValueError:
        return None
    offset = dt.timedelta(minutes=int(oh) * 60 + int(om))
    return local - offset if sign == "+" else local + offset


def py_sessions(rows, gap_s=1800):
    by_ip = {}
    for ip, t, b in rows:
        by_ip.setdefault(ip, []).append((t, b))
    out = []
    for ip, items in by_ip.items():
        items.sort()
        start = prev = items[0][0]
        n, total = 0, 0
        for t, b in items:
            if (t - prev).total_seconds() > gap_s:
                out.append((ip, start, prev, n, total))
                start, n, total = t, 0, 0
            n, total, prev = n + 1, total + b, t
        out.append((ip, start, prev, n, total))
    return sorted(out)


def test_sessions_match_python(spark):
    import datetime as dt

    from logloom.operators.logtime import client_sessions

    rng = random.Random(6)
    rows = []
    for ip in ["ip1", "ip2", "ip3"]:
        t = dt.datetime(2026, 11, 1, 0, rng.randint(0, 59), rng.randint(0, 59))
        for _ in range(300):
            rows.append((ip, t, rng.randint(0, 1000)))
            step = rng.choice([0, 1, 1799, 1800, 1801, 600, 3599, 3600, 7200, 29])
            t = t + dt.timedelta(seconds=step)
    df = spark.createDataFrame(rows, "ip string, log_time timestamp_ntz, bytes long")
    got = sorted(tuple(r) for r in client_sessions(df).collect())
    assert got == py_sessions(rows)
