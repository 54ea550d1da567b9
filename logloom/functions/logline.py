"""Column expressions for the access-log line grammar.

A log line is the Apache combined format with an anonymised client::

    client ident user [time zone] "request" status size "referer" "agent"

The client must read ``ip`` followed by digits; dotted IPv4 addresses are not
accepted.  A line is accepted only when the *whole* value matches; nothing may
precede or follow it (a trailing blank or CR rejects the line).

All patterns run on the JVM (``java.util.regex``), whose default classes are the
ones the grammar is defined with: ``\\s`` is space, tab, LF, vertical tab, form
feed and CR; ``\\w`` is an ASCII letter, digit or underscore; ``.`` excludes LF,
CR, U+0085, U+2028 and U+2029.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The nine fields of a log line, in order.
FIELD_NAMES = ["ip", "ident", "auth_user", "time_raw", "request", "status", "bytes_raw", "referer", "user_agent"]

# The whole-line grammar: fields separated by single spaces, the time in
# square brackets, request, referer and agent in double quotes.
LOG_LINE_PATTERN = (
    r'(ip[0-9]+) (\S+) (\S+) \[([\w:/]+\s[+-][0-9]{4})\] "(.+?)" ([0-9]{3}) (\S+) "([^"]*)" "([^"]+)"'
)

# Anchored at the very start and the very end of the value.  ``$`` would also
# accept a final line terminator, so ``\z`` is used.
LOG_LINE_REGEX = r"\A" + LOG_LINE_PATTERN + r"\z"

# Fields that never hold whitespace, and fields that never hold a double
# quote.  The request may hold anything but a line terminator.
SPACE_FREE = ["ip", "ident", "auth_user", "status", "bytes_raw"]
QUOTE_FREE = ["time_raw", "referer", "user_agent"]


def field_index(name: str) -> int:
    """1-based capture group of a log field."""
    return FIELD_NAMES.index(name) + 1


def is_log_line(value: Column) -> Column:
    """True when the value is a well-formed log line; False for null."""
    return F.coalesce(value.rlike(LOG_LINE_REGEX), F.lit(False))


def log_field(value: Column, name: str) -> Column:
    """The text of one field of a well-formed line ("" when the line is not)."""
    return F.regexp_extract(value, LOG_LINE_REGEX, field_index(name))


def _layout(names: list[str]) -> tuple[list[str], list[str], bool]:
    unknown = [n for n in names if n not in FIELD_NAMES]
    if unknown:
        raise ValueError(f"unknown log fields {unknown}")
    head = [n for n in SPACE_FREE if n in names]
    quoted = [n for n in QUOTE_FREE if n in names]
    return head, quoted, "request" in names


def packed_fields(value: Column, names: list[str]) -> Column:
    """Match the line once and keep the chosen fields, packed into one string.

    Space-free fields come first, joined by spaces; then the fields that hold
    no double quote, joined by quotes; then the request, which may hold
    anything.  Each separator therefore ends its field unambiguously.  For a
    line that does not match, the result equals the value itself, and for a
    line that matches it is strictly shorter (the brackets and most quotes
    are gone), so ``packed != value`` is the acceptance test.  The regular
    expression runs once per line instead of once per field.
    """
    head, quoted, request = _layout(list(names))
    ref = {n: "$" + str(field_index(n)) for n in FIELD_NAMES}
    rest = '"'.join(ref[n] for n in quoted)
    if request:
        rest = (rest + '"' if quoted else "") + ref["request"]
    template = " ".join(ref[n] for n in head)
    if rest:
        template = (template + " " if head else "") + rest
    return F.regexp_replace(value, LOG_LINE_REGEX, template)


def unpack_fields(packed: Column, names: list[str]) -> dict[str, Column]:
    """The fields of a :func:`packed_fields` string, by name."""
    head, quoted, request = _layout(list(names))
    out: dict[str, Column] = {}
    for i, name in enumerate(head, start=1):
        out[name] = F.substring_index(F.substring_index(packed, " ", i), " ", -1)
    if head and (quoted or request):
        rest = F.substring(packed, F.length(F.substring_index(packed, " ", len(head))) + 2, 1 << 30)
    else:
        rest = packed
    for j, name in enumerate(quoted, start=1):
        out[name] = F.substring_index(F.substring_index(rest, '"', j), '"', -1)
    if request:
        if quoted:
            out["request"] = F.substring(rest, F.length(F.substring_index(rest, '"', len(quoted))) + 2, 1 << 30)
        else:
            out["request"] = rest
    return out
