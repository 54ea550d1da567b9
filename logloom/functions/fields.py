"""Column expressions that interpret single fields of an accepted log line."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A size field counts only when it is plain ASCII digits (leading zeros allowed).
PLAIN_DIGITS = r"\A[0-9]+\z"

# A browser family is the non-empty text before the first '/', '+' or '('; the
# rest of the agent must not hold a line terminator ('.' excludes them).
AGENT_FAMILY = r"\A([^/+(]+)[/+(].*\z"

# Family of agents without such a prefix.
OTHER_FAMILY = "Other"


def response_bytes(bytes_raw: Column) -> Column:
    """Size field to a byte count: its value for plain digits, else 0.

    Signs, decimals, exponents, non-ASCII digits, ``-`` and values beyond
    the BIGINT range all give 0.  The row itself is never dropped.
    """
    value = F.when(bytes_raw.rlike(PLAIN_DIGITS), bytes_raw.try_cast("bigint"))
    return F.coalesce(value, F.lit(0).cast("bigint"))


def browser_family(user_agent: Column) -> Column:
    """Agent to family: the prefix before the first delimiter, or ``Other``.

    The prefix is neither trimmed nor case-folded, so ``Feed Reader (v2)``
    gives ``Feed Reader `` with its trailing space.
    """
    prefix = F.regexp_extract(user_agent, AGENT_FAMILY, 1)
    return F.coalesce(F.nullif(prefix, F.lit("")), F.lit(OTHER_FAMILY))


def is_error_status(status: Column) -> Column:
    """Status text from 400 to 599 (three ASCII digits, compared as text)."""
    return (status >= F.lit("400")) & (status <= F.lit("599"))


def request_path(request: Column) -> Column:
    """URL path of a request ``METHOD PATH PROTOCOL``, or null.

    The request must split at single spaces into exactly three non-empty
    parts; the path is the middle part cut before its first ``?``.
    """
    parts = F.split(request, " ", -1)
    well_formed = (F.size(parts) == 3) & ~F.array_contains(parts, "")
    return F.when(well_formed, F.substring_index(parts.getItem(1), "?", 1))
