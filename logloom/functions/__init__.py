"""Column expressions: log grammar, field rules, log time, tokenizers, rendering."""

from logloom.functions.fields import (
    browser_family,
    is_error_status,
    request_path,
    response_bytes,
)
from logloom.functions.logline import (
    FIELD_NAMES,
    LOG_LINE_PATTERN,
    LOG_LINE_REGEX,
    is_log_line,
    log_field,
)
from logloom.functions.render import average, delimited_line, double_text, traffic_summary
from logloom.functions.text import numbers, words

__all__ = [
    "FIELD_NAMES",
    "LOG_LINE_PATTERN",
    "LOG_LINE_REGEX",
    "average",
    "browser_family",
    "delimited_line",
    "double_text",
    "is_error_status",
    "is_log_line",
    "log_field",
    "numbers",
    "request_path",
    "response_bytes",
    "traffic_summary",
    "words",
]
