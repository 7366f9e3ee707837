"""Text cleaning: HTML to plain text, and Unicode white-space trimming.

HTML cleaning is a small per-value helper run as an Arrow UDF:
character references need the HTML5 named-reference table, which Spark has no
function for. Everything else about text stays in JVM expressions.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Texts of a batch that a worker holds as Python strings at once; those take up to four times the room.
CLEANED_AT_ONCE = 500

# Where markup begins: a script or style element, a comment, or any other tag.
_OPENING = re.compile(r"<(?:(script\b)|(style\b)|(!--)|(?=[A-Za-z/!]))", re.IGNORECASE)
_CLOSINGS = (re.compile(r"</script\s*>", re.IGNORECASE), re.compile(r"</style\s*>", re.IGNORECASE), re.compile("-->"))


def _without_markup(value: str) -> str:
    """``value`` without tags, comments, and script and style elements with their contents.

    An element or comment that is never closed counts as a tag, and a tag that is never
    closed as text. Each closing mark is looked up once, so the time grows with the text only.
    """
    kept, start = [], 0
    last = value.rfind(">")
    closings: list = [-1, -1, -1]  # per kind the closing mark found last, None if there is none from there on
    while (opening := _OPENING.search(value, start)) and opening.start() < last:
        end, kind = 0, opening.lastindex
        if kind:
            closing = closings[kind - 1]
            if closing is not None and (closing == -1 or closing.start() < opening.end()):
                closing = closings[kind - 1] = _CLOSINGS[kind - 1].search(value, opening.end())
            end = closing.end() if closing else 0
        kept.append(value[start : opening.start()])
        start = end or value.index(">", opening.start()) + 1
    kept.append(value[start:])
    return "".join(kept)


def clean_html_value(value: str | None) -> str:
    """Plain text of an HTML fragment.

    Null gives ''. Markup is removed with no separator, character references
    (named, decimal and hex) are decoded, an '&' that starts no reference stays,
    and Unicode white space is stripped from both ends only.
    """
    if value is None:
        return ""
    text = _without_markup(value) if "<" in value else value
    if "&" in text:
        text = html.unescape(text)
    return text.strip()


@F.arrow_udf(T.StringType())
def clean_html(values: pa.Array) -> pa.Array:
    """Column function: ``clean_html_value`` over an Arrow batch."""
    parts = (values.slice(start, CLEANED_AT_ONCE).to_pylist() for start in range(0, len(values), CLEANED_AT_ONCE))
    return pa.concat_arrays([pa.array([], pa.string()), *(pa.array(list(map(clean_html_value, part)), pa.string()) for part in parts)])


# Characters Python's str.strip() removes: Unicode White_Space plus the four
# information separators U+001C..U+001F.
_WS = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]"


def strip_ws(col: Column | str) -> Column:
    """Remove Unicode white space from both ends, JVM-side (Spark's trim only drops ' ')."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, f"^{_WS}+|{_WS}+$", "")


def normalize_status(col: Column | str) -> Column:
    """Status compared without surrounding white space or case; null stays null."""
    return F.lower(strip_ws(col))
