"""Column functions for labels, replies and the stored forms of results.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation (higher-order lambdas are interpreted but per-row bounded).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlens.functions.text import strip_ws


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def topic_label(topic: Column | str) -> Column:
    """Display label of a ``prefix:label[:more]`` topic: the second ':' piece, untrimmed.

    A topic without ':' is its own label; ``'a:'`` gives the empty label.
    """
    t = _c(topic)
    return F.when(t.contains(":"), F.split(t, ":", -1).getItem(1)).otherwise(t)


def parse_reply(text: Column | str) -> Column:
    """Topics of a raw model reply, in order, case and repeats kept.

    Split at every ','; strip ':' from both ends of each piece, then Unicode
    white space; drop empty pieces. So ``'\\n: AI'`` keeps its colon.
    """
    pieces = F.split(_c(text), ",", -1)
    cleaned = F.transform(pieces, lambda p: strip_ws(F.regexp_replace(p, "^:+|:+$", "")))
    return F.filter(cleaned, lambda p: p != F.lit(""))


def flatten_reply(text: Column | str) -> Column:
    """Flat-text form of a reply: newline characters removed and one ',' appended."""
    return F.concat(F.regexp_replace(_c(text), "\n", ""), F.lit(","))


# Characters the flat-text form deletes from joined labels: braces, brackets
# and both quote marks.
FLAT_TEXT_DELETED = "{}[]\"'"


def labels_to_flat_text(labels: Column | str) -> Column:
    """Labels joined with ', ', then braces, brackets and quotes deleted, even inside labels."""
    return F.translate(F.array_join(_c(labels), ", "), FLAT_TEXT_DELETED, "")


def scores_to_flat_text(scores: Column | str) -> Column:
    """Scores joined with ', ', each the shortest decimal that reads back as the same double."""
    return F.array_join(F.transform(_c(scores), lambda s: s.cast("string")), ", ")


def parse_json_strings(text: Column | str) -> Column:
    """JSON array text as ``array<string>``; null when it is not a JSON array of strings."""
    return F.from_json(_c(text), "array<string>")


def json_array_ok(text: Column | str) -> Column:
    """True when the text parses as a JSON array (of anything)."""
    return F.json_array_length(_c(text)).isNotNull()
