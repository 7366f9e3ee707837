"""Quality rules over whole texts, kept as a ledger of failure bits.

Each rule is evaluated once per document. The ledger row keeps the measurements
and one bit per failed rule, so a policy (a named set of rules) can be applied,
changed or compared later without reading a text again.

Null and empty texts have no words: they fail ``few_words`` and measure 0.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.tables import read_table

#: White space between words: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACES = r"[\x20\x09-\x0D]+"

#: Every rule by name, in the order of its bits. A rule is true for a text that fails it.
RULES: dict[str, Column | str] = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "100 * n_symbols > 5 * word_chars",
    "repeated_lines": "n_dup_lines > 3 and 100 * n_dup_lines > 30 * n_lines",
    "upper_case": "100 * n_upper > 40 * word_chars",
    "odd_word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
}

#: Policies by version: the rules under which a document is rejected.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_words"),
    "strict": tuple(RULES),
}


def rule_mask(rules: tuple[str, ...]) -> int:
    """The bits of ``rules`` in a ledger's ``failed_rules``."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in rules)


def _with_repeat_words(split: DataFrame) -> DataFrame:
    """``split`` with ``n_repeat_words``: its ``words`` that lie in a three-word window found twice or more.

    Each step is a column of its own, since an expression used inside a
    lambda would be computed again for every element.
    """
    keys = F.transform(
        F.when(F.size("words") > 3, F.sequence(F.lit(0), F.size("words") - 3)).otherwise(F.array().cast("array<int>")),
        lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)),
    )
    keyed = split.withColumn("keys", keys)
    # Sorted by key, repeated windows are neighbours. Texts without any skip the sort.
    rows = F.transform("keys", lambda key, i: F.struct(key.alias("key"), i.alias("at")))
    ordered = keyed.withColumn("windows", F.when(F.size(F.array_distinct("keys")) < F.size("keys"), F.sort_array(rows)))
    same = lambda row, i: F.coalesce(row["key"] == F.get("windows", i)["key"], F.lit(False))
    repeated = F.filter("windows", lambda row, i: same(row, i - 1) | same(row, i + 1))
    found = ordered.withColumn("found", F.sort_array(F.transform(repeated, lambda row: row["at"])))
    # Each window adds the words that the windows before it left uncovered.
    covered = F.aggregate(
        "found",
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda done, at: F.struct(
            (at + 3).alias("end"), (done["n"] + 3 - F.greatest(F.lit(0), done["end"] - at)).alias("n")
        ),
        lambda done: done["n"],
    )
    return found.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))


def _count_of(text: Column, pattern: str) -> Column:
    """Characters of ``text`` that match ``pattern``, a character class."""
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def quality_ledger(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its measurements and ``failed_rules``, one bit per failed rule.

    Columns: ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_lines, n_upper, failed_rules``. Other columns of ``docs`` are not read.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    split = texts.withColumns(
        {
            "words": F.array_remove(F.split("text", SPACES), ""),
            "lines": F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
        }
    )
    measured = _with_repeat_words(split).select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        _count_of(F.col("text"), r"[#*$%&|<>]+").cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        F.size("lines").cast("long").alias("n_lines"),
        _count_of(F.col("text"), r"\p{Lu}+").cast("long").alias("n_upper"),
    )
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(RULES.values())]
    return measured.withColumn("failed_rules", reduce(lambda a, b: a.bitwiseOR(b), bits).cast("long"))


def passes(policy: str) -> Column:
    """True for ledger rows that ``policy`` keeps."""
    return F.col("failed_rules").bitwiseAND(F.lit(rule_mask(POLICIES[policy]))) == 0


def rule_ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """``(rule, n_failed, n_only)``: documents that fail each rule of ``policy``, and those only it rejects.

    ``n_only`` is how many more documents would stay without the rule. The
    ledger is first reduced to one count per set of failed rules.
    """
    mask = rule_mask(POLICIES[policy])
    sets = ledger.groupBy(F.col("failed_rules").bitwiseAND(F.lit(mask)).alias("failed")).agg(F.count("*").alias("n"))
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(rule_mask((r,))).alias("bit")) for r in POLICIES[policy]])
    failed = F.col("failed").bitwiseAND(F.col("r.bit")) != 0
    return (
        sets.select("failed", "n", F.explode(rules).alias("r"))
        .groupBy("r.rule")
        .agg(
            F.sum(F.when(failed, F.col("n")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_only"),
        )
    )


def passing_documents(docs: DataFrame, policy: str = "strict") -> DataFrame:
    """The rows of ``docs`` whose text passes ``policy``, with all their columns.

    Rows are told apart by position, not by id, so repeated and null ids are judged by their own text.
    """
    packed = docs.select(F.struct("*").alias("doc_id"), "text")
    # Not a filter: Spark would move that below the measurements and take them all again for it.
    return quality_ledger(packed).select(F.inline(F.when(passes(policy), F.array("doc_id"))))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge every document by the strict policy; ``base_failed`` tells which the base policy rejects."""
    ledger = quality_ledger(read_table(spark, base_dir, "documents"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base")).alias("base_failed"),
        passes("strict").alias("kept"),
        "n_lines", "n_upper", "failed_rules",
    )
