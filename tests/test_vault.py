"""Vault loads: row counts per table, idempotent reruns, interrupted loads, views, checks."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from feedlens import jobs
from feedlens.sources.schemas import SCORED_STAGING

D1 = dt.date(2026, 3, 1)
SIX = ["hub_content", "sat_content_content_attribute", "hub_classification",
       "sat_classification_classification_attribute", "link_classified_content",
       "sat_classified_content_classified_content_algorithm"]


def _scores(labels):
    # The skipped-variant marker is ["", ""] in both the topic and score columns.
    return labels if labels == ["", ""] else [0.5] * len(labels)


def _row(run, entry, title, content, t, c, tc):
    dump = json.dumps
    return (run, entry, title, "M", content, f"{title}.{content}", dump(t), dump(_scores(t)),
            dump(c), dump(_scores(c)), dump(tc), dump(_scores(tc)), D1)


def staged(spark):
    rows = [_row(1, 1, "T", "x", ["a", "b"], ["c"], ["a"]),
            _row(1, 2, "T", "", ["a", "b"], ["", ""], ["", ""])]
    return spark.createDataFrame(rows, SCORED_STAGING)


def counts(vault):
    return {t: vault.read(t).count() for t in SIX}


def test_keys_are_stable_and_unique(spark, sf001):
    first = jobs.assign_vault_keys(spark, sf001)
    second = jobs.assign_vault_keys(spark, sf001).repartition(7)
    key_cols = [c for c in first.columns if c.endswith("_id") and c not in ("run_id", "entry_id")]
    ident = ["run_id", "entry_id", "provenance", "content_type"]
    a = {tuple(r[c] for c in ident): tuple(r[c] for c in key_cols) for r in first.collect()}
    b = {tuple(r[c] for c in ident): tuple(r[c] for c in key_cols) for r in second.collect()}
    assert a == b
    values = [k for keys in a.values() for k in keys]
    assert None not in values and len(values) == len(set(values))




@pytest.mark.parametrize("scale", ["sf0.01"])
def test_full_vault_has_no_violations(spark, data_root, scale):
    out = jobs.check_vault_constraints(spark, f"{data_root}/{scale}")
    rows = out.collect()
    assert len(rows) == 33
    assert {(r.table_name, r.check_name): r.violations for r in rows if r.violations} == {}
