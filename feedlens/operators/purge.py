"""Deleting what was derived from entries that readers removed.

A vault row belongs to the entry whose staged result it was loaded from. Its keys are
hashes of that result's identity, so they are computed again from staging and taken out
of every table; equal text of other entries stays. The vault goes over to the remaining
rows in one step, when all its tables are written, so a purge that stops partway changes
nothing and can be run again. The vault is purged before staging for the same reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.operators.vault import Vault, assign_keys
from feedlens.sources.schemas import VARIANT_COLUMNS

#: Vault tables with rows of single entries, and the key that tells whose they are.
OWNED = {
    "hub_content": "hub_content_id",
    "sat_content_content_attribute": "hub_content_id",
    "hub_classification": "hub_classification_id",
    "sat_classification_classification_attribute": "hub_classification_id",
    "link_classified_content": "link_content_classification_id",
    "link_classified_content_job": "hub_content_id",
    "sat_classified_content_classified_content_algorithm": "link_content_classification_id",
    "sat_classified_content_classified_general_topics": "link_content_classification_id",
}
QUARANTINES = ("_quarantine_scored", "_quarantine_general")


def removed_entries(entries: DataFrame) -> DataFrame:
    """``(entry_id)`` of the entries whose latest version has the status 'removed'."""
    return entries.where(F.col("status") == "removed").select("entry_id")


def vault_keys(scored: DataFrame, general: DataFrame) -> DataFrame:
    """The keys that loads give the rows of both staging tables, whether these are valid or not."""
    kinds = F.array(*[F.lit(name) for name, *_ in VARIANT_COLUMNS])
    result = ["run_id", "entry_id", "model_name"]
    rows = scored.select(F.lit("taxonomy").alias("provenance"), *result, F.explode(kinds).alias("content_type")).unionByName(
        general.select(F.lit("general").alias("provenance"), *result, F.lit("feed_title").alias("content_type"))
    )
    return assign_keys(rows.distinct())


def purge_vault(vault: Vault, removed: DataFrame, scored: DataFrame, general: DataFrame) -> None:
    """Take every row loaded from the results of ``removed`` entries out of ``vault``, set-aside rows included."""
    keys = vault_keys(*(staging.join(removed, "entry_id", "left_semi") for staging in (scored, general)))
    remaining = {
        table: vault.read(table).join(keys.select(key).distinct(), key, "left_anti") for table, key in OWNED.items()
    }
    for name in QUARANTINES:
        if vault.holds(name):
            remaining[name] = vault.spark.read.parquet(vault.path(name)).join(removed, "entry_id", "left_anti")
    vault.replace(remaining)
