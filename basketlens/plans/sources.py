"""Source jobs: staging, column mapping of the partner feed, registry load,
flat exports and the audit log."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.config import run_path, state_path, work_path, write_scratch, write_table
from basketlens.operators.purchases import current_purchases
from basketlens.sources import files as fs
from basketlens.sources import mapping as mp
from basketlens.sources import registry as rg
from basketlens.sources import schemas as sc
from basketlens.sources import stage as st
from basketlens.sources.tables import RawTables, read_raw, read_stored

PARTNER_USER_SCHEMA = {"qty": "integer", "unit_cost": "double", "total_amount": "double", "purchase_date": "date"}


def stage_raw_sources(spark: SparkSession, data_dir: str, staging_dir: str | None = None) -> DataFrame:
    return st.stage_raw_sources(spark, data_dir, staging_dir or work_path(spark, "staging"))


def normalise_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return mp.normalise_column_names(spark, read_stored(spark, data_dir, "partner_feed").schema)


def auto_map_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return mp.auto_map_columns(spark, read_stored(spark, data_dir, "partner_feed").schema)


def mapping_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    partner = read_stored(spark, data_dir, "partner_feed")
    return mp.mapping_summary(partner, mp.auto_map_columns(spark, partner.schema))


def conform_partner_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return mp.conform_partner_transactions(RawTables(spark, data_dir).partner_feed)


def validate_mapped_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return mp.validate_mapped_table(RawTables(spark, data_dir).partner_feed)


def infer_table_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return mp.infer_table_schema(spark, read_stored(spark, data_dir, "purchases"), "transactions")


def coerce_to_user_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partner rows cast to the user schema; the failed-cast report is written beside them."""
    rows, report = mp.coerce_to_schema(RawTables(spark, data_dir).partner_feed, PARTNER_USER_SCHEMA)
    report.write.mode("overwrite").parquet(work_path(spark, "reports", "coerce_failures"))
    return rows


def registered_sources(data_dir: str) -> list[dict]:
    """The transaction sources of the registry: the canonical purchases and the partner feed."""
    return [
        {"name": "purchases", "kind": "canonical", "loader": lambda s: read_raw(s, data_dir, "purchases")},
        {"name": "partner_feed", "kind": "partner", "loader": lambda s: read_raw(s, data_dir, "partner_feed")},
    ]


def load_registered_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """United canonical transactions of all registered sources; findings written as a report."""
    t = RawTables(spark, data_dir)
    union, findings = st.load_registered_sources(spark, registered_sources(data_dir), t.shoppers, t.catalogue)
    findings.write.mode("overwrite").parquet(work_path(spark, "reports", "source_findings"))
    return union


def promo_offers_flat_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return fs.flat_text(RawTables(spark, data_dir).promo_offers)


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first n products in product_id order."""
    return RawTables(spark, data_dir).catalogue.orderBy("product_id").limit(n)


def export_csv_json(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    cur = write_scratch(current_purchases(RawTables(spark, data_dir).purchases), spark, "exported-purchases")
    return fs.export_csv_json(cur, out_dir or work_path(spark, "exports", "current_purchases"))


def audit_event_append(spark: SparkSession, data_dir: str, log_dir: str | None = None) -> DataFrame:
    """Stage the raw tables and append one event per staged table plus a run event to the audit log.

    The log stays from run to run; a new one is started with the given audit
    lines in line order.  The appended events are returned as read back.
    """
    log_dir = log_dir or state_path(spark, data_dir, "audit_log")
    if not st.has_audit_log(spark, log_dir):
        lines = RawTables(spark, data_dir).audit_lines.select(F.col("line_id").alias("seq"), F.col("line"))
        st.append_audit_lines(spark, lines, log_dir)
    staging = run_path(spark, "staging")
    staged = stage_raw_sources(spark, data_dir, staging).collect()
    events = [st.audit_event("DATA_UPLOAD", table=r["table"], filename=f"{r['table']}.parquet", rows=int(r["rows"]),
                             size_mb=st.folder_megabytes(spark, os.path.join(staging, r["table"]))) for r in staged]
    events.append(st.audit_event("PIPELINE_RUN", triggered_by="cli"))
    new = spark.createDataFrame(list(enumerate(events)), "seq long, line string")
    batch = st.append_audit_lines(spark, new, log_dir)
    parsed = spark.read.text(batch).select(F.from_json("value", "event string, `table` string, `rows` bigint").alias("j"))
    return parsed.select("j.event", "j.table", "j.rows")



def consolidate_registry_sources(spark: SparkSession, registry: str, variables: dict | None = None) -> DataFrame:
    """Write one table per target of the registry file and what was found about them; return figures per source and field."""
    found = rg.consolidate(spark, registry, variables)
    for target, table in found.tables.items():
        write_table(table, spark, f"consolidated_{target}")
    write_table(found.findings, spark, "consolidated_findings")
    return found.fields


def partner_schema(columns: list[str]) -> sc.TableSpec:
    """The agreed schema of the partner's sales, with two columns that the partner is yet to deliver."""
    required = {"txn_ref", "cust_no", "total_amount", "purchase_date", "store_ref"}
    specs = [sc.ColumnSpec(c, PARTNER_USER_SCHEMA.get(c, "string"), c in required, c == "txn_ref", mp.PARTNER_COLUMN_MAP.get(c, ""))
             for c in [*columns, "store_ref", "coupon_note"]]
    return sc.TableSpec("partner_sales", "transactions", specs, "Ventes partenaires – été")


def schema_registry_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the partner's schema as YAML and JSON, then validate and cast the partner's rows with what is loaded back.

    The cast rows and a source registry with an entry for them are written too.
    """
    partner = RawTables(spark, data_dir).partner_feed
    spec, loaded = partner_schema(partner.columns), []
    for ending in ("json", "yaml"):
        path = state_path(spark, data_dir, "schemas", f"partner_sales.{ending}")
        sc.save_tables(spark, [spec], path)
        loaded += sc.load_tables(spark, path)
    if loaded != [spec, spec]:
        raise ValueError("a stored schema differs from the saved one")
    rows, report = sc.validate_table(partner, loaded[-1])
    stored = state_path(spark, data_dir, "uploads", "partner_sales")
    write_table(rows, spark, "partner_sales", path=stored)
    sc.write_document(spark, {"sources": sc.registry_entry(loaded[-1], stored)}, state_path(spark, data_dir, "schemas", "sources.yaml"))
    return report
