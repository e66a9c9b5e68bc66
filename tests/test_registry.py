"""Registry files and stored table schemas, on sources made up for these tests."""

import pytest

from basketlens.plans import sources as jobs
from basketlens.sources import registry


@pytest.fixture
def registry_file(spark, tmp_path):
    (tmp_path / "crm.csv").write_text("Cust ID,Territory,Age Years\nC1,north,30\nC1,north,30\nC2,,x\n")
    (tmp_path / "till.csv").write_text("transaction_id,who,product_id,date,total\nT1,C1,P1,2023-01-05,\"$1,000.50\"\nT2,C9,P1,n/a,2\n")
    (tmp_path / "sources.yaml").write_text("""
sources:
  crm: {target: customers, path: "${BASE}/crm.csv", format: csv}
  till: {target: transactions, path: "${NOWHERE:-%s}/till.csv", format: csv, map: {who: customer_id, total: amount}}
  unset: {target: customers, path: "${UNSET_DIR}/crm.csv"}
  absent: {target: customers, path: "${BASE}/absent.parquet"}
  unreachable: {target: products, url: "none://", schema: "sku string", fetcher: "no_such_module:fetch"}
""" % tmp_path)
    return str(tmp_path / "sources.yaml")


def test_stored_schema_drives_validation(spark, odd):
    report = {r.column: r for r in jobs.schema_registry_roundtrip(spark, odd).collect()}
    assert [r.position for r in report.values()] == list(range(1, 13))
    assert report["store_ref"].status == "missing" and report["coupon_note"].status == "absent"
    assert report["txn_ref"].primary_key and report["txn_ref"].status == "ok"
    assert report["purchase_date"].status == "bad_values" and report["purchase_date"].n_failed > 0
    assert report["item_code"].maps_to == "product_id" and report["qty"].data_type == "integer"
