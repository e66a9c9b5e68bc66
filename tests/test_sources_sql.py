"""Source jobs agree with their SQL statement."""

import json

import pytest

from basketlens.plans import sources as jobs
from basketlens.plans import sql_text
from tests.compare import assert_same_rows, duck

CASES = ["conform_partner_transactions", "preview_rows", "stage_raw_sources", "export_csv_json",
         "coerce_to_user_schema", "load_registered_sources", "validate_mapped_table", "infer_table_schema",
    "normalise_column_names", "audit_event_append"]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_flat_text_lists_and_terms(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = jobs.promo_offers_flat_text(spark, data_dir)
    assert_same_rows(got, duck(data_dir, sql_text("promo_offers_flat_text")))
    raw = {(r.promo_id, r.published_at): r.terms for r in spark.read.parquet(f"{data_dir}/promo_offers.parquet").collect()}
    for r in got.select("promo_id", "published_at", "terms").collect():
        want = raw[(r.promo_id, r.published_at)]
        if want is None:
            assert r.terms is None
        else:
            parsed = json.loads(r.terms)
            assert {k: parsed.get(k) for k in want.asDict()} == want.asDict()
