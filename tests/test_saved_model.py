from basketlens.config import state_path
from basketlens.plans.segment import assign_segments, segment_customers


def test_saved_model_is_used_and_not_trained_again(spark, odd):
    trained = {r.customer_id: r.cluster for r in segment_customers(spark, odd).collect()}
    model = state_path(spark, odd, "models", "customer_segments")
    before = spark.read.text(model).first()
    assert {r.customer_id: r.cluster for r in assign_segments(spark, odd).collect()} == trained
    assert spark.read.text(model).first() == before
