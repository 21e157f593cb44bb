"""The join that shuffles only texts with results."""

from basket.llm import joining


def test_only_texts_with_results_are_joined(spark, monkeypatch):
    docs = spark.range(-500, 5000).selectExpr("id AS doc_id", "concat('text ', id) AS text").union(spark.sql("SELECT NULL, 'no id'"))
    results = spark.range(-600, 9000, 7).selectExpr("id AS doc_id", "id * 2 AS part")
    expected = {(k, f"text {k}", 2 * k) for k in range(-600, 5000, 7) if k >= -500}
    for bits in (1 << 26, 64):  # ample, and too small to tell anything apart
        monkeypatch.setattr(joining, "FILTER_BITS", bits)
        assert {tuple(r) for r in joining.join_shuffled(docs, results, "doc_id").collect()} == expected
    assert joining.join_shuffled(docs, results.limit(0), "doc_id").count() == 0
