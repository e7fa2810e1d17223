"""Tests for the helpers shared by the corpus operators."""

import pyarrow as pa

from starload.llm.corpus import map_and_materialize


def test_limits_arrow_batch_size_and_preserves_session_conf(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(conf_key)
    texts = spark.range(2000, numPartitions=1).selectExpr("repeat('x', 10000) AS text")
    assert (
        map_and_materialize(texts, get_batch_sizes, "size long")
        .selectExpr("max(size)")
        .first()[0]
        < 5e6
    )
    assert spark.conf.get(conf_key) == original_value
