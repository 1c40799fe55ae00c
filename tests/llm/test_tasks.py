"""Tests that vectorized code in Spark tasks keeps memory use outside the executor heap low."""

import pyarrow as pa

from fxledger.llm.support.tasks import map_batches, make_text_udf

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_long_texts_use_small_arrow_batches_and_system_allocator(spark):
    def get_batch_stats(batches):
        for batch in batches:
            pool = pa.default_memory_pool().backend_name
            yield pa.record_batch(
                {"texts": [len(batch)], "size": [batch.nbytes], "pool": [pool]}
            )

    texts_df = (
        spark.newSession()
        .range(0, 2_000, 1, 1)
        .selectExpr("repeat('word ', 2000) AS text")
    )
    batch_stats = map_batches(
        texts_df, get_batch_stats, "texts bigint, size bigint, pool string"
    ).collect()
    assert sum(row.texts for row in batch_stats) == 2_000
    assert max(row.size for row in batch_stats) < 3 << 20
    assert {row.pool for row in batch_stats} == {"system"}


def test_preserves_user_configured_batch_size_limit(spark):
    session = spark.newSession()
    session.conf.set(ARROW_BATCH_BYTES_KEY, "8m")
    make_text_udf(session, lambda texts: texts, "string")
    assert session.conf.get(ARROW_BATCH_BYTES_KEY) == "8m"
