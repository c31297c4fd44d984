import pyarrow as pa

from storegauge.llm import tasks


def test_stage_cache_is_cleared_when_stage_changes(monkeypatch):
    monkeypatch.setattr(tasks, "_stage_caches", [])
    monkeypatch.setattr(pa, "set_memory_pool", lambda pool: None)
    calls = []
    cached_func = tasks.stage_cache(calls.append)
    for stage_id in (7, 7, 7, 8, 8):
        tasks._enter_stage(stage_id)
        cached_func("tokenizer")
    assert calls == ["tokenizer", "tokenizer"]
    tasks._enter_stage(9)
    assert cached_func.cache_info().currsize == 0


def test_map_batches_and_batch_udf_share_system_allocator_with_numpy(spark):
    def get_pool_names(values):
        return pa.array([pa.default_memory_pool().backend_name] * len(values))

    def map_to_pool_names(batches):
        return (pa.record_batch({"pool": get_pool_names(batch)}) for batch in batches)

    df = spark.range(4, numPartitions=2)
    mapped_df = tasks.map_batches(df, map_to_pool_names, "pool string")
    udf_df = df.select(tasks.make_batch_udf(spark, get_pool_names, "string")("id"))
    assert mapped_df.collect() == udf_df.collect() == [("system",)] * 4
