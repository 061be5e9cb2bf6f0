from jobledger.llm.workers import loaded, tidy_task


def test_worker_cache_reuses_entries_across_tasks_and_evicts_unused_ones():
    with tidy_task():
        cached = loaded(bytearray, b"content")
    with tidy_task():
        assert loaded(bytearray, b"content") is cached
    with tidy_task():
        pass
    assert loaded(bytearray, b"content") is not cached
