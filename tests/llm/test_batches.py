from unittest.mock import Mock

import pyarrow as pa

from hearthbook.llm import batches


def test_releases_unused_memory_before_each_slice_and_after_last(monkeypatch):
    pool = Mock()
    monkeypatch.setattr(pa, "default_memory_pool", lambda: pool)
    texts = pa.array(["ab", "cd", "é", "", "fgh", "i"])
    actual = [
        (texts[row_slice].to_pylist(), pool.release_unused.call_count)
        for row_slice in batches.slice_texts_by_bytes(texts, 4)
    ]
    assert actual == [(["ab", "cd"], 1), (["é", "", "fgh"], 2), (["i"], 3)]
    assert pool.release_unused.call_count == 4
