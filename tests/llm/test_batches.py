"""Slices of Arrow batches inside a task."""

from types import SimpleNamespace

import pyarrow as pa

from sluice.llm import batches


def test_memory_goes_back_after_each_batch(monkeypatch):
    calls = []
    monkeypatch.setattr(batches.pa, "default_memory_pool", lambda: SimpleNamespace(release_unused=lambda: calls.append(1)))
    parts = [pa.RecordBatch.from_pydict({"text": x}) for x in (["a", None], ["bb" * 9, "c"], ["d"])]
    assert [x for b in batches.sliced(parts, slice_bytes=4) for x in b.column("text").to_pylist()] == ["a", None, "bb" * 9, "c", "d"]
    assert len(calls) == len(parts) + 1
