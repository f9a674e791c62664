"""A file topic numbers its runs in the high bits of the offsets, up to a limit that fails loudly."""

import pytest

from sluice.sources import topics


def _messages(spark):
    return spark.createDataFrame([(None, b"made up")], "key binary, value binary")


def test_last_run_has_positive_offsets_above_the_one_before(spark):
    topic = topics.FileTopic("unused")
    last, before = (topics._file_topic_records(_messages(spark), topic, topics._MAX_RUNS - n).first().offset for n in (1, 2))
    assert last > before > 0 and last - before == 1 << topics._RUN_SHIFT


def test_a_run_beyond_the_limit_publishes_nothing(spark, tmp_path, monkeypatch):
    topic = topics.FileTopic(str(tmp_path / "topic"))
    monkeypatch.setattr(topics, "_claim_run_number", lambda *_: topics._MAX_RUNS)
    with pytest.raises(RuntimeError, match="start a new one"):
        topics.publish(spark, _messages(spark), topic, "one-too-many")
    assert not topics.is_published(spark, topic, "one-too-many")
