"""Kafka options are built from the topic description (no broker is reachable in tests)."""

from sluice.sources.topics import KafkaTopic, _kafka_options, _kafka_read_options


def test_read_options():
    topic = KafkaTopic("b1:9092,b2:9092", "draws.avro", {"kafka.security.protocol": "SSL"}, min_partitions=64,
                       max_offsets_per_trigger=1_000_000)
    batch = _kafka_read_options(topic, streaming=False)
    stream = _kafka_read_options(topic, streaming=True)
    assert batch["kafka.bootstrap.servers"] == "b1:9092,b2:9092"
    assert batch["kafka.security.protocol"] == "SSL"
    assert batch["minPartitions"] == "64" and "maxOffsetsPerTrigger" not in batch
    assert stream["maxOffsetsPerTrigger"] == "1000000"


def test_by_default_only_the_size_of_a_micro_batch_is_bounded():
    topic, server = KafkaTopic("b:9092"), {"kafka.bootstrap.servers": "b:9092"}
    assert _kafka_read_options(topic, streaming=True) == {**server, "maxOffsetsPerTrigger": "50000000"}
    assert _kafka_read_options(topic, streaming=False) == server == _kafka_options(topic)
