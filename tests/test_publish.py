import json
import math
from pathlib import Path

from pyspark.sql.types import BinaryType

from tests.rows import (
    NOW,
    append_parquet_file,
    create_df,
    movement_event,
    records,
    sale_event,
    collect_sorted,
)
from tillflow.feeds.jobs import publish_events
from tillflow.feeds.publish import OutboxPublisher, publish, to_messages
from tillflow.schemas import (
    BIGINT,
    FEEDS,
    INT,
    OUTBOX,
    SALES,
    TIMESTAMP,
    WAREHOUSE,
    struct,
)
from tillflow.sources.extract import Extract
from tillflow.sources.topics import JsonLinesTopic, KafkaTopic


def create_topics(folder):
    return {feed: JsonLinesTopic(str(folder / feed.name)) for feed in FEEDS}


def encode_non_finite(value):
    return (
        json.dumps(value)
        if isinstance(value, float) and not math.isfinite(value)
        else value
    )


def test_payloads_deserialize_to_original_events(
    spark, sample_extract, odd_extract, empty_extract
):
    feeds_by_event_type = {feed.event_type: feed for feed in FEEDS}
    for folder in (sample_extract, odd_extract, empty_extract):
        expected = {}
        for event in records(Extract(spark, folder).outbox()):
            if feed := feeds_by_event_type.get(event["event_type"]):
                non_null_fields = (
                    name for name in feed.fields if event[name] is not None
                )
                fields = {
                    name: encode_non_finite(event[name]) for name in non_null_fields
                }
                expected[event["event_id"]] = feed.name, fields

        messages = collect_sorted(publish_events(spark, folder))
        assert len(messages) == len(expected)
        assert {
            key: (topic, json.loads(payload)) for key, topic, payload in messages
        } == expected


def test_each_event_type_is_published_to_its_topic_as_unescaped_utf8(spark, tmp_path):
    events = [
        sale_event(product_name="две\nстроки"),
        movement_event(),
        sale_event(event_type="x"),
    ]
    topics = create_topics(tmp_path)

    assert publish(create_df(spark, OUTBOX, events), topics) == {
        "sales": 1,
        "warehouse": 1,
    }
    for feed, expected_text in {SALES: "две\\nстроки", WAREHOUSE: "Тверь"}.items():
        files = Path(topics[feed].path).glob("hour=*/part-*")
        [line] = "".join(file.read_text("utf-8") for file in files).splitlines()
        assert expected_text in line


def test_restarted_publisher_sends_only_new_events(spark, tmp_path):
    def run_publisher(*events):
        append_parquet_file(tmp_path / "outbox", OUTBOX, events)
        publisher_args = (
            f"{tmp_path}/outbox",
            create_topics(tmp_path),
            f"{tmp_path}/progress",
        )
        publisher = OutboxPublisher(spark, *publisher_args)
        publisher.drain()
        return publisher.sent

    assert run_publisher(sale_event(), sale_event()) == {"sales": 2, "warehouse": 0}
    assert run_publisher(sale_event(), movement_event()) == {"sales": 1, "warehouse": 1}
    assert create_topics(tmp_path)[SALES].read(spark).count() == 3


def test_kafka_topic_reads_from_earliest_offset_and_writes_with_client_options_only():
    options = {"kafka.security.protocol": "SSL", "maxOffsetsPerTrigger": "50"}
    topic = KafkaTopic("broker.example:9092", "sales", options)
    client_options = {
        "kafka.bootstrap.servers": "broker.example:9092",
        "kafka.security.protocol": "SSL",
    }

    expected = (
        client_options | options | {"subscribe": "sales", "startingOffsets": "earliest"}
    )
    assert topic.reader_options().items() >= expected.items()
    assert topic.writer_options() == client_options | {"topic": "sales"}


def test_message_round_trips_through_kafka_records(spark):
    event = sale_event()
    messages_df = to_messages(create_df(spark, OUTBOX, [event]), SALES)
    [(key, value)] = collect_sorted(KafkaTopic.to_records(messages_df))
    record_schema = struct(
        offset=BIGINT, partition=INT, timestamp=TIMESTAMP, value=BinaryType()
    )
    received_df = KafkaTopic.from_records(
        create_df(spark, record_schema, [(7, 2, NOW, value.encode())])
    )

    assert (key, json.loads(value)) == (event["event_id"], event)
    assert collect_sorted(received_df) == [(7, 2, NOW, value)]
