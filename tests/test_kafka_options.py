"""What readers and writers are asked for when a broker is named; a stand-in records it, so none is needed."""

from unittest.mock import MagicMock

import pytest

from millrace.sources.topics import read_topic, write_topic


def _recorder():
    """Answers every call with itself."""
    found = MagicMock()
    found.format.return_value = found.option.return_value = found
    return found


def _asked(recorder):
    return recorder.format.call_args.args[0], {c.args[0]: c.args[1] for c in recorder.option.call_args_list}


@pytest.mark.parametrize("stream", [False, True])
def test_reader(spark, stream):
    session, reader = MagicMock(), _recorder()
    setattr(session, "readStream" if stream else "read", reader)
    reader.load.return_value = spark.sql("SELECT 'k' AS key, 0 AS partition, 5L AS offset, current_timestamp() AS timestamp, X'7B7D' AS value")
    found = read_topic(session, "receipts", stream=stream, kafka_servers="broker:9092", starting_offsets="latest")
    assert _asked(reader) == ("kafka", {"kafka.bootstrap.servers": "broker:9092", "subscribe": "receipts", "startingOffsets": "latest"})
    assert found.dtypes == [("partition", "int"), ("offset", "bigint"), ("timestamp", "timestamp_ntz"), ("value", "binary")]


def test_writer(spark):
    rows, writer = MagicMock(), _recorder()
    rows.select.return_value.write = writer
    write_topic(rows, "logins", kafka_servers="broker:9092")
    assert _asked(writer) == ("kafka", {"kafka.bootstrap.servers": "broker:9092", "topic": "logins"})
    writer.save.assert_called_once_with()
