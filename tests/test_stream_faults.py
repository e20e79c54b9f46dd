"""Messages far behind the stream, empty micro-batches before a replay, and folder tables."""

from __future__ import annotations

import datetime as dt

from sluice.functions.parse import parse_datetime, parse_int
from sluice.streaming import trades as streams


def test_late_message_is_kept(spark, scratch):
    """The messages are made up for the test."""
    start = dt.datetime(2024, 1, 1, 12, 0)
    for k, minutes in enumerate((0, 30, 60, 10)):
        rows = [(k, 0, start + dt.timedelta(minutes=minutes), "x")]
        spark.createDataFrame(rows, "message_id long, partition_id int, enqueued_time timestamp, body string").select("*").coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    schema = spark.read.parquet(f"{scratch}/in").schema
    source = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in")
    query = streams.unique_messages(source).writeStream.format("parquet").option("checkpointLocation", f"{scratch}/c").option("path", f"{scratch}/out").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.read.parquet(f"{scratch}/out").count() == 4


def test_stream_without_messages_gives_no_windows(spark, sf001, scratch):
    spark.read.parquet(f"{sf001}/trade_messages.parquet").where("false").write.parquet(f"{scratch}/trade_messages.parquet")
    spark.read.parquet(f"{sf001}/companies.parquet").write.parquet(f"{scratch}/companies.parquet")
    for query in (streams.monitor_query, streams.total_windows_query, streams.minute_bars_query):
        assert query(spark, scratch).collect() == []
    assert streams.read_trade_table(spark, f"{scratch}/nothing").count() == 0


def test_folder_table_gives_the_same_rows(spark, sf001, scratch):
    spark.read.parquet(f"{sf001}/trade_messages.parquet").repartition(3).write.parquet(f"{scratch}/trade_messages.parquet")
    assert streams.stream_parse_query(spark, scratch).count() == streams.stream_parse_query(spark, sf001).count() > 0


def test_second_sixty_and_line_breaks_are_invalid(spark):
    row = spark.createDataFrame([("2019-03-04 10:11:60", "12\n")], "t string, n string").select(parse_datetime("t"), parse_int("n")).first()
    assert tuple(row) == (None, None)
