"""Stream sources and file sinks on local folders."""

import os
from sitepulse.operators import text
from sitepulse.sources.streams import kafka_options, read_text_stream
from sitepulse.streaming.runner import AVAILABLE_NOW, run_available


def test_text_folder_stream_counts_every_line(spark, scratch):
    folder = f"{scratch}/drop"
    os.makedirs(folder)
    files = {"a.txt": "a b a\n\nx  y \n", "b.txt": "b c\n   \n"}
    for name, body in files.items():
        with open(f"{folder}/{name}", "w", encoding="utf-8") as fh:
            fh.write(body)
    lines = read_text_stream(spark, folder, max_files_per_trigger=1)
    out = f"{scratch}/out"
    query = (lines.writeStream.format("parquet").option("path", out)
             .option("checkpointLocation", f"{scratch}/ck").trigger(**AVAILABLE_NOW).start())
    run_available(query)
    got = text.word_totals(spark.read.parquet(out)).collect()
    assert sorted(got) == [("", 2), ("a", 2), ("b", 2), ("c", 1), ("x", 1), ("y", 1)]
    assert {os.path.basename(r.file_name) for r in spark.read.parquet(out).collect()} == set(files)


def test_kafka_options():
    opts = kafka_options("b:9092", "web-events,app-events", group_prefix="site", min_partitions=64,
                         max_offsets_per_trigger=1_000_000)
    assert opts == {"kafka.bootstrap.servers": "b:9092", "subscribe": "web-events,app-events",
                    "startingOffsets": "earliest", "groupIdPrefix": "site", "minPartitions": "64",
                    "maxOffsetsPerTrigger": "1000000"}
