"""One event for every file that arrives in a folder."""

import os

from msgtally.sources.arrivals import ArrivalsReader
from msgtally.sources.files import file_arrivals
from msgtally.streaming.batches import run_available


def test_each_file_is_announced_once_across_restarts(spark, tmp_path):
    folder, out = tmp_path / "in", str(tmp_path / "out")
    folder.mkdir()

    def events():
        run_available(file_arrivals(spark, str(folder), "*.txt").writeStream.format("parquet")
                      .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start(out))
        return sorted((os.path.basename(r.path), r.length) for r in spark.read.parquet(out).collect())

    (folder / "a.txt").write_bytes(b"abc")
    (folder / "empty.txt").write_bytes(b"")
    (folder / "other.csv").write_bytes(b"x")
    assert events() == [("a.txt", 3), ("empty.txt", 0)]
    assert events() == [("a.txt", 3), ("empty.txt", 0)]
    (folder / "later.txt").write_bytes(b"")
    assert events() == [("a.txt", 3), ("empty.txt", 0), ("later.txt", 0)]


def test_offsets(tmp_path):
    reader = ArrivalsReader({"path": str(tmp_path), "lateSeconds": "100"})

    def put(name, at):
        (tmp_path / name).write_bytes(b"")
        os.utime(tmp_path / name, (at, at))

    def new(start, end):
        return {os.path.basename(r[0]) for p in reader.partitions(start, end) for r in reader.read(p)}

    first = reader.initialOffset()
    assert new(first, reader.latestOffset()) == set()
    put("old", 1000), put("a", 5000), put("b", 5050)
    second = reader.latestOffset()
    put("c", 9000)  # arrives while the batch is planned
    assert new(first, second) == {"old", "a", "b"}
    put("late", 4990)  # older than files that were announced before it came
    third = reader.latestOffset()
    assert new(second, third) == {"c", "late"}
    assert new(first, second) == {"old", "a", "b"} | ({"late"} & new(first, second))
    assert len(third["seen"]) == 1 and new(third, reader.latestOffset()) == set()
    put("a", 9001)  # written anew
    assert new(third, reader.latestOffset()) == {"a"}
