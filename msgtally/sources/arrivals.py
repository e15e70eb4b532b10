"""Arriving files as a stream of events (``format("arrivals")``).

Every file that appears in a folder, or replaces one there, gives one row of
``path, length, modification_time``, files of zero bytes included. The
folder is listed for each micro-batch and no file is opened.

The stream's offsets hold its progress: the newest modification time so far,
and the files of the last ``lateSeconds`` before it (default 3600). A file is
new if it is none of these and not older than they are; so one that shows up
later than files written after it is still announced within that time.

Options: ``path`` (a folder, or a URI that pyarrow can list, such as
``s3://bucket/prefix`` or ``hdfs://host/folder``), ``pathGlobFilter`` (for file
names), ``lateSeconds``.
"""

from __future__ import annotations

import datetime as dt
import posixpath
from fnmatch import fnmatchcase

from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

ARRIVALS = "path string, length long, modification_time timestamp"
#: Files in one task.
FILES = 10_000


class Files(InputPartition):
    def __init__(self, rows: list[tuple[str, int, int]]):
        super().__init__(None)
        self.rows = rows


class ArrivalsReader(DataSourceStreamReader):
    """Offsets are ``{"time": nanoseconds, "seen": [[path, nanoseconds], ...]}``."""

    def __init__(self, options):
        opts = {str(k).lower(): v for k, v in options.items()}
        if "path" not in opts:
            raise ValueError("the arrivals source needs a path")
        self.folder, self.glob = opts["path"], opts.get("pathglobfilter", "*")
        self.late = int(float(opts.get("lateseconds", "3600")) * 1e9)

    def _listed(self) -> list[tuple[str, int, int]]:
        """(path, length, modification time) of every file there is."""
        from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem

        uri = "://" in self.folder or self.folder.startswith("file:")
        files, base = FileSystem.from_uri(self.folder) if uri else (LocalFileSystem(), self.folder)
        found = files.get_file_info(FileSelector(base, allow_not_found=True, recursive=True))
        return [(f.path, f.size, f.mtime_ns) for f in found
                if f.type == FileType.File and fnmatchcase(f.base_name, self.glob)
                and not any(part.startswith((".", "_")) for part in posixpath.relpath(f.path, base).split("/"))]

    def initialOffset(self) -> dict:
        return {"time": 0, "seen": []}

    def latestOffset(self) -> dict:
        files = self._listed()
        newest = max((at for *_, at in files), default=0)
        return {"time": newest, "seen": sorted([path, at] for path, _, at in files if at > newest - self.late)}

    def partitions(self, start: dict, end: dict) -> list[Files]:
        before, upto = set(map(tuple, start["seen"])), set(map(tuple, end["seen"]))
        new = sorted((path, size, at) for path, size, at in self._listed()
                     if (path, at) not in before and at > start["time"] - self.late * bool(start["time"])
                     and ((path, at) in upto or at <= end["time"] - self.late))
        return [Files(new[i:i + FILES]) for i in range(0, len(new), FILES)] or [Files([])]

    def read(self, partition: Files):
        for path, size, at in partition.rows:
            yield path, size, dt.datetime.fromtimestamp(at // 1000 / 1e6, dt.timezone.utc)

    def commit(self, end: dict) -> None:
        pass


class ArrivalsDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "arrivals"

    def schema(self) -> str:
        return ARRIVALS

    def streamReader(self, schema):
        return ArrivalsReader(self.options)
