"""A streaming source of landed payload files that never lists the whole history.

Files land as ``<root>/<agency>/<feed_type>/YYYY-MM-DD/HH-MM-SS.pb``, and each feed fills its
date folders in order.  So the progress of a feed is the last date folder reached and the
files seen in it.  A batch lists that folder and later ones only; older folders are complete.
Spark keeps the progress in the query's checkpoint, so a restart neither repeats nor loses
a file.  Files without bytes, which Spark's binary-file source leaves out, count like any other.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from delaylake.schemas import FEED_TYPES
from delaylake.sources.storage import open_storage

LANDED_FILE = "path STRING, agency STRING, feed_type STRING, captured_at TIMESTAMP, length BIGINT, content BINARY"
ARROW_FILE = pa.schema([
    ("path", pa.string()), ("agency", pa.string()), ("feed_type", pa.string()),
    ("captured_at", pa.timestamp("us", "UTC")), ("length", pa.int64()), ("content", pa.binary()),
])
DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
TIME = re.compile(r"([0-9]{2}-[0-9]{2}-[0-9]{2})\.pb")
#: Files of the folder still filling that one task reads; a complete folder is one task.
FILES_PER_TASK = 500
#: Bytes handed to Spark at a time.
BATCH_BYTES = 16 << 20


def _is_date(name: str) -> bool:
    try:
        return bool(DATE.fullmatch(name)) and bool(dt.date.fromisoformat(name))
    except ValueError:
        return False


def _capture_time(name: str) -> str | None:
    """``HH-MM-SS`` of a payload file's name, None for any other file."""
    found = TIME.fullmatch(name)
    try:
        return found and dt.time.fromisoformat(found[1].replace("-", ":")) and found[1] if found else None
    except ValueError:
        return None


@dataclass
class LandedFiles(InputPartition):
    """Files of one date folder: the named capture times, or all but those seen before."""

    feed: str
    date: str
    times: list[str] | None
    seen: list[str]


class LandingReader(DataSourceStreamReader):
    def __init__(self, root: str) -> None:
        self.root = root.rstrip("/")

    def _names(self, *below: str, kind: fs.FileType) -> list[str]:
        storage, place = open_storage(self.root)
        selector = fs.FileSelector("/".join([place, *below]), allow_not_found=True)
        return sorted(f.base_name for f in storage.get_file_info(selector) if f.type == kind)

    def _dates(self, feed: str) -> list[str]:
        return [d for d in self._names(feed, kind=fs.FileType.Directory) if _is_date(d)]

    def _times(self, feed: str, date: str) -> list[str]:
        return [t for t in map(_capture_time, self._names(feed, date, kind=fs.FileType.File)) if t]

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        """Per feed the newest date folder that holds files, and their capture times.

        Folders are listed from the newest back: once a folder holds files, those before it
        are complete.
        """
        reached = {}
        for agency in self._names(kind=fs.FileType.Directory):
            for feed_type in self._names(agency, kind=fs.FileType.Directory):
                if feed_type not in FEED_TYPES:
                    continue
                feed = f"{agency}/{feed_type}"
                for date in reversed(self._dates(feed)):
                    times = self._times(feed, date)
                    if times:
                        reached[feed] = {"date": date, "times": ",".join(times)}
                        break
        return reached

    def partitions(self, start: dict, end: dict) -> list[LandedFiles]:
        found = []
        for feed, last in end.items():
            first = start.get(feed, {"date": "", "times": ""})
            seen = first["times"].split(",")
            if first["date"] < last["date"]:
                between = [d for d in self._dates(feed) if first["date"] <= d < last["date"]]
                found += [LandedFiles(feed, d, None, seen if d == first["date"] else []) for d in between]
                seen = []
            new = sorted(set(last["times"].split(",")).difference(seen))
            found += [LandedFiles(feed, last["date"], new[i : i + FILES_PER_TASK], []) for i in range(0, len(new), FILES_PER_TASK)]
        return found

    def read(self, partition: LandedFiles) -> Iterator[pa.RecordBatch]:
        storage, place = open_storage(self.root)
        agency, feed_type = partition.feed.split("/")
        times = partition.times
        if times is None:
            times = sorted(set(self._times(partition.feed, partition.date)).difference(partition.seen))
        rows, held = [], 0
        for time in times:
            name = f"{partition.feed}/{partition.date}/{time}.pb"
            with storage.open_input_file(f"{place}/{name}") as file:
                content = file.read()
            captured = dt.datetime.strptime(f"{partition.date} {time} +0000", "%Y-%m-%d %H-%M-%S %z")
            rows.append((f"{self.root.rsplit('/', 1)[-1]}/{name}", agency, feed_type, captured, len(content), content))
            held += len(content)
            if held >= BATCH_BYTES:
                yield _batch(rows)
                rows, held = [], 0
        if rows:
            yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), ARROW_FILE)], schema=ARROW_FILE)


class LandingFiles(DataSource):
    """``spark.readStream.format("landing_files").load(root)``"""

    @classmethod
    def name(cls) -> str:
        return "landing_files"

    def schema(self) -> str:
        return LANDED_FILE

    def streamReader(self, schema) -> LandingReader:
        return LandingReader(self.options["path"])


def stream_landing_files(spark: SparkSession, root: str) -> DataFrame:
    """Every payload file landed below ``root``, once; ``path`` begins with the name of the root folder."""
    spark.dataSource.register(LandingFiles)
    return spark.readStream.format("landing_files").load(root)
