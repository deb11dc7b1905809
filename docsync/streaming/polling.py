"""Changed catalogue rows polled from a database, read by Spark as a stream.

Every trigger asks for the newest (updated_at, id) of the table and reads the rows after the last
one read, split by key ranges. Spark keeps the offsets in the query's checkpoint, so a restart
goes on where the last finished batch ended: no row is lost or read twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from docsync.operators.changes import Cursor
from docsync.sources.catalog import SOURCES, key_range_predicates


def _as_text(time) -> str:
    return time.isoformat(" ") if isinstance(time, dt.datetime) else time


def _as_time(time) -> dt.datetime:
    time = time if isinstance(time, dt.datetime) else dt.datetime.fromisoformat(time)
    return time if time.tzinfo else time.replace(tzinfo=dt.timezone.utc)


class Slice(InputPartition):
    """The rows of one key range between two offsets."""

    def __init__(self, start: dict, end: dict, keys: str):
        self.start, self.end, self.keys = start, end, keys


class ChangeReader(DataSourceStreamReader):
    """Offsets are the ``updated_at`` (as text) and ``id`` of the last row read, null before the first."""

    def __init__(self, connect: Callable, mark: str, options: dict):
        self.connect, self.mark, self.table = connect, mark, options["table"]
        self.splits = int(options.get("splits", 16))
        self.first = {"updated_at": options.get("updated_at"), "id": options.get("id")}

    def _query(self, columns: str, where: str, values: tuple = (), more: str = "") -> Iterator[tuple]:
        connection = self.connect()
        try:
            cursor = connection.cursor()
            cursor.execute(f"SELECT {columns} FROM {self.table} WHERE updated_at IS NOT NULL AND {where} {more}", values)
            while rows := cursor.fetchmany(10_000):
                yield from rows
        finally:
            connection.close()

    def initialOffset(self) -> dict:
        return self.first

    def latestOffset(self) -> dict:
        after, values = self._after(self.first)
        newest = list(self._query("updated_at, id", after, values, "ORDER BY updated_at DESC, id DESC LIMIT 1"))
        return {"updated_at": _as_text(newest[0][0]), "id": newest[0][1]} if newest else self.first

    def _after(self, offset: dict) -> tuple[str, tuple]:
        """Rows after an offset; one without an id comes after all rows of its time."""
        time, key = offset["updated_at"], offset["id"]
        if time is None:
            return "1 = 1", ()
        if key is None:
            return f"updated_at > {self.mark}", (time,)
        return f"(updated_at > {self.mark} OR (updated_at = {self.mark} AND id > {self.mark}))", (time, time, key)

    def partitions(self, start: dict, end: dict) -> list[Slice]:
        if start == end:
            return []
        return [Slice(start, end, keys) for keys in key_range_predicates("id", self.splits)]

    def read(self, part: Slice) -> Iterator[tuple]:
        after, values = self._after(part.start)
        beyond, more = self._after(part.end)
        for key, time in self._query("id, updated_at", f"{after} AND NOT {beyond} AND {part.keys}", values + more):
            yield self.table, key, _as_time(time)


def change_source(connect: Callable, mark: str = "%s") -> type[DataSource]:
    """A stream source named ``catalogue_changes`` with rows (source, id, updated_at).

    ``connect()`` opens a connection by Python's database interface, on the driver and in the tasks;
    ``mark`` is how its queries mark parameters. Options: ``table``; ``updated_at`` and ``id``, the
    cursor to start after (by default all rows are read); ``splits``, the number of key ranges.
    """
    class CatalogueChanges(DataSource):
        @classmethod
        def name(cls) -> str:
            return "catalogue_changes"

        def schema(self) -> str:
            return "source string, id string, updated_at timestamp"

        def streamReader(self, schema) -> ChangeReader:
            return ChangeReader(connect, mark, self.options)

    return CatalogueChanges


def polled_changes(spark: SparkSession, connect: Callable, cursors: dict[str, Cursor], mark: str = "%s",
                   splits: int = 16) -> DataFrame:
    """The changes of films, people and genres after ``cursors`` as one stream, in the form of the change log.

    Rows that commit late, with a time before one already read, are not seen; start from an earlier
    cursor now and then to catch them.
    """
    spark.dataSource.register(change_source(connect, mark))
    streams = []
    for table in SOURCES:
        reader = spark.readStream.format("catalogue_changes").option("table", table).option("splits", splits)
        time, key = cursors.get(table) or (None, None)
        if time is not None:
            reader = reader.option("updated_at", _as_text(time))
            reader = reader if key is None else reader.option("id", key)
        streams.append(reader.load())
    return reduce(DataFrame.unionByName, streams).select(
        "source", F.col("id").alias("entity_id"), F.lit("upsert").alias("op"), "updated_at")
