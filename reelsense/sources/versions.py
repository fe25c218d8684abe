"""Tables kept in versions, so that no write harms what others read.

A ``TableStore`` holds tables that change together in one folder. Writes go to new data folders;
``publish`` then adds one small file to ``_versions`` that lists the folders of every table. Until
then, and after a failed run, readers find the version before. A DataFrame read from an earlier
version stays readable, as no data folder is ever changed.

A table may be split into numbered parts. A write can then replace some parts or add rows to
them, and leave the others as they are.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

PART = "_part"


class TableStore:
    """The tables of one folder; ``read`` gives this run's own writes even before they are published."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        paths = spark._jvm.org.apache.hadoop.fs
        self._path = lambda name: paths.Path(f"{self.folder}/{name}")
        self._files = self._path("_versions").getFileSystem(spark._jsc.hadoopConfiguration())
        self.version = max(self.versions(), default=0)
        self.tables: dict[str, dict] = self._load(self.version) if self.version else {}

    def versions(self) -> list[int]:
        """Numbers of all published versions, oldest first."""
        if not self._files.exists(self._path("_versions")):
            return []
        names = [f.getPath().getName() for f in self._files.listStatus(self._path("_versions"))]
        return sorted(int(name.removesuffix(".json")) for name in names if name.endswith(".json"))

    def _load(self, version: int) -> dict:
        stream = self._files.open(self._path(f"_versions/{version}.json"))
        try:
            return json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str, parts: Iterable[int] | None = None) -> DataFrame:
        """A table, or only the given ``parts`` of it."""
        table = self.tables[name]
        schema = StructType.fromJson(table["schema"])
        wanted = table["parts"] if parts is None else {str(part) for part in parts}
        folders = [f"{self.folder}/{folder}" for part, held in table["parts"].items() if part in wanted for folder in held]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def replace(self, name: str, table: DataFrame) -> DataFrame:
        """Write a whole table anew and read it back."""
        folder = f"{name}/{uuid.uuid4().hex}"
        table.write.parquet(f"{self.folder}/{folder}")
        self.tables[name] = {"schema": table.schema.jsonValue(), "parts": {"": [folder]}}
        return self.read(name)

    def update(self, name: str, rows: DataFrame, replaced: Iterable[int] = ()) -> DataFrame:
        """Put ``rows``, with their part number in the column ``PART``, into a table split into parts.

        The parts ``replaced`` lose all earlier rows. In the others, the rows are added. Large
        parts are written by several tasks.
        """
        folder = f"{name}/{uuid.uuid4().hex}"
        rows.hint("rebalance", PART).write.partitionBy(PART).parquet(f"{self.folder}/{folder}")
        gone = {str(part) for part in replaced}
        parts = {part: folders for part, folders in self.tables.get(name, {"parts": {}})["parts"].items() if part not in gone}
        for status in self._files.listStatus(self._path(folder)):
            found = status.getPath().getName()
            if found.startswith(f"{PART}="):
                part = found.partition("=")[2]
                parts[part] = [*parts.get(part, []), f"{folder}/{found}"]
        self.tables[name] = {"schema": rows.drop(PART).schema.jsonValue(), "parts": parts}
        return self.read(name)

    def scattered(self, name: str, folders: int) -> list[int]:
        """The parts of a table whose rows were added in more than ``folders`` writes."""
        return [int(part) for part, held in self.tables[name]["parts"].items() if len(held) > folders]

    def publish(self) -> None:
        """Let readers find all tables as this run has written them."""
        number, draft = self.version + 1, self._path(f"_versions/{uuid.uuid4().hex}.draft")
        stream = self._files.create(draft)
        stream.write(json.dumps(self.tables).encode())
        stream.close()
        target = self._path(f"_versions/{number}.json")
        if self._files.exists(target) or not self._files.rename(draft, target):
            raise RuntimeError(f"another run has published version {number} of {self.folder} meanwhile")
        self.version = number


def write_table(table: DataFrame, folder: str) -> DataFrame:
    """Write a new version of the only table of ``folder`` and read it back."""
    store = TableStore(table.sparkSession, folder)
    written = store.replace("table", table)
    store.publish()
    return written


def read_written(spark: SparkSession, folder: str) -> DataFrame:
    """The latest version of the table that ``write_table`` keeps in ``folder``."""
    return TableStore(spark, folder).read("table")
