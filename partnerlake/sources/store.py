"""Tables that change together and are never seen half changed.

A store is a folder of tables, each cut into parts. A run writes new parts into fresh folders
and leaves all earlier ones alone. Its last step is one small file that lists the parts of every
table, and that file is what readers go by. A run that stops earlier has therefore changed
nothing, whatever it has written, and can simply be repeated.

One run may change a store at a time; any number may read. Files of earlier versions stay, so a
reader can finish with what it began. `files` names the folders that the latest version needs, for
jobs that clear up the others."""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from partnerlake.operators.ranking import latest_by_key

PART = "store_part"
#: How text files keep line breaks, quotes and outer white space of values.
CSV_OPTIONS = {"header": True, "escape": '"', "multiLine": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def bucket_of(*keys: str, buckets: int = 16) -> Column:
    """The part of a row in a table that is cut by its keys."""
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("string")


def day_of(column: str) -> Column:
    """The part of a row in a table that is cut by day; rows without a day share one."""
    return F.coalesce(F.date_format(column, "yyyy-MM-dd"), F.lit("none"))


class TableStore:
    """All tables below one folder as the latest complete run left them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self.folder).getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
        self.version, self.tables = self._latest()

    def _latest(self) -> tuple[int, dict]:
        versions = self._path(f"{self.folder}/versions")
        names = [s.getPath().getName() for s in self._files.listStatus(versions)] if self._files.exists(versions) else []
        newest = max((n for n in names if n.endswith(".json")), default=None)
        if newest is None:
            return 0, {}
        stream = self._files.open(self._path(versions, newest))
        try:
            text = self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return int(newest.removesuffix(".json")), json.loads(text)

    def files(self) -> list[str]:
        """The folders of all parts of this version."""
        return [f"{self.folder}/{path}" for table in self.tables.values() for path in table["parts"].values()]

    def parts(self, name: str) -> list[str]:
        """The names of a table's parts; none if there is no such table yet."""
        return list(self.tables[name]["parts"]) if name in self.tables else []

    def read(self, name: str, parts: Collection[str] | None = None) -> DataFrame:
        """A table, or some parts of it; parts that don't exist are empty."""
        table = self.tables[name]
        schema = StructType.fromJson(table["schema"])
        paths = [f"{self.folder}/{path}" for part, path in table["parts"].items() if parts is None or part in parts]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.format(table["form"]).options(**(CSV_OPTIONS if table["form"] == "csv" else {})).schema(schema).load(paths)

    def change(self) -> Change:
        """Begin a run that changes tables; readers see nothing of it before its `commit`."""
        return Change(self.spark, self.folder)


class Change(TableStore):
    """A run that changes tables. It reads what it has written itself."""

    def replace(self, name: str, rows: DataFrame, part: Column, replaced: Collection[str] | None = (),
                form: str = "parquet") -> None:
        """Put rows in place of some parts of a table. Parts that get no rows are gone; others
        than the replaced ones must not get any. With None, just the parts that get rows are
        replaced. `form` is parquet or, for other systems, csv."""
        path = f"{name}/{uuid.uuid4().hex}"
        writer = rows.withColumn(PART, part).hint("rebalance", PART).write.partitionBy(PART).format(form)
        (writer.options(**CSV_OPTIONS) if form == "csv" else writer).save(f"{self.folder}/{path}")
        folders = [s.getPath().getName() for s in self._files.listStatus(self._path(f"{self.folder}/{path}"))]
        written = {unquote(f.removeprefix(f"{PART}=")): f"{path}/{f}" for f in folders if f.startswith(f"{PART}=")}
        gone = written if replaced is None else replaced
        kept = {p: at for p, at in self.tables.get(name, {"parts": {}})["parts"].items() if p not in gone}
        if both := kept.keys() & written.keys():
            raise ValueError(f"{name} already has the parts {sorted(both)}")
        self.tables[name] = {"schema": json.loads(rows.schema.json()), "form": form, "parts": kept | written}

    def put(self, name: str, rows: DataFrame, part: str) -> None:
        """Put rows as one part of a table, in place of that part if there is one. The tasks that make
        the rows also write them, so wide rows aren't shuffled or sorted."""
        path = f"{name}/{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.folder}/{path}")
        parts = self.tables.get(name, {"parts": {}})["parts"]
        self.tables[name] = {"schema": json.loads(rows.schema.json()), "form": "parquet", "parts": parts | {part: path}}

    def merge(self, name: str, rows: DataFrame, keys: Sequence[str], order: Sequence[Column], part: Column,
              moves: bool = False) -> None:
        """Merge rows into a table with one row for each key: the first in `order` stays.

        Only parts that the rows touch are read and written again. `moves` says that rows of one
        key can belong to different parts, as days are; then the parts that hold a key so far are
        looked up by the key columns alone. Merging the same rows again changes nothing."""
        if name not in self.tables:
            self.tables[name] = {"schema": json.loads(rows.schema.json()), "form": "parquet", "parts": {}}
        touched = rows.select(part.alias(PART))
        if moves and self.parts(name):
            ids = rows.select(*(F.col(k).alias(f"_{k}") for k in keys)).distinct()
            same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
            touched = touched.union(self.read(name).join(ids, same, "left_semi").select(part))
        parts = {r[0] for r in touched.distinct().collect()}
        if parts:
            both = self.read(name, parts).unionByName(rows)
            self.replace(name, latest_by_key(both, keys, order), part, parts)

    def commit(self) -> None:
        """Show all changes to readers at once."""
        target = self._path(f"{self.folder}/versions/{self.version + 1:012d}.json")
        if self._files.exists(target):
            raise RuntimeError(f"another run has changed {self.folder} in the meantime")
        draft = self._path(f"{self.folder}/versions/{uuid.uuid4().hex}.draft")
        stream = self._files.create(draft, False)
        try:
            stream.write(json.dumps(self.tables).encode())
        finally:
            stream.close()
        if not self._files.rename(draft, target):
            raise RuntimeError(f"could not publish {target}")
        self.version += 1
