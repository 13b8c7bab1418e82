"""Stored tables that change in part and are read as a whole.

Tables of one folder are cut into parts by a hash of their key.  A write adds new copies of
the parts that change, below ``data``, and then one small file below ``snapshots`` that names
the current copy of every part of every table.  Readers follow the newest such file.  A file
is there completely or not at all, so a write that dies halfway changes nothing, and all
tables of a folder change together.

One job at a time may write.  Copies that no newer snapshot names stay on disk, for readers
that still use them; they can be deleted once those have ended.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

#: Parts of a new folder's tables; a folder keeps the number that it began with.
PARTS = 16

SNAPSHOT = "snapshot long, table string, part int, copy string, parts int"


class Snapshots:
    """The tables in ``folder``; ``schemas`` gives each one's columns, of which the first is its key."""

    def __init__(self, spark: SparkSession, folder: str, schemas: dict[str, str], parts: int = PARTS):
        self.spark, self.folder, self.schemas = spark, folder.rstrip("/"), schemas
        self.parts = next((r["parts"] for r in self._current()), parts)

    def part(self, key: str | Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.parts)).cast("int")

    def _current(self) -> list:
        """``SNAPSHOT`` rows of the newest snapshot: one row for each part that has data."""
        try:
            files = self.spark.read.schema(SNAPSHOT).parquet(f"{self.folder}/snapshots")
            newest = files.agg(F.max("snapshot")).first()[0]
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return [] if newest is None else files.where(F.col("snapshot") == newest).collect()

    def read(self, table: str, parts: list[int] | None = None) -> DataFrame:
        """A table as the newest snapshot has it, or only some of its parts."""
        found = [r for r in self._current() if r["table"] == table and (parts is None or r["part"] in parts)]
        if not found:
            return self.spark.createDataFrame([], self.schemas[table])
        copies: dict[str, list[int]] = {}
        for r in found:
            copies.setdefault(r["copy"], []).append(r["part"])
        named = reduce(Column.__or__, ((F.col("copy") == copy) & F.col("part").isin(own) for copy, own in copies.items()))
        rows = self.spark.read.schema(f"{self.schemas[table]}, copy string, part int").parquet(f"{self.folder}/data/{table}")
        return rows.where(named).drop("copy", "part")

    def write(self, changes: dict[str, tuple[DataFrame, list[int]]]) -> None:
        """Replace some parts of some tables: for each table the new rows, and the parts that they replace."""
        current = self._current()
        snapshot, copy = max((r["snapshot"] for r in current), default=-1) + 1, uuid.uuid4().hex
        replaced = {(table, part) for table, (_, parts) in changes.items() for part in parts}
        named = [(snapshot, r["table"], r["part"], r["copy"], self.parts) for r in current if (r["table"], r["part"]) not in replaced]
        for table, (rows, parts) in changes.items():
            if parts:
                key = rows.columns[0]
                dealt = rows.withColumn("part", self.part(key)).repartition(min(len(parts), self.parts), "part")
                dealt.write.partitionBy("part").parquet(f"{self.folder}/data/{table}/copy={copy}")
                named += [(snapshot, table, part, copy, self.parts) for part in parts]
        listed = self.spark.createDataFrame(named, SNAPSHOT)
        listed.coalesce(1).write.mode("append").parquet(f"{self.folder}/snapshots")

    def touched(self, rows: DataFrame) -> list[int]:
        """The parts that the keys of ``rows`` (their first column) belong to."""
        return [r[0] for r in rows.select(self.part(rows.columns[0])).distinct().collect()]
