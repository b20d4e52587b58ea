"""Typed scans of the salon tables and the table bundle the operators read.

A `Tables` bundle resolves each table lazily: from an explicit DataFrame when
one was given (tests, pipelines that chain jobs), otherwise by reading
``<location>/<name>.parquet`` with the declared schema. Nothing is read until a
job runs, so filters and column selections reach the Parquet scan.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from parlor.sources import schemas


class SchemaMismatch(ValueError):
    """A file's columns or types differ from the declared schema."""


def _type_key(dt: T.DataType) -> str:
    return dt.simpleString()


def check_file_schema(spark: SparkSession, path: str, declared: T.StructType) -> None:
    """Fail loudly when the Parquet footer disagrees with the declared schema.

    Reads only file metadata. Extra or missing columns and changed types all fail.
    """
    found = spark.read.parquet(path).schema
    want = {f.name: _type_key(f.dataType) for f in declared.fields}
    have = {f.name: _type_key(f.dataType) for f in found.fields}
    missing = sorted(set(want) - set(have))
    extra = sorted(set(have) - set(want))
    changed = sorted(n for n in want.keys() & have.keys() if want[n] != have[n])
    if missing or extra or changed:
        detail = "; ".join(
            part for part in (
                f"missing {missing}" if missing else "",
                f"unexpected {extra}" if extra else "",
                ", ".join(f"{n}: {have[n]} != {want[n]}" for n in changed),
            ) if part
        )
        raise SchemaMismatch(f"{path}: {detail}")


def read_table(spark: SparkSession, location: str, name: str, *, check: bool = False) -> DataFrame:
    """Read one table with its declared schema."""
    declared = schemas.EXPORTED.get(name) or schemas.DERIVED[name]
    path = os.path.join(location, f"{name}.parquet")
    if check:
        check_file_schema(spark, path, declared)
    return spark.read.schema(declared).parquet(path)


class Tables:
    """A bundle of salon tables, resolved lazily by name."""

    def __init__(self, spark: SparkSession, location: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None, *, check: bool = False):
        self.spark = spark
        self.location = location
        self.check = check
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.location is None:
                raise KeyError(f"table {name!r} was not given and no location is set")
            self._frames[name] = read_table(self.spark, self.location, name, check=self.check)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        try:
            return self[name]
        except KeyError as err:
            raise AttributeError(str(err)) from err

    def has(self, name: str) -> bool:
        return name in self._frames

    def replace(self, **frames: DataFrame) -> "Tables":
        """A new bundle with some tables swapped for new versions."""
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.location, merged, check=self.check)


def scan_tables(spark: SparkSession, location: str, names: Iterable[str] | None = None,
                *, check: bool = False) -> Tables:
    """Open the table bundle at `location`; optionally verify the named files' schemas now."""
    tables = Tables(spark, location, check=check)
    if check:
        for name in names or schemas.EXPORTED:
            tables[name]
    return tables
