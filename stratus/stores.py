"""Stores that later sessions find by name.

A store is a set of folders under the shared folder plus a log.  Data is written to new folders first; one
small row in the log then makes them part of the store.  A run that stops half-way therefore leaves the store
as it was, and replacing something deletes nothing.

A store either holds versions, of which the newest counts, or a table that grows by parts.  Writers of a growing table
only add rows to its log, and what the rows say together does not depend on who came first.  So writers that work at
the same time keep each other's parts.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Row, SparkSession

from stratus.session import attempt_token, read_if_stored, scratch_path, stable_path


def new_folder(spark: SparkSession, store: str, part: str) -> str:
    """A new folder for one part of the store's next version."""
    return scratch_path(spark, f"{store}/{part}")


def _record(spark: SparkSession, store: str, log: str, row: tuple, schema: str) -> None:
    """Add a row to a log.  It gets a folder of its own: jobs that write to one folder at the same time can remove
    each other's unfinished files."""
    path = stable_path(spark, f"{store}/{log}/at={attempt_token()}")
    spark.createDataFrame([row], schema).coalesce(1).write.parquet(path)


def _recorded(spark: SparkSession, store: str, log: str) -> list[Row]:
    """The rows of a log, one for each write to the store, oldest first."""
    rows = read_if_stored(spark, stable_path(spark, f"{store}/{log}"))
    return [] if rows is None else rows.orderBy("at").collect()


def commit(spark: SparkSession, store: str, folders: dict[str, str]) -> None:
    """Make the written ``folders``, given by part, the current version of ``store``."""
    _record(spark, store, "versions", (folders,), "folders map<string,string>")


def current_folders(spark: SparkSession, store: str) -> dict[str, str]:
    """The folders of the newest version by part; empty when the store has none yet."""
    versions = _recorded(spark, store, "versions")
    return versions[-1]["folders"] if versions else {}


def change_parts(spark: SparkSession, store: str, folder: str | None, replaced: Iterable[str] = (),
                 merges: bool = False) -> None:
    """Add the written ``folder`` to a growing table and take the ``replaced`` ones out.

    ``merges`` says that the folder holds the rows of the replaced ones.  It then only counts if all of them are
    still there, so that of two merges at the same time one is left out.
    """
    _record(spark, store, "parts", (folder, list(replaced), merges), "folder string, replaced array<string>, merges boolean")


def current_parts(spark: SparkSession, store: str) -> list[str]:
    """The folders that make up a growing table now."""
    parts: dict[str, None] = {}
    for change in _recorded(spark, store, "parts"):
        if change["merges"] and not parts.keys() >= set(change["replaced"]):
            continue
        parts = {part: None for part in parts if part not in change["replaced"]}
        if change["folder"]:
            parts[change["folder"]] = None
    return list(parts)
