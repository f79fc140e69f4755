"""Getting landed files back from the message queue."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stratus.sources import files, messages


def rebuild_sheets(records: DataFrame, folder: str) -> DataFrame:
    """Write the wide CSV sheets that ``records`` were published from under ``folder``, one file each.

    ``records`` have the queue connector's columns.  Returns the files read back: ``sheet, line_no, text``.
    """
    lines = messages.sheet_lines_of_topics(messages.from_queue_records(records))
    files.write_sheet_files(lines, folder)
    return files.read_sheet_files(records.sparkSession, folder)
