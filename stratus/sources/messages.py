"""Wide CSV sheets carried as message-queue records.

Records have the message-queue layout ``topic, partition_no, offset_no,
broker_ts, value``; each value is UTF-8 text holding a block of consecutive
sheet lines.  A topic's header is the first line of its record with the
smallest (partition, offset).  The queue connector itself is outside this
package: ``from_queue_records`` and ``to_queue_records`` translate between
this layout and the columns of ``spark.read.format("kafka")``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.session import bounded_broadcast
from stratus.sources.sheets import cells_from_fields, split_fields

# Largest number of topics whose headers are broadcast instead of joined.
MAX_BROADCAST_TOPICS = 100_000
LINE_BREAKS = r"[\r\n]+"
CELL_COLUMNS = ["topic", "feed", "network", "datetime", "city", "raw"]
# Offsets and time that one window task handles when records are compared or numbered.
OFFSETS_PER_BLOCK = 100_000


def from_queue_records(records: DataFrame) -> DataFrame:
    """Records with the queue connector's columns in this package's layout; keys are left out."""
    return records.select("topic", F.col("partition").alias("partition_no"), F.col("offset").alias("offset_no"),
                          F.col("timestamp").cast("timestamp_ntz").alias("broker_ts"), "value")


def to_queue_records(messages: DataFrame) -> DataFrame:
    """Records of this package's layout with the queue connector's columns and no keys."""
    return messages.select(F.lit(None).cast("binary").alias("key"), "value", "topic",
                           F.col("partition_no").alias("partition"), F.col("offset_no").alias("offset"),
                           F.col("broker_ts").cast("timestamp").alias("timestamp"))


def _lines(value) -> F.Column:
    """The non-empty lines of a record value."""
    return F.filter(F.split(F.decode(value, "UTF-8"), LINE_BREAKS, -1), lambda s: s != "")


def first_positions(messages: DataFrame) -> DataFrame:
    """``topic, partition_no, offset_no`` of each topic's first record."""
    return (messages.groupBy("topic", "partition_no").agg(F.min("offset_no").alias("offset_no"))
            .groupBy("topic").agg(F.min(F.struct("partition_no", "offset_no")).alias("first"))
            .select("topic", "first.partition_no", "first.offset_no"))


def topic_headers(messages: DataFrame) -> DataFrame:
    """``topic, header, header_fields``: the first line of each topic's record
    with the smallest (partition_no, offset_no).  Positions are found first,
    so that only those records' values are read for it."""
    firsts = bounded_broadcast(first_positions(messages), MAX_BROADCAST_TOPICS)
    h = (messages.join(firsts, ["topic", "partition_no", "offset_no"], "left_semi").dropDuplicates(["topic"])
         .select("topic", _lines(F.col("value"))[0].alias("header")))
    return bounded_broadcast(h.withColumn("header_fields", split_fields(F.col("header"))),
                             MAX_BROADCAST_TOPICS)


def message_cells(messages: DataFrame, headers: DataFrame) -> DataFrame:
    """Raw cells of message records given their topics' headers.

    Lines equal to the header and lines of the wrong width are dropped; a
    record stored twice yields its cells twice.
    """
    return cells_of_records(messages.select("topic", "value").join(headers, "topic"))


def cells_of_records(records: DataFrame) -> DataFrame:
    """Raw cells of records that come with the ``header`` and ``header_fields`` of their topic."""
    lines = records.select("topic", "header", "header_fields", F.explode(_lines(F.col("value"))).alias("line"))
    kept = (lines
            .where((F.col("line") != F.col("header"))
                   & (F.size(split_fields(F.col("line"))) == F.size("header_fields")))
            .withColumn("fields", split_fields(F.col("line")))
            .withColumns({"feed": F.substring_index("topic", ".", 1),
                          "network": F.expr("substr(topic, instr(topic, '.') + 1)")}))
    return cells_from_fields(kept, "fields", "header_fields", ["topic", "feed", "network"]) \
        .select(*CELL_COLUMNS)


def read_message_blocks(messages: DataFrame) -> DataFrame:
    """Every record of every topic as raw cells ``topic, feed, network,
    datetime, city, raw``, read from first to last offset."""
    return message_cells(messages, topic_headers(messages))


def publish_message_blocks(lines: DataFrame, block_lines: int = 24) -> DataFrame:
    """Records for a queue: sheet ``F/N.csv`` goes to topic ``F.N`` in blocks
    of ``block_lines`` consecutive lines joined by ``\\n``, header first.

    ``seq`` numbers a topic's records from 0.  Blank lines are kept; readers skip them.  Each block is a bounded group
    of lines, so no group grows with the sheet.
    """
    topic = F.concat(F.substring_index("sheet", "/", 1), F.lit("."),
                     F.regexp_extract("sheet", r"([^/]*)\.csv$", 1))
    seq = F.floor((F.col("line_no") - 1) / block_lines).cast("long")
    return (lines.groupBy(topic.alias("topic"), seq.alias("seq"))
            .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("line_no", "text"))),
                                          lambda s: s["text"]), "\n").alias("value")))


def without_retries(messages: DataFrame) -> DataFrame:
    """Drop records whose value equals that of the record before them in their topic and partition.

    Only digests are compared.  A partition is cut into blocks of offsets, each block also knowing the last
    digest before it, so that a busy partition is spread over many tasks.
    """
    part = ["topic", "partition_no"]
    records = messages.select(*part, "offset_no", F.sha2("value", 256).alias("digest"),
                              F.floor(F.col("offset_no") / OFFSETS_PER_BLOCK).alias("block"))
    last = records.groupBy(*part, "block").agg(F.max(F.struct("offset_no", "digest")).alias("last"))
    before = last.select(*part, "block", F.lag("last.digest").over(
        Window.partitionBy(*part).orderBy("block")).alias("before_block"))
    previous = F.coalesce(F.lag("digest").over(Window.partitionBy(*part, "block").orderBy("offset_no")),
                          F.col("before_block"))
    retries = (records.join(before, [*part, "block"]).withColumn("previous", previous)
               .where(F.col("digest") == F.col("previous")).select(*part, "offset_no"))
    return messages.join(retries, [*part, "offset_no"], "left_anti")


def sheet_lines_of_topics(messages: DataFrame) -> DataFrame:
    """The sheets that topics were published from, as ``sheet, line_no, text``.

    Topic ``F.N`` gives sheet ``F/N.csv``.  Its records are read by time, ties by partition and offset, without
    producer retries; every non-empty line counts.  Lines are numbered by a running sum over the days of a
    topic and then over the records of a day, so no task numbers a whole topic.
    """
    order = ["broker_ts", "partition_no", "offset_no"]
    records = without_retries(messages).select(
        "topic", *order, F.to_date("broker_ts").alias("day"), _lines(F.col("value")).alias("lines"))
    sizes = records.select("topic", *order, "day", F.size("lines").alias("n"))
    up_to_now = (Window.unboundedPreceding, -1)
    days = sizes.groupBy("topic", "day").agg(F.sum("n").alias("n")).select("topic", "day", F.coalesce(
        F.sum("n").over(Window.partitionBy("topic").orderBy("day").rowsBetween(*up_to_now)), F.lit(0)).alias("earlier"))
    in_day = F.sum(F.size("lines")).over(Window.partitionBy("topic", "day").orderBy(*order).rowsBetween(*up_to_now))
    numbered = records.join(days, ["topic", "day"]).withColumn("before", F.col("earlier") + F.coalesce(in_day, F.lit(0)))
    sheet = F.regexp_replace("topic", r"^([^.]*)\.(.*)$", "$1/$2.csv")
    return (numbered.select(sheet.alias("sheet"), "before", F.posexplode("lines").alias("pos", "text"))
            .select("sheet", (F.col("before") + F.col("pos") + 1).alias("line_no"), "text"))


def formats_agree(sheet_cells: DataFrame, message_cells: DataFrame) -> DataFrame:
    """Cells whose counts differ between a sheet and its topic.

    Each side is counted per (feed, network, datetime, city, raw) before a
    full outer join of the two counts.
    """
    keys = ["feed", "network", "datetime", "city", "raw"]
    s = sheet_cells.groupBy(*keys).agg(F.count(F.lit(1)).alias("sheet_count"))
    m = message_cells.groupBy(*keys).agg(F.count(F.lit(1)).alias("message_count"))
    j = s.join(m, keys, "full_outer").fillna(0, ["sheet_count", "message_count"])
    return j.where(F.col("sheet_count") != F.col("message_count")).select(
        *keys, "sheet_count", "message_count")
