"""Delivered JSON-lines records: numbering, parsing and quarantine.

A delivered line is accepted when, after trimming surrounding white space, it
is one JSON object whose keys and strings may use single or double quotes.
Absent or null fields give null; a field of the wrong type (a quoted number,
a number with a leading zero or sign, a non-list id list) rejects the whole
line, and so do Python words such as ``None``.  Other fields are ignored.
Lines delivered twice under the same (file name, line number) count once.

Parsing is Spark's JSON reader in permissive mode with a corrupt-record
column, so a line is rejected exactly when the reader could not convert it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from horizonkit.functions.text import strip_white_space
from horizonkit.storage import new_work_dir

# Typed fields of the two kinds of delivered file.
EVENT_SCHEMA = StructType([StructField("cid", LongType()), StructField("eventdate", LongType())])
SESSION_SCHEMA = StructType(
    [
        StructField("cid", LongType()),
        StructField("sessiondate", LongType()),
        StructField("sessionids", ArrayType(LongType())),
        StructField("pagecount", LongType()),
        StructField("viewcount", LongType()),
    ]
)
EVENT_PREFIX = "events-"
SESSION_PREFIX = "sessions-"
_BAD = "_unparsed"
KEYS = ("file_name", "line_no")


# Keys and strings may use single quotes; NaN and Infinity are no numbers.
JSON_OPTIONS = {"allowSingleQuotes": "true", "allowNonNumericNumbers": "false"}


def is_one_object(line: F.Column) -> F.Column:
    """Whether a line, white space around it aside, is one JSON object and nothing else."""
    text = strip_white_space(line)
    # a second value would make one of these lists longer, or unreadable: the reader stops where a list is
    # closed, so text that closes it early shows only with a value put before it
    after, before = (F.size(F.from_json(F.concat(F.lit(a), text, F.lit(b)), "array<string>", JSON_OPTIONS)) for a, b in (("[", ",0]"), ("[0,", "]")))
    return F.coalesce(text.startswith("{") & text.endswith("}") & (after == 2) & (before == 2), F.lit(False))


def parsed_column(line: F.Column, schema: StructType) -> tuple[F.Column, F.Column]:
    """(struct of the typed fields, accepted flag) for one line column."""
    text = strip_white_space(line)
    full = StructType([*schema.fields, StructField(_BAD, StringType())])
    parsed = F.from_json(text, full, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _BAD, **JSON_OPTIONS})
    ok = parsed.isNotNull() & parsed[_BAD].isNull() & is_one_object(line)
    return parsed, F.coalesce(ok, F.lit(False))


def parse_lines(lines: DataFrame, schema: StructType, *, line: str = "line") -> DataFrame:
    """Distinct (file_name, line_no) lines with ``_accepted`` and the typed fields.

    Repeated deliveries of one (file_name, line_no) are removed with a shuffle
    on those two columns before parsing.
    """
    distinct = lines.dropDuplicates(list(KEYS))
    parsed, ok = parsed_column(F.col(line), schema)
    return distinct.select(
        *KEYS, F.col(line), ok.alias("_accepted"), *[parsed[f.name].alias(f.name) for f in schema.fields]
    )


def accepted(parsed: DataFrame, schema: StructType) -> DataFrame:
    return parsed.where("_accepted").select(*KEYS, *[f.name for f in schema.fields])


def quarantined(parsed: DataFrame, *, line: str = "line") -> DataFrame:
    return parsed.where(~F.col("_accepted")).select(*KEYS, line)


def parse_event_lines(lines: DataFrame) -> DataFrame:
    """Accepted event lines as typed anchor rows: file_name, line_no, cid, eventdate."""
    ev = lines.where(F.col("file_name").startswith(EVENT_PREFIX))
    return accepted(parse_lines(ev, EVENT_SCHEMA), EVENT_SCHEMA)


def parse_session_lines(lines: DataFrame) -> DataFrame:
    """Accepted session lines as typed fact rows; id lists keep line order and repeats."""
    se = lines.where(F.col("file_name").startswith(SESSION_PREFIX))
    return accepted(parse_lines(se, SESSION_SCHEMA), SESSION_SCHEMA)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Quarantine of both kinds of file: file_name, line_no and the line text."""
    ev = parse_lines(lines.where(F.col("file_name").startswith(EVENT_PREFIX)), EVENT_SCHEMA)
    se = parse_lines(lines.where(~F.col("file_name").startswith(EVENT_PREFIX)), SESSION_SCHEMA)
    return quarantined(ev).unionByName(quarantined(se))


def lines_report(lines: DataFrame) -> DataFrame:
    """Per distinct file name: distinct lines, accepted and rejected lines.

    Event files are read with the event fields, all other files with the
    session fields.
    """
    is_event = F.col("file_name").startswith(EVENT_PREFIX)
    distinct = lines.dropDuplicates(list(KEYS))
    _, ev_ok = parsed_column(F.col("line"), EVENT_SCHEMA)
    _, se_ok = parsed_column(F.col("line"), SESSION_SCHEMA)
    ok = F.when(is_event, ev_ok).otherwise(se_ok)
    return distinct.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(ok).alias("accepted"),
        F.count_if(~ok).alias("rejected"),
    )


def read_numbered_lines(spark: SparkSession, path: str, *, glob: str | None = None) -> DataFrame:
    """Lines of the text files under ``path`` as (file_name, line_no, line).

    ``line_no`` is the 1-based position of the line in its file, found
    without reading any file in one task: each input split counts its lines,
    the per-split counts are summed per file in split order, and a line's
    number is its split's offset plus its position within the split.  The lines
    are staged with their splits first, so that counts and positions come from
    one scan even if the cluster, and with it the splits, change meanwhile.
    """
    reader = spark.read.option("recursiveFileLookup", True)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    raw = reader.text(path).select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"),
    )
    staged = new_work_dir(spark, "numbered-lines")
    raw.write.parquet(staged)
    raw = spark.read.parquet(staged)
    splits = raw.groupBy("_path", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    before = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "_path", "_block", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    return raw.join(offsets, ["_path", "_block"], "inner").select(
        "file_name",
        (F.col("_offset") + F.col("_pos") - F.col("_first") + F.lit(1)).alias("line_no"),
        "line",
    )
