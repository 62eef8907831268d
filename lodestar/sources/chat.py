"""Chat transcripts: ``[HH:mm:ss] speaker: message`` lines to rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINE_PATTERN = r"^\[(\d{2}):(\d{2}):(\d{2})\] ([^:]+):(.*)$"


def transcript_lines(transcripts: DataFrame, key: str = "conv_id", text: str = "transcript") -> DataFrame:
    """Every line of every transcript with its 0-based number and whether it matches."""
    lines = transcripts.select(key, F.posexplode(F.split(F.col(text), r"\r?\n")).alias("line_no", "line"))
    return lines.withColumn("matched", F.col("line").rlike(LINE_PATTERN))


def parse_transcripts(transcripts: DataFrame, key: str = "conv_id", text: str = "transcript") -> DataFrame:
    """One row per matching line: line number, seconds from midnight, speaker, trimmed message."""
    lines = transcript_lines(transcripts, key, text).where("matched")
    def part(i: int):
        return F.regexp_extract("line", LINE_PATTERN, i)

    at = part(1).cast("int") * 3600 + part(2).cast("int") * 60 + part(3).cast("int")
    return lines.select(key, F.col("line_no").cast("int"), at.alias("at"), F.trim(part(4)).alias("speaker"),
                        F.trim(part(5)).alias("message"))


def unmatched_line_count(transcripts: DataFrame, key: str = "conv_id", text: str = "transcript") -> DataFrame:
    """Number of skipped (non-matching) lines per transcript."""
    return transcript_lines(transcripts, key, text).groupBy(key).agg(F.count_if(~F.col("matched")).alias("skipped"))
