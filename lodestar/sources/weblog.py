"""Combined-format web access logs: parse, type and quarantine.

A line parses when it is, separated by single spaces: host, ident, user,
``[dd/Mon/yyyy:HH:mm:ss +hhmm]``, a quoted ``"METHOD path PROTOCOL"``, a
three-digit status, a size of digits or ``-``, a quoted referrer and a quoted
agent, and nothing else.  Request times are converted to UTC wall-clock time.

The pattern is matched once per line: the captured fields are joined by a
control character and split into an array, which a generator then hands on as
a column.  The optimizer does not copy the expression behind a generator into
each field that reads it.  No Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# English month abbreviations accepted in the request time.
MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"

LINE_PATTERN = (
    r"^(\S+) (\S+) (\S+) \[(\d{2}/(?:" + MONTHS + r")/\d{4}:\d{2}:\d{2}:\d{2}) ([+-]\d{4})\] "
    r'"(\S+) (\S+) (\S+)" (\d{3}) (\d+|-) "([^"]*)" "([^"]*)"\z'
)
_SEP = "\u0001"
_FIELDS = ["host", "ident", "user", "wall", "offset", "method", "path", "protocol",
           "status", "size", "referrer", "agent"]

REQUEST_COLUMNS = ["host", "ident", "user", "ts", "method", "path", "protocol", "status",
                   "size", "referrer", "agent", "source_file", "ingest_ts"]



def utc_from_offset_text(wall: Column, offset: Column) -> Column:
    """``dd/MMM/yyyy:HH:mm:ss`` plus a ``+hhmm`` offset to a UTC ``timestamp_ntz``.

    The instant is parsed with its explicit offset, so the result does not
    depend on the session time zone.  Impossible dates give null.
    """
    instant = F.try_to_timestamp(F.concat_ws(" ", wall, offset), F.lit("dd/MMM/yyyy:HH:mm:ss Z"))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch)


def parse_lines(weblog: DataFrame, line_col: str = "line") -> DataFrame:
    """Add the typed request fields and a ``reason`` that is null for good lines.

    Every input row is kept; ``reason`` says why a line was rejected:
    ``empty``, ``header``, ``malformed`` or ``bad time``.
    """
    line = F.col(line_col)
    matched = F.col("__parts").isNotNull()
    template = _SEP.join(f"${i}" for i in range(1, len(_FIELDS) + 1))
    # A matching line always changes, as its brackets and quotes go.
    parts = F.transform(F.array(F.regexp_replace(line, LINE_PATTERN, template)),
                        lambda rewritten: F.when(rewritten != line, F.split(rewritten, _SEP)))
    fields = {name: F.col("__parts").getItem(i) for i, name in enumerate(_FIELDS)}
    ts = utc_from_offset_text(fields["wall"], fields["offset"])
    size = F.when(fields["size"] != "-", fields["size"].try_cast("bigint"))
    reason = (F.when(F.trim(F.coalesce(line, F.lit(""))) == "", F.lit("empty"))
              .when(line.startswith("\ufeff") | line.startswith("#"), F.lit("header"))
              .when(~matched, F.lit("malformed"))
              .when(ts.isNull(), F.lit("bad time")))
    return weblog.select("*", F.explode_outer(parts).alias("__parts")).withColumns({
        "host": fields["host"], "ident": fields["ident"], "user": fields["user"], "ts": ts,
        "method": fields["method"], "path": fields["path"], "protocol": fields["protocol"],
        "status": fields["status"].cast("int"), "size": size,
        "referrer": fields["referrer"], "agent": fields["agent"], "reason": reason,
    }).drop("__parts")


def parsed_requests(weblog: DataFrame) -> DataFrame:
    """Only the lines that parse, as typed request rows (repeats kept)."""
    return (parse_lines(weblog).where(F.col("reason").isNull())
            .select(*REQUEST_COLUMNS))


def rejected_lines(weblog: DataFrame) -> DataFrame:
    """Only the lines that do not parse, with the reason."""
    return (parse_lines(weblog).where(F.col("reason").isNotNull())
            .select("source_file", "line", "reason", "ingest_ts"))


def write_ingest(weblog: DataFrame, out_dir: str) -> dict[str, str]:
    """Parse once and write requests and quarantined lines in one pass.

    Both land in one dataset partitioned by ``quarantined`` and UTC ``month``
    (``yyyy-MM``; the ingest month for rejects), so the raw log is scanned a
    single time and readers can prune by month without a file per day and task.
    Returns the paths of the request table and the quarantine table.
    """
    parsed = parse_lines(weblog)
    quarantined = F.col("reason").isNotNull()
    out = parsed.select(
        *[F.when(~quarantined, F.col(c)).alias(c) if c not in ("source_file", "ingest_ts") else F.col(c)
          for c in REQUEST_COLUMNS],
        F.when(quarantined, F.col("line")).alias("line"), F.col("reason"),
        quarantined.alias("quarantined"),
        F.date_format(F.coalesce(F.col("ts"), F.col("ingest_ts")), "yyyy-MM").alias("month"),
    )
    out.write.mode("errorifexists").partitionBy("quarantined", "month").parquet(out_dir)
    return {"requests": f"{out_dir}/quarantined=false", "quarantine": f"{out_dir}/quarantined=true"}
