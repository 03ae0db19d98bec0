"""Change events captured from the staging tables.

Messages arrive in the columns of a message-log source (key, value, topic,
partition, offset, arrival time).  The value is a change envelope
``{before, after, op, ts_ms, source}``, bare or nested under ``payload``.
Row images are parsed into ``map<string,string>`` so that field names can be
matched without regard to case, then cast by name to the staging types;
text that does not parse becomes NULL.

Everything here is a column expression over a (streaming or batch) frame, so
the same decoding serves the stream jobs and batch reports.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendlake.schemas import STAGED_ACCOUNT, STAGED_PAYMENT, TableDef

ACCOUNT_TOPIC_SUFFIX = ".CustomerProductAccount"
PAYMENT_TOPIC_SUFFIX = ".AccountTransactionHistory"
OPS = ("c", "r", "u", "d")

_SOURCE = T.StructType([T.StructField(n, t) for n, t in [
    ("db", T.StringType()), ("schema", T.StringType()), ("table", T.StringType()),
    ("commit_lsn", T.StringType()), ("change_lsn", T.StringType()),
    ("event_serial_no", T.LongType())]])
_IMAGE = T.MapType(T.StringType(), T.StringType())
_ENVELOPE_FIELDS = [T.StructField("before", _IMAGE), T.StructField("after", _IMAGE),
                    T.StructField("op", T.StringType()), T.StructField("ts_ms", T.LongType()),
                    T.StructField("source", _SOURCE)]
ENVELOPE = T.StructType([T.StructField("payload", T.StructType(_ENVELOPE_FIELDS)), *_ENVELOPE_FIELDS])


def value_text(col: str = "msg_value") -> Column:
    """The message value as UTF-8 text; NULL stays NULL, and bytes that are not
    UTF-8 show as replacement characters."""
    return F.make_valid_utf8(F.col(col).cast("string"))


def is_json(col: str = "msg_value") -> Column:
    """Whether the value is UTF-8 text of exactly one JSON value.  Between
    brackets, anything after that value breaks the array; repeated names are
    allowed, as JSON allows them."""
    text = F.col(col).cast("string")
    one = F.json_array_length(F.concat(F.lit("["), F.make_valid_utf8(text), F.lit("]"))) == 1
    return F.coalesce(F.is_valid_utf8(text) & one, F.lit(False))


def with_envelope(messages: DataFrame) -> DataFrame:
    """Add ``value_text``, ``is_json`` and ``env`` (the envelope taken from
    under ``payload`` when present, else from the top level)."""
    text = value_text()
    parsed = F.from_json(F.col("value_text"), ENVELOPE)
    bare = F.struct(*[F.col("_parsed")[f.name].alias(f.name) for f in _ENVELOPE_FIELDS])
    return (messages.withColumn("value_text", text)
                    .withColumn("is_json", is_json())
                    .withColumn("_parsed", parsed)
                    .withColumn("env", F.when(F.col("_parsed.payload").isNotNull(),
                                              F.col("_parsed.payload")).otherwise(bare))
                    .drop("_parsed"))


def quarantine_reason() -> Column:
    """Why a message cannot be applied, or NULL; NULL values are not judged.

    The first failing reason counts: ``malformed_json``, ``no_envelope`` (no
    op or no source.commit_lsn), ``bad_op``, ``no_row`` (the image the op
    needs is NULL: ``after`` for c, r, u and ``before`` for d).
    """
    op = F.col("env.op")
    image = F.when(op == "d", F.col("env.before")).otherwise(F.col("env.after"))
    return (F.when(F.col("value_text").isNull(), F.lit(None))
             .when(~F.col("is_json"), F.lit("malformed_json"))
             .when(op.isNull() | F.col("env.source.commit_lsn").isNull(), F.lit("no_envelope"))
             .when(~op.isin(*OPS), F.lit("bad_op"))
             .when(image.isNull(), F.lit("no_row")))


def image_field(image: Column, name: str) -> Column:
    """Value of field ``name`` of a row image, matched without regard to case."""
    hit = F.map_filter(image, lambda k, v: F.lower(k) == F.lit(name.lower()))
    return F.get(F.map_values(hit), 0)


def image_has(image: Column, name: str) -> Column:
    hit = F.map_filter(image, lambda k, v: F.lower(k) == F.lit(name.lower()))
    return F.size(hit) > 0


def typed_field(text: Column, data_type: T.DataType) -> Column:
    """Cast image text to a staging type; text that does not parse is NULL."""
    if isinstance(data_type, T.StringType):
        return text
    return text.try_cast(data_type)


def typed_row(image: Column, table: TableDef, defaults: dict[str, Column] | None = None) -> list[Column]:
    """The table's columns from a row image, by name and cast.  With
    ``defaults``, a column absent from the image takes its default while a
    field present with JSON null stays NULL."""
    out = []
    for name, data_type in table.columns:
        value = typed_field(image_field(image, name), data_type)
        if defaults and name in defaults:
            value = F.when(image_has(image, name), value).otherwise(defaults[name])
        out.append(value.alias(name))
    return out


def position() -> Column:
    """Log position of a change: (commit_lsn, change_lsn, event_serial_no),
    ordered as text, text, number."""
    return F.struct(F.col("commit_lsn"), F.col("change_lsn"), F.col("event_serial_no"))


def decode_changes(messages: DataFrame, topic_suffix: str, table: TableDef,
                   appliable_only: bool = False) -> DataFrame:
    """Typed rows of one staging table's change messages.

    NULL values and malformed JSON are dropped here (the quarantine keeps the
    malformed ones).  With ``appliable_only`` every quarantined message is
    dropped.  Row values come from ``after``, or from ``before`` for deletes.
    """
    env = with_envelope(messages.filter(F.col("topic").endswith(topic_suffix)))
    env = env.filter(F.col("value_text").isNotNull() & F.col("is_json"))
    if appliable_only:
        env = env.filter(quarantine_reason().isNull())
    image = F.when(F.col("env.op") == "d", F.col("env.before")).otherwise(F.col("env.after"))
    return env.select(
        F.col("env.op").alias("op"), F.col("env.source.commit_lsn").alias("commit_lsn"),
        F.col("env.source.change_lsn").alias("change_lsn"),
        F.col("env.source.event_serial_no").alias("event_serial_no"),
        F.col("env.ts_ms").alias("ts_ms"), "msg_partition", "msg_offset", "msg_time",
        *typed_row(image, table))


def decode_account_changes(messages: DataFrame, appliable_only: bool = False) -> DataFrame:
    return decode_changes(messages, ACCOUNT_TOPIC_SUFFIX, STAGED_ACCOUNT, appliable_only)


def decode_payment_changes(messages: DataFrame, appliable_only: bool = False) -> DataFrame:
    return decode_changes(messages, PAYMENT_TOPIC_SUFFIX, STAGED_PAYMENT, appliable_only)


def quarantined(messages: DataFrame) -> DataFrame:
    """Messages with a value that cannot be applied, with the reason."""
    env = with_envelope(messages).withColumn("reason", quarantine_reason())
    return env.filter(F.col("reason").isNotNull()).select(
        "topic", "msg_partition", "msg_offset", "reason", "value_text")


def conformed_account_images(messages: DataFrame, load_date: dt.date) -> DataFrame:
    """The ``after`` images of create, read and update messages of the account
    table cast to the staging schema by name.  Omitted audit columns take the
    load date; fields present with JSON null stay NULL; ids are lower-cased."""
    env = with_envelope(messages.filter(F.col("topic").endswith(ACCOUNT_TOPIC_SUFFIX)))
    env = env.filter(F.col("is_json") & F.col("env.op").isin("c", "r", "u")
                     & F.col("env.after").isNotNull())
    d = F.lit(load_date).cast("date")
    cols = typed_row(F.col("env.after"), STAGED_ACCOUNT, {"CreatedDate": d, "UpdateDate": d})
    out = env.select("msg_partition", "msg_offset", *cols)
    return out.withColumns({c: F.lower(F.col(c)) for c in ("CustomerID", "ProductID", "AccountID")})


def late_messages(messages: DataFrame) -> DataFrame:
    """Messages that arrived after an earlier-arriving message of the same
    topic and key had a greater log position; messages without one are never late.

    Arrival order is (msg_time, msg_partition, msg_offset).  The running
    maximum is computed as a two-level prefix scan so that one key holding a
    large share of all messages is spread over many tasks: each key's
    messages are split by arrival day, every day receives the maximum of all
    earlier days from a small per-day table, and the running maximum inside a
    day is a window over that day's messages only.
    """
    from pyspark.sql import Window
    env = with_envelope(messages).filter(F.col("is_json") & F.col("env.source.commit_lsn").isNotNull())
    rows = env.select("topic", "msg_partition", "msg_offset", "msg_time",
                      value_text("msg_key").alias("key_text"),
                      F.col("env.op").alias("op"),
                      F.col("env.source.commit_lsn").alias("commit_lsn"),
                      F.col("env.source.change_lsn").alias("change_lsn"),
                      F.col("env.source.event_serial_no").alias("event_serial_no"),
                      F.to_date("msg_time").alias("_day"))
    key = ["topic", "key_text"]
    per_day = rows.groupBy(*key, "_day").agg(F.max(position()).alias("_day_max"),
                                             F.max("commit_lsn").alias("_day_lsn"))
    before_day = Window.partitionBy(*key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_day.select(*key, "_day", F.max("_day_max").over(before_day).alias("_carry"),
                             F.max("_day_lsn").over(before_day).alias("_carry_lsn"))
    within = (Window.partitionBy(*key, "_day").orderBy("msg_time", "msg_partition", "msg_offset")
                    .rowsBetween(Window.unboundedPreceding, -1))
    seen = (rows.withColumn("_run", F.max(position()).over(within))
                .withColumn("_run_lsn", F.max("commit_lsn").over(within))
                .join(carried, [*key, "_day"], "left")
                .withColumn("_newest", F.greatest("_run", "_carry"))
                .withColumn("newest_seen_lsn", F.greatest("_run_lsn", "_carry_lsn")))
    return (seen.filter(F.col("_newest") > position())
                .select("topic", "msg_partition", "msg_offset", "key_text", "op", "commit_lsn",
                        "newest_seen_lsn"))


def last_event_per_key(events: DataFrame, keys: Sequence[str], row_columns: Sequence[str]) -> DataFrame:
    """Per key, the event with the greatest log position, as a struct
    ``last`` holding position, op and row values.  Being a maximum, it is
    the same whatever the arrival order and however often a message repeats."""
    last = F.struct(F.col("commit_lsn"), F.col("change_lsn"), F.col("event_serial_no"),
                    F.col("op"), F.struct(*[F.col(c) for c in row_columns]).alias("row"))
    return events.groupBy(*keys).agg(F.max(last).alias("last"))
