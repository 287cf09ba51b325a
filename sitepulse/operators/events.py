"""Site messages to validated events.

A site message is one record of the message bus: ``topic``,
``kafka_partition``, ``kafka_offset`` (together the record's identity),
``kafka_ts`` (arrival) and ``value``, the JSON text of one event.  Events are
tagged by ``type_id``: 0 visit, 1 registration, 2 article view, 3 search.

Validation outcome of a record (first rule that applies):

* ``unparsable``   value null, empty, blank or not a JSON object, even with
  single quotes and unquoted field names allowed;
* ``dropped``      ``type_id`` missing, null, or an integer outside 0-3;
* ``bad_type_id``  ``type_id`` present but not an integer number;
* ``missing_field`` a required field absent or null;
* ``bad_field``    a required field that is not a string or number, or a
  ``timestamp`` that is not integer epoch milliseconds in years 1-9999;
* ``valid``        otherwise.

Required fields: ``timestamp`` for types 0-2, ``user_id`` for 0,
``article_id`` for 2 and ``search_content`` for 3.  Ids and terms are kept as
decoded text, so the JSON number ``1`` and the string ``"1"`` agree.

Parsing happens in one ``from_json`` call whose fields are ``VARIANT``, which
keeps each field's JSON kind (string, integer, decimal, object, null) so the
rules above are plain column expressions that stay inside whole-stage codegen.
Nothing here shuffles except :func:`distinct_records`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitepulse.functions.dates import MAX_EPOCH_MS, MIN_EPOCH_MS, epoch_ms_to_day

RECORD_KEY = ["topic", "kafka_partition", "kafka_offset"]

VALID, DROPPED = "valid", "dropped"
UNPARSABLE, BAD_TYPE_ID, MISSING_FIELD, BAD_FIELD = (
    "unparsable", "bad_type_id", "missing_field", "bad_field")
# Every validation outcome, in report order.
OUTCOMES = [VALID, DROPPED, UNPARSABLE, BAD_TYPE_ID, MISSING_FIELD, BAD_FIELD]

EVENT_FIELDS = ["type_id", "timestamp", "user_id", "article_id", "search_content"]
JSON_OPTIONS = {
    "allowSingleQuotes": "true",
    "allowUnquotedFieldNames": "true",
    "allowNonNumericNumbers": "false",
    "mode": "PERMISSIVE",
}

# Columns of a parsed event, in output order.
EVENT_COLUMNS = ["type_id", "event_ms", "user_id", "article_id", "search_content", "day"]

_INT_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_NUMBER_KINDS = _INT_KINDS + ("DOUBLE", "FLOAT")


def _kind(v: Column) -> Column:
    """JSON kind of a variant field: null when the field is absent."""
    return F.schema_of_variant(v)


def _is_null_value(kind: Column) -> Column:
    return kind.isNull() | (kind == F.lit("VOID"))


def _is_integer(kind: Column) -> Column:
    # Integer literals that fit a long are BIGINT; larger ones are DECIMAL(p,0)
    # with p >= 19.  A decimal with p < 19 and scale 0 comes from a literal such
    # as 1.0, which is not an integer.
    big_integer = kind.rlike(r"^DECIMAL\((19|[2-9][0-9]|[1-9][0-9]{2,}),0\)$")
    return kind.isin(*_INT_KINDS) | big_integer


def _is_scalar(kind: Column) -> Column:
    """A JSON string or number."""
    return (kind == F.lit("STRING")) | kind.isin(*_NUMBER_KINDS) | kind.startswith("DECIMAL(")


def with_json_object(df: DataFrame, name: str, fields: list[str], kind: str, text: Column | None = None) -> DataFrame:
    """Add the one JSON object that ``value`` holds, as a struct of ``fields`` of one ``kind``; null for anything else.

    The parser stops after the first value of a text.  Inside an array that
    ends with a mark, text behind the object, a second object or a missing
    bracket all show.  The mark is a hash of the value, so that no value can
    hold its own.  ``text`` is parsed in place of ``value`` if given.
    """
    end = "_" * (1 + max(map(len, fields), default=0))  # a name that no field has
    mark = F.xxhash64("value").cast("string")
    wrapped = F.concat(F.lit("["), F.col("value") if text is None else text, F.lit(f',{{"{end}":"'), mark, F.lit('"}]'))
    schema = ", ".join(f"`{f.replace('`', '``')}`: {kind}" for f in fields)
    parsed = F.from_json(wrapped, f"array<struct<{schema}, `{end}`: string>>", JSON_OPTIONS)
    j = F.col("_parsed")
    whole = (F.size(j) == 2) & (F.get(j, F.lit(1))[end] == mark)
    return df.withColumn("_parsed", parsed).withColumn(name, F.when(whole, F.get(j, F.lit(0)))).drop("_parsed")


# Strings, field names without quotes, and numbers with a fraction or an exponent.
_STRING = r"""("[^"\\]*+(?:\\.[^"\\]*+)*+"|'[^'\\]*+(?:\\.[^'\\]*+)*+')"""
_NAME = r"""[^\s"'{}\[\],:]+(?=\s*:)"""
_DECIMAL = r"-?[0-9]+(?:\.[0-9]+(?:[eE][+-]?[0-9]+)?|[eE][+-]?[0-9]+)"


def decimals_quoted(value: Column) -> Column:
    """JSON text with its decimals as strings: readers return them as written instead of as a rounded number.

    Field names get their quotes too, for readers that need them.
    """
    marked = F.regexp_replace(value, f"{_STRING}|({_NAME}|{_DECIMAL})", "$1\x01$2\x01")  # both marks follow a string
    return F.replace(F.replace(marked, F.lit("\x01\x01"), F.lit("")), F.lit("\x01"), F.lit('"'))


def classify_messages(messages: DataFrame, tz: str = "UTC") -> DataFrame:
    """Add ``status``, ``reason`` and the typed event columns to each record.

    A narrow, per-row transform: every input row gives one output row with
    all input columns plus ``status`` (valid / dropped / rejected), ``reason``
    (the outcome name) and the event columns of :data:`EVENT_COLUMNS`, which
    are null unless valid (``type_id`` is also kept for drops with an integer
    ``type_id``).  ``day`` is the calendar day of ``event_ms`` in ``tz``.

    The parse and every value extracted from it are computed once, as
    columns, so the rules below compare plain attributes: Catalyst does not
    inline an expensive expression that is referenced more than once.
    """
    j = F.col("_j")
    k = {f: F.col(f"_k_{f}") for f in EVENT_FIELDS}
    tid, ts_val = F.col("_tid"), F.col("_ts")

    unparsable = F.col("_unparsable")
    type_missing = _is_null_value(k["type_id"])
    type_int = _is_integer(k["type_id"])
    in_range = tid.between(0, 3)
    ts_ok = _is_integer(k["timestamp"]) & ts_val.between(MIN_EPOCH_MS, MAX_EPOCH_MS)

    required = {0: ["timestamp", "user_id"], 1: ["timestamp"],
                2: ["timestamp", "article_id"], 3: ["search_content"]}

    def any_missing(t: int) -> Column:
        cond = F.lit(False)
        for f in required[t]:
            cond = cond | _is_null_value(k[f])
        return cond

    def any_bad(t: int) -> Column:
        cond = F.lit(False)
        for f in required[t]:
            cond = cond | ~_is_scalar(k[f])
            if f == "timestamp":
                cond = cond | ~ts_ok
        return cond

    missing = F.lit(False)
    bad = F.lit(False)
    for t in range(4):
        missing = F.when(tid == t, any_missing(t)).otherwise(missing)
        bad = F.when(tid == t, any_bad(t)).otherwise(bad)

    reason = (
        F.when(unparsable, F.lit(UNPARSABLE))
        .when(type_missing, F.lit(DROPPED))
        .when(~type_int, F.lit(BAD_TYPE_ID))
        .when(~in_range | tid.isNull(), F.lit(DROPPED))
        .when(missing, F.lit(MISSING_FIELD))
        .when(bad, F.lit(BAD_FIELD))
        .otherwise(F.lit(VALID))
    )
    r = F.col("reason")
    is_valid = r == VALID
    status = (F.when(is_valid, F.lit("valid"))
              .when(r == DROPPED, F.lit("dropped"))
              .otherwise(F.lit("rejected")))
    kept_type = F.when(is_valid | ((r == DROPPED) & type_int & tid.between(-(2**31), 2**31 - 1)),
                       tid.cast("int"))

    def text_if(field: str, t: int) -> Column:
        # A variant keeps long integers and strings as written; other numbers are read from the text.
        text = F.try_variant_get(j[field], "$", "string")
        written = F.get_json_object(decimals_quoted(F.col("value")), f"$.{field}")
        return F.when(is_valid & (tid == t), F.when(k[field].rlike("^(DECIMAL|DOUBLE)"), written).otherwise(text))

    event_ms = F.when(is_valid & ts_ok, ts_val)
    parsed = (
        with_json_object(messages, "_j", EVENT_FIELDS, "variant")
        .withColumns({f"_k_{f}": _kind(j[f]) for f in EVENT_FIELDS})
        .withColumns({
            "_unparsable": j.isNull(),
            "_tid": F.try_variant_get(j["type_id"], "$", "bigint"),
            "_ts": F.try_variant_get(j["timestamp"], "$", "bigint"),
        })
        .withColumn("reason", reason)
        .withColumns({
            "status": status,
            "type_id": kept_type,
            "event_ms": event_ms,
            "user_id": text_if("user_id", 0),
            "article_id": text_if("article_id", 2),
            "search_content": text_if("search_content", 3),
        })
        .withColumn("day", F.when(F.col("event_ms").isNotNull(), epoch_ms_to_day(F.col("event_ms"), tz)))
    )
    return parsed.drop("_j", "_unparsable", "_tid", "_ts", *[f"_k_{f}" for f in EVENT_FIELDS])


def distinct_records(df: DataFrame) -> DataFrame:
    """Keep one row per record; ``df`` has the record key and columns derived from the record.

    Replayed records are exact copies, so equal rows are one record.  Call
    this on the narrowest projection possible: it is the one shuffle of the
    validation path, and comparing whole rows lets it hash instead of sort.
    """
    return df.distinct()


def _rows_where(classified: DataFrame, condition: Column, columns: list[str]) -> DataFrame:
    """Records, copies included, that meet a condition on their validation outcome.

    The rows are dropped by a generator, not a filter: Spark would push a
    filter into the parse and repeat it for every field the rules look at.
    """
    rows = F.when(condition, F.array(F.struct(*columns)))
    return classified.select(*RECORD_KEY, F.inline(rows))


def _records_where(classified: DataFrame, condition: Column, columns: list[str]) -> DataFrame:
    """Distinct records that meet a condition on their validation outcome."""
    return distinct_records(_rows_where(classified, condition, columns))


def message_values(messages: DataFrame) -> DataFrame:
    """The payload text of every record as delivered, copies included."""
    return messages.select(F.col("value").cast("string").alias("value"))


def parse_events(messages: DataFrame) -> DataFrame:
    """One row per distinct record with its status and typed event columns."""
    parsed = classify_messages(messages).select(*RECORD_KEY, "status", *EVENT_COLUMNS)
    return distinct_records(parsed)


def valid_rows(messages: DataFrame, tz: str = "UTC", extra: list[str] | None = None,
               types: list[int] | None = None, columns: list[str] | None = None) -> DataFrame:
    """As :func:`valid_events`, with copies of records; nothing is shuffled."""
    wanted = F.col("reason") == VALID
    if types is not None:
        wanted = wanted & F.col("type_id").isin(*types)
    return _rows_where(classify_messages(messages, tz), wanted, [*(extra or []), *(columns or EVENT_COLUMNS)])


def valid_events(messages: DataFrame, tz: str = "UTC", extra: list[str] | None = None,
                 types: list[int] | None = None, columns: list[str] | None = None) -> DataFrame:
    """Valid events, one row per record.

    Only events of ``types`` (all by default) and only ``columns`` (all event
    columns by default) besides the record key go through the shuffle that
    removes copies.
    """
    return distinct_records(valid_rows(messages, tz, extra, types, columns))


def clean_events(messages: DataFrame) -> DataFrame:
    """The valid rows of :func:`parse_events`, without the status column."""
    return valid_events(messages)


def events_of_type(messages: DataFrame, n: int = 2) -> DataFrame:
    """Valid events of one ``type_id``; empty for tags outside 0-3."""
    return valid_events(messages, types=[n])


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Rejected records, once each, with their text and the first failing rule.

    Only rejected rows reach the shuffle that removes copies.
    """
    return _records_where(classify_messages(messages), F.col("status") == "rejected", ["value", "reason"])


def reject_counts_by_reason(messages: DataFrame) -> DataFrame:
    """Number of distinct records per validation outcome; all six present.

    One global aggregate with a conditional count per outcome, unpivoted to
    rows, so outcomes without records read 0 and no join is needed.
    """
    records = distinct_records(classify_messages(messages).select(*RECORD_KEY, "reason"))
    wide = records.agg(*[F.count_if(F.col("reason") == o).alias(o) for o in OUTCOMES])
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(o).alias("outcome"), F.col(o).cast("bigint").alias("messages")) for o in OUTCOMES
    ])).alias("r")).select("r.outcome", "r.messages")


def project_json_fields(messages: DataFrame,
                        fields: tuple[str, ...] = ("type_id", "user_id", "article_id",
                                                   "search_content", "timestamp")) -> DataFrame:
    """One comma-joined line of named top-level fields per JSON-object record.

    Strings are decoded, numbers and booleans keep their JSON text, objects and
    arrays become compact JSON and missing or null fields print ``null``.
    Records whose value is not a JSON object are left out.
    """
    names = list(dict.fromkeys(fields))
    # JSON names are matched exactly by the parser; the parsed struct is then
    # renamed by position, so names differing only in case stay apart.
    positional = "struct<" + ", ".join(f"f{i}: string" for i in range(len(names) + 1)) + ">"
    decimal = F.col("value").rlike(_DECIMAL)
    parsed = with_json_object(messages, "_j", names, "string")
    parsed = with_json_object(parsed, "_w", names, "string", F.when(decimal, decimals_quoted(F.col("value"))))
    parsed = parsed.select(*RECORD_KEY, *[F.col(c).cast(positional).alias(c) for c in ("_j", "_w")])

    def text(field: str) -> Column:
        read, written = (F.col(c)[f"f{names.index(field)}"] for c in ("_j", "_w"))
        # Numbers inside objects and arrays stay numbers.
        return F.coalesce(F.when(~read.rlike(r"^[\[{]"), written), read, F.lit("null"))

    line = F.concat_ws(",", *map(text, fields))
    lines = parsed.select(*RECORD_KEY, F.when(F.col("_j").isNotNull(), line).alias("line"))
    return _records_where(lines, F.col("line").isNotNull(), ["line"])


def encode_events(events: DataFrame) -> DataFrame:
    """Valid events as keyless JSON messages ready for a message topic.

    ``value`` holds ``type_id``, ``timestamp`` (omitted when the event has
    none) and the one required field of the event type, as a JSON string.
    """
    # to_json leaves out null fields: only the type's own field is set, and
    # a missing timestamp is omitted.
    value = F.to_json(F.struct(
        F.col("type_id").alias("type_id"),
        F.col("event_ms").alias("timestamp"),
        F.when(F.col("type_id") == 0, F.col("user_id")).alias("user_id"),
        F.when(F.col("type_id") == 2, F.col("article_id")).alias("article_id"),
        F.when(F.col("type_id") == 3, F.col("search_content")).alias("search_content"),
    ))
    return events.select(F.lit(None).cast("string").alias("key"), value.alias("value"))
