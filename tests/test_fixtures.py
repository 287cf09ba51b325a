"""Hand-built inputs with hand-derived results, odd rows included."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from sitepulse.compare import diff_rows
from sitepulse.functions.text import split_tokens
from sitepulse.operators import cells, events, metrics, text

MONDAY, TUESDAY = dt.date(2026, 3, 2), dt.date(2026, 3, 3)
TS = dt.datetime(2026, 3, 2, 9, 16, 0)

# A morning and an evening of a small shop's site: Monday 09:15 and 18:05, Tuesday 21:40 (UTC).  Made up for the tests.
BATCH0 = [
    '{"type_id":0,"user_id":88,"timestamp":1772442900000}',
    '{"type_id":0,"user_id":88,"timestamp":1772442900000}',
    '{"type_id":2,"article_id":640,"timestamp":1772442900000}',
    '{"type_id":3,"search_content":"garden chair","timestamp":1772442900000}',
    '{"user_id":91,"timestamp":1772442900000}',
    '{"type_id":1,"timestamp":1772442900000}',
]
BATCH1 = [
    '{"type_id":0,"user_id":"88","timestamp":1772474700000}',
    '{"type_id":0,"user_id":91,"timestamp":1772474700000}',
    '{"type_id":1,"timestamp":1772474700000}',
    '{"type_id":0,"user_id":91,"timestamp":1772574000000}',
    '{"type_id":2,"article_id":"640","timestamp":1772574000000}',
    '{"type_id":2,"article_id":641,"timestamp":1772574000000}',
    '{"type_id":2,"article_id":652,"timestamp":1772574000000}',
    '{"type_id":3,"search_content":"garden chair"}',
    '{"type_id":3,"search_content":"lamp, total","timestamp":1772574000000}',
    '{"type_id":12,"timestamp":1772574000000}',
]


def messages(spark, values, batch_seconds=10):
    rows = [("t", 0, i, TS + dt.timedelta(seconds=batch_seconds * (i >= len(BATCH0))), v)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset long, "
                                       "kafka_ts timestamp, value string")


@pytest.fixture(scope="module")
def site(spark):
    msgs = messages(spark, BATCH0 + BATCH1)
    # A replayed copy of the first record must not count twice.
    copy = msgs.where(F.col("kafka_offset") == 0)
    return msgs.unionByName(copy)


def test_registrations_follow_the_time_zone(spark, site):
    ev = events.valid_events(site, tz="Asia/Shanghai")
    assert sorted(metrics.daily_registrations(ev).collect()) == [(MONDAY, 1), (TUESDAY, 1)]


# Irregular messages and the outcome each must get (made-up inputs).
IRREGULAR = [
    ("{'type_id':1,'timestamp':1772442900000}", "valid"),
    ("{type_id:1,timestamp:1772442900000}", "valid"),
    ('{"type_id":3,"search_content":"a","timestamp":"x"}', "valid"),
    ('{"user_id":1}', "dropped"),
    ('{"type_id":9}', "dropped"),
    ('{"type_id":null}', "dropped"),
    ('{"type_id":"0","timestamp":1}', "bad_type_id"),
    ('{"type_id":1.5,"timestamp":1}', "bad_type_id"),
    ('{"type_id":0,"timestamp":1}', "missing_field"),
    ('{"type_id":2,"timestamp":1}', "missing_field"),
    ('{"type_id":3,"search_content":null}', "missing_field"),
    ('{"type_id":3,"search_content":abc}', "unparsable"),
    ('{"type_id":1,"timestamp":1772442900000000000}', "bad_field"),
    ('{"type_id":2,"article_id":7,"timestamp":-62135596800001}', "bad_field"),
    ('{"type_id":0,"user_id":{"id":5},"timestamp":1}', "bad_field"),
    ('{"type_id":0,"user_id":true,"timestamp":1}', "bad_field"),
    ('[{"type_id":0}]', "unparsable"),
    ("not json", "unparsable"),
    ('{"type_id":1,"timestamp":5} xyz', "unparsable"),
    ('{"type_id":1,"timestamp":5}{"type_id":1,"timestamp":5}', "unparsable"),
    ('{"type_id":1,"timestamp":5},{"type_id":1,"timestamp":5}', "unparsable"),
    ('{"type_id":0,"user_id":NaN,"timestamp":5}', "unparsable"),
    ("", "unparsable"),
    ("   ", "unparsable"),
    (None, "unparsable"),
    # Texts that close the brackets around them.
    ('{"x":1}],"v":[{"type_id":1,"timestamp":5}', "unparsable"),
    ('{"type_id":1,"timestamp":5},{"_":"0"}]', "unparsable"),
    ('{"type_id":1,"timestamp":5}]', "unparsable"),
    ('{"type_id":0,"user_id":1,"timest', "unparsable"),
    ('{"type_id": 0, "user_id": "01", "timestamp": 1, "ctx": {"a": [1]}, "note": "x"}', "valid"),
]


def test_irregular_messages(spark):
    msgs = messages(spark, [v for v, _ in IRREGULAR])
    got = {r.kafka_offset: r.reason for r in events.classify_messages(msgs).collect()}
    assert [got[i] for i in range(len(IRREGULAR))] == [o for _, o in IRREGULAR]
    rejected = {r.kafka_offset for r in events.rejected_messages(msgs).collect()}
    assert rejected == {i for i, (_, o) in enumerate(IRREGULAR) if o not in ("valid", "dropped")}
    counts = dict(events.reject_counts_by_reason(msgs).collect())
    assert sum(counts.values()) == len(IRREGULAR) and set(counts) == set(events.OUTCOMES)


def test_ids_compare_as_decoded_text(spark):
    msgs = messages(spark, ['{"type_id":2,"article_id":1,"timestamp":1}',
                            '{"type_id":2,"article_id":"1","timestamp":1}',
                            '{"type_id":2,"article_id":"001","timestamp":1}'])
    assert sorted(metrics.article_views(events.valid_events(msgs)).collect()) == [("001", 1), ("1", 2)]
    written = ["1.0", "9" * 42, "9007199254740993", "1.50", "1e3", "-2.5E-07", "0.10"]
    texts = ['{"note":"a 7.5 \\" 8.50","type_id":2,"article_id":%s,"timestamp":1}', "{type_id:2,'x.5':'1.5',article_id: %s,timestamp:1}"]
    msgs = messages(spark, [text % n for n in written for text in texts])
    assert {r.article_id for r in events.clean_events(msgs).collect()} == set(written)


TOKENS = [("a b a", ["a", "b", "a"]), ("a  b", ["a", "", "b"]), (" a", ["", "a"]), ("a  ", ["a"]),
          ("", [""]), ("   ", []), ("A a, a\tb", ["A", "a,", "a\tb"]), (None, None)]


def test_tokenizer(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(TOKENS)], "i int, v string")
    got = {r.i: r.t for r in df.select("i", split_tokens(F.col("v")).alias("t")).collect()}
    assert [got[i] for i in range(len(TOKENS))] == [t for _, t in TOKENS]


def test_batch_and_running_word_counts(spark):
    t0 = dt.datetime(2026, 3, 1, 0, 0, 1)
    lines = spark.createDataFrame([(1, "file", t0, "a b a"), (2, "socket", t0 + dt.timedelta(seconds=5), "b c")],
                                  "line_id long, source string, arrived_at timestamp, value string")
    b0, b1 = dt.datetime(2026, 3, 1, 0, 0, 0), dt.datetime(2026, 3, 1, 0, 0, 5)
    assert sorted(text.batch_word_count(lines).collect()) == [(b0, "a", 2), (b0, "b", 1), (b1, "b", 1), (b1, "c", 1)]
    assert sorted(text.word_totals(lines).collect()) == [("a", 2), ("b", 2), ("c", 1)]
    updates = text.running_totals(text.batch_word_count(lines))
    assert sorted(updates.collect()) == [(b0, "a", 2), (b0, "b", 1), (b1, "b", 2), (b1, "c", 1)]
    stored = spark.createDataFrame([("a", 9), ("a", 7), ("z", 1)], "word string, wordcount long")
    assert sorted(text.upsert_word_totals(stored, text.word_totals(lines)).collect()) == [
        ("a", 2), ("a", 2), ("b", 2), ("c", 1), ("z", 1)]
    assert len(text.append_word_counts(stored, text.batch_word_count(lines)).collect()) == 7


def test_decode_bodies(spark):
    # Made-up agent bodies: control bytes, CR/LF, an invalid byte, an empty body.
    bodies = [b"\t a b\r\n", b"\x01x\xffy  \n", b"", "Łódź".encode(), b"\xe4\xb8", b"a\xf0\x9f\x98", b"\xc3\xa9\xa9 \xed\xa0\x80",
              "a \u2028".encode()]
    df = spark.createDataFrame([(i, bytearray(b)) for i, b in enumerate(bodies)], "event_id long, body binary")
    got = {r.event_id: r.line for r in text.decode_bodies(df).collect()}
    assert got == {0: "a b", 1: "x�y", 2: "", 3: "Łódź", 4: "��", 5: "a���", 6: "é� ���", 7: "a \u2028"}


@pytest.mark.parametrize("sep", [",", " "])
def test_blacklist(spark, sep):
    raw = ["1,mallory", "2,trudy,login", "3,bob", "3,bob", "4,MALLORY", "mallory,bob", "5", "", "6, mallory"]
    lines = spark.createDataFrame([(i, v.replace(",", sep)) for i, v in enumerate(raw)], "line_id long, value string")
    names = spark.createDataFrame([("mallory",), ("trudy",), (None,), ("mallory",)], "name string")
    kept = [r.line_id for r in text.filter_blacklist(lines, names, sep).orderBy("line_id").collect()]
    assert kept == [2, 3, 4, 5, 6, 7, 8]
    hits = sorted(text.blacklist_hits(lines, names, sep).collect())
    assert hits == [("mallory", 1), ("trudy", 1)]


def test_cells(spark):
    # Profiles made up for the test.
    lines = spark.createDataFrame([(1, "0031,Oslo,41,ingrid"), (2, "0032,Bergen"), (3, ",Turku,30,aino"),
                                   (4, "0031,Tromsø,42,ingrid,extra")], "line_id long, value string")
    assert sorted(cells.bulk_load(lines).collect()) == [
        ("0031", "Tromsø", "42", "ingrid"), ("0032", "Bergen", None, None)]
    assert sorted(cells.spec_cell_load(lines, "rowkey,info:city,meta:note").collect()) == [
        ("0031", "info", "city", "Tromsø"), ("0031", "meta", "note", "42"), ("0032", "info", "city", "Bergen")]
    assert cells.spec_cell_load(lines, "rowkey").count() == 0
    writes = spark.createDataFrame([
        (10, "0040", "info", "city", "Lund", "put"), (11, "0040", "info", "age", "n/a", "put"),
        (12, "0041", "info", "age", None, "delete"), (13, "0040", "info", "age", None, "delete"),
        (14, "0042", "meta", "note", "", "put"), (15, "0040", "info", "city", "Malmö", "put")],
        "seq long, row_key string, family string, qualifier string, value string, op string")
    state = sorted(cells.cell_state(writes).collect())
    assert state == [("0040", "info", "city", "Malmö", 15), ("0042", "meta", "note", "", 14)]
    assert sorted(cells.delete_cells(cells.upsert_cells(writes), writes).collect()) == state
    assert sorted(cells.scan_column(cells.cell_state(writes), "info", "age").collect()) == [("0040", None)]
    assert cells.read_records(cells.cell_state(writes), ["city", "age"]).collect() == [("0040", "Malmö", None)]


@pytest.mark.parametrize("writes_at_once", [1, 3, 10, 10 ** 6])
def test_history_of_a_cell_with_most_writes(spark, writes_at_once):
    rng = random.Random(4)
    rows = [(seq, rng.choice(["hot"] * 9 + ["a", "b"]), "info", "city", rng.choice([None, "", "x"]),
             rng.choice(["put", "put", "delete"]), dt.datetime(2026, 3, 1) + dt.timedelta(seconds=rng.randrange(5)))
            for seq in rng.sample(range(400), 200)]
    log = spark.createDataFrame(rows, "seq long, row_key string, family string, qualifier string, value string, "
                                      "op string, written_at timestamp")
    want, later = [], {}
    for seq, key, family, name, value, op, at in sorted(rows, reverse=True):
        if op == "put":
            want.append((seq, key, family, name, value, at, *later.get(key, (None, None))))
        later[key] = (seq, at)
    history = cells.cell_history(log, writes_at_once)
    assert sorted(map(tuple, history.collect())) == sorted(want)
    assert not diff_rows(history.where("next_seq is null").select(*cells.CELL_KEY, "value", "seq").collect(),
                         cells.cell_state(log).collect())


def test_collect_values(spark):
    names = ["walnut", "oak", "birch", "", "rowan", "oak"]
    lines = spark.createDataFrame([(i, f"{i},c,1,{n}") for i, n in enumerate(names)] + [(99, "x,c,1")],
                                  "line_id long, value string")
    assert cells.collect_values(lines).collect() == [("c", sorted(names))]
    assert cells.collect_values(lines, "o").collect() == [("c", ["oak", "oak", "rowan"])]
    assert cells.collect_values(lines, "qq").collect() == [("c", [])]


def test_encode_events_omits_missing_timestamp(spark):
    msgs = messages(spark, ['{"type_id":3,"search_content":"a,b","timestamp":"x"}',
                            '{"type_id":0,"user_id":7,"timestamp":5}'])
    got = sorted(r.value for r in events.encode_events(events.valid_events(msgs)).collect())
    import json
    assert sorted(map(json.loads, got), key=str) == sorted(
        [{"type_id": 3, "search_content": "a,b"}, {"type_id": 0, "timestamp": 5, "user_id": "7"}], key=str)


def test_comparison_helper():
    assert diff_rows([(1, [2, 3])], [(1, (2, 3))]) == ""
    assert diff_rows([(1,)], [(1,), (1,)]) != ""


def test_project_json_fields_order_and_missing(spark):
    # Made-up messages: nested values, a boolean, a missing field, a non-object.
    msgs = messages(spark, ["{'b': 'x,y', a: 1.50, c: {\"k\": [1, 2]}}", '{"a": true, "b": null}', "[1]", None])
    got = {r.kafka_offset: r.line for r in events.project_json_fields(msgs, ("c", "a", "b", "zz")).collect()}
    assert got == {0: '{"k":[1,2]},1.50,x,y,null', 1: "null,true,null,null"}


def test_message_values_keep_nulls_and_copies(spark):
    msgs = messages(spark, ["a", None, " b "]).unionByName(messages(spark, ["a"]))
    assert sorted(events.message_values(msgs).collect(), key=str) == sorted([("a",), (None,), (" b ",), ("a",)], key=str)


def test_visitor_days_per_batch_mode(spark):
    # The same user in two 5-second batches of one day counts twice per batch mode.
    rows = [("t", 0, 0, dt.datetime(2026, 3, 1, 0, 0, 1), '{"type_id":0,"user_id":1,"timestamp":1772323200000}'),
            ("t", 0, 1, dt.datetime(2026, 3, 1, 0, 0, 7), '{"type_id":0,"user_id":"1","timestamp":1772323201000}')]
    msgs = spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset long, "
                                       "kafka_ts timestamp, value string")
    ev = events.valid_events(msgs, extra=["kafka_ts"])
    assert metrics.total_visitor_days(ev, "exact").collect() == [("total_visit_distinct", 1)]
    assert metrics.total_visitor_days(ev, "per_batch").collect() == [("total_visit_distinct", 2)]
    with pytest.raises(ValueError):
        metrics.total_visitor_days(ev, "weekly")


def test_field_names_match_exactly(spark):
    # Made-up messages whose field names differ from the event schema only in case.
    msgs = messages(spark, ['{"Type_ID":1,"timestamp":5}', '{"type_id":0,"USER_ID":7,"timestamp":5}',
                            '{"type_id":1,"timestamp":5,"Timestamp":"x"}'])
    got = {r.kafka_offset: r.reason for r in events.classify_messages(msgs).collect()}
    assert got == {0: "dropped", 1: "missing_field", 2: "valid"}
    lines = {r.kafka_offset: r.line for r in events.project_json_fields(msgs, ("type_id", "Type_ID")).collect()}
    assert lines == {0: "null,1", 1: "0,null", 2: "1,null"}
