"""Property tests: random inputs through Spark and through the Python rules."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from sitepulse.operators import events
from tests import brute

FIELDS = ["type_id", "timestamp", "user_id", "article_id", "search_content", "note"]
values = st.one_of(
    st.none(), st.booleans(),
    st.integers(min_value=-5, max_value=5),
    st.integers(min_value=-(2**62), max_value=2**62),
    st.sampled_from([1.5, 1.0, -0.5, 1e3]),
    st.text(alphabet="ab 1,'\"é\\", max_size=6),
    st.dictionaries(st.sampled_from(["id", "k"]), st.integers(0, 9), max_size=2),
    st.lists(st.integers(0, 9), max_size=2),
)


def render(obj: dict, style: str) -> str:
    """Serialise as strict JSON, with single quotes, or with unquoted names."""
    text = json.dumps(obj, ensure_ascii=False)
    if style == "json":
        return text
    parts = []
    for k, v in obj.items():
        name = k if style == "unquoted" else f"'{k}'"
        parts.append(f"{name}: {json.dumps(v, ensure_ascii=False)}")
    return "{" + ", ".join(parts) + "}"


messages = st.tuples(
    st.dictionaries(st.sampled_from(FIELDS), values, max_size=5),
    st.sampled_from(["json", "single", "unquoted"]),
    st.sampled_from(["", "truncate"]),
)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(messages, min_size=40, max_size=80))
def test_classification_matches_python_rules(spark, batch):
    texts = []
    for obj, style, cut in batch:
        text = render(obj, style)
        texts.append(text[: len(text) // 2] if cut else text)
    df = spark.createDataFrame([("t", 0, i, None, v) for i, v in enumerate(texts)],
                               "topic string, kafka_partition int, kafka_offset long, kafka_ts timestamp, value string")
    got = {r.kafka_offset: (r.reason, r.user_id, r.article_id, r.search_content, r.event_ms)
           for r in events.classify_messages(df).collect()}
    for i, text in enumerate(texts):
        outcome, ev = brute.classify(text)
        want = (outcome, ev and ev["user_id"], ev and ev["article_id"], ev and ev["search_content"],
                ev and ev["event_ms"]) if outcome == "valid" else (outcome, None, None, None, None)
        assert got[i] == want, (text, got[i], want)
