"""Payload and API response tests. All JSON is synthetic, and much is intentionally malformed."""

import json
from itertools import product

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from daybook.operators.messages import chat, payloads
from daybook.plans import messages
from daybook.sinks.alerts import read_alerts
from tests.comparison import assert_same_rows

ACTIVE_SUFFIX = "_coupon_active_subscriptions"

UNREADABLE_PAYLOADS = [
    *(None, "", " ", "null", "7", "[]", "[{}]", '"ping"', '"[]"', '"\\"{}\\""', "﻿{}"),
    *(
        '{"a":1',
        '{"a":1,}',
        '{"a":1}}',
        '{"a":1} x',
        "{} {}",
        "{},{}",
        '"{}" x',
        '"{}","b":1',
    ),
    *(
        "{'a':1}",
        "{a:1}",
        '{"a":NaN}',
        '{"a":01}',
        '{"a":+1}',
        '{"a":tru}',
        '{"a":1/**/}',
    ),
    *('{"a":"\\q"}', '{"a":"line\nfeed"}', '{"a":[1,}', '{"a":{"b":}}'),
    *(
        '{},{"edge":""}]}',
        '{}],"items":[{}',
        '{}],"items":[{"edge":""},{}',
        '{},{}],"other":[{}',
    ),
]


def add_payloads(warehouse, *texts, first_id=0):
    rows = (
        (first_id + i, 1, "2024-03-30", "2024-03-31", text)
        for i, text in enumerate(texts)
    )
    return warehouse.add("payloads", *rows).path


def reference_decode(payload_id, text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(text, parse_constant=reject_constant)
        parsed = (
            json.loads(parsed, parse_constant=reject_constant)
            if isinstance(parsed, str)
            else parsed
        )
    except ValueError:
        return []
    if not isinstance(parsed, dict):
        return []

    def to_typed_columns(key, value):
        if key == "report_date":
            return None, None, value if isinstance(value, str) else None
        if key.endswith("_conversion_rate"):
            return None, float(value) if type(value) in (int, float) else None, None
        return (
            value if type(value) is int and -(2**63) <= value < 2**63 else None,
            None,
            None,
        )

    rows = [
        (payload_id, key, *to_typed_columns(key, value))
        for key, value in parsed.items()
    ]
    return rows or [(payload_id, None, None, None, None)]


TRICKY_TEXT = st.text(' \t\n"\\:,[]{}-1.ué😀', max_size=6)
KEYS = (
    st.sampled_from(["report_date", "total", "X_conversion_rate", "edge", "items"])
    | TRICKY_TEXT
)
VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers(-(2**64), 2**64)
    | st.floats(allow_nan=False, allow_infinity=False)
    | TRICKY_TEXT,
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(KEYS, children, max_size=2),
    max_leaves=3,
)


@st.composite
def payload_texts(draw):
    ensure_ascii = draw(st.booleans())
    separator = draw(st.sampled_from([":", " :\n"]))
    members = (
        separator.join(json.dumps(part, ensure_ascii=ensure_ascii) for part in member)
        for member in draw(st.lists(st.tuples(KEYS, VALUES), max_size=5))
    )
    text = "{" + ",".join(members) + "}"
    return json.dumps(text) if draw(st.booleans()) else text


def test_payload_decode_matches_stdlib_json(spark, warehouse):
    texts = []

    @settings(
        max_examples=600, derandomize=True, suppress_health_check=list(HealthCheck)
    )
    @given(payload_texts(), st.integers(0, 80), st.sampled_from('"\\:,[]{} '))
    def gather(text, position, noise):
        texts.extend([text, text[:position]])
        if "\\u" not in text:
            texts.append(text[:position] + noise + text[position:])

    gather()
    decoded_df = messages.payload_decode(spark, add_payloads(warehouse, *texts)).drop(
        "report_day"
    )
    expected = [
        row
        for payload_id, text in enumerate(texts)
        for row in reference_decode(payload_id, text)
    ]
    assert_same_rows(decoded_df.collect(), expected)


def test_malformed_payloads_are_quarantined_with_cause(spark, warehouse, output):
    decoded_df = messages.payload_decode(
        spark, add_payloads(warehouse, *UNREADABLE_PAYLOADS), output.path
    )
    assert decoded_df.collect() == []
    quarantined_df = spark.read.parquet(output.location("payload_quarantine")).orderBy(
        "payload_id"
    )
    assert [
        row["payload"] for row in quarantined_df.dropna(subset="cause").collect()
    ] == UNREADABLE_PAYLOADS


def test_pruning_unused_keys_preserves_messages_and_error_causes(spark):
    metrics = (
        f'"total":1,"other":2,"no coupon code{ACTIVE_SUFFIX}":3,"No Coupon Code{ACTIVE_SUFFIX}":4,"other":5,'
        f'"No Coupon Code_total_trials":6,"no coupon code_total_trials":7,"{ACTIVE_SUFFIX}":null,'
        f'"_total_trials":8,"é{ACTIVE_SUFFIX}":"9","é_total_trials":1.0,"no coupon code{ACTIVE_SUFFIX}":10,'
        '"nested":{"total":11},"report_date":"x","tot\\u0061l":12,"report_date":null'
    )
    valid = ["{}", '{"other":1}', f"{{{metrics}}}", f'{{{metrics},"n":{"9" * 1_200}}}']
    texts = [
        *valid,
        *map(json.dumps, valid),
        f'{{{metrics},"other":tru}}',
        *UNREADABLE_PAYLOADS,
    ]
    df = spark.createDataFrame([(text,) for text in texts], "payload string")
    expected = chat.render(payloads.parse(df), "payload").collect()
    assert (
        chat.render(payloads.parse(df, chat.is_message_key), "payload").collect()
        == expected
    )
    assert sum("total: 12\n" in (row["text"] or "") for row in expected) == 4


def test_wide_payload_is_fully_parsed(spark):
    metrics = {
        f"{code}{suffix}": code
        for code in range(20_000)
        for suffix in (ACTIVE_SUFFIX, "_total_trials")
    }
    parsed_df = payloads.parse(
        spark.createDataFrame([(json.dumps(json.dumps(metrics)),)], ["payload"])
    )
    assert (
        payloads.explode_coupons(parsed_df).filter("active = total_trials").count()
        == 20_000
    )


def test_valid_payloads_parse_regardless_of_size_or_depth(spark, warehouse):
    oversized_members = [
        f'"{"k" * 50_001}":1',
        f'"deep":{"[" * 30_000}{"]" * 30_000}',
        f'"n":{"9" * 1_200}',
    ]
    valid = [
        f'{{"total":"7",{member},"report_date":"\\u00e9]","total":5}}'
        for member in oversized_members
    ]
    valid.append(
        json.dumps(
            json.dumps({"total": 5, "report_date": "é]", "pad": "x" * 20_100_000})
        )
    )
    invalid = [
        valid[0] + "x",
        valid[1].replace("[]", "[,]"),
        valid[2].replace(":5", ":NaN"),
    ]
    outbox_df = messages.report_outbox(spark, add_payloads(warehouse, *valid, *invalid))
    texts = [row["text"] for row in sorted(outbox_df.collect())]
    assert texts[4:] == [None] * 3
    assert all(
        text.startswith("Stats for é]\n•  Lifetime user total: 5\n")
        for text in texts[:4]
    )


def test_payloads_around_parser_limits_decode_regardless_of_escaping(spark, warehouse):
    sizes = (980, 989, 990, 991, 998, 999, 1_000, 1_001)
    values = [
        value
        for n in sizes
        for value in ("9" * n, f"[0, -{'9' * n}]", "[" * n + "]" * n)
    ]
    values += [f"{'1' * 600}.{'1' * 600}", '{"a":' * 1_100 + "1" + "}" * 1_100]
    keys = ["k" * 11_999, "k" * 50_001, '",' * 25_001, "\\" * 50_001, "😀" * 25_001]
    members = [f'"other":{value}' for value in values]
    members += [f"{json.dumps(key, ensure_ascii=False)}:1" for key in keys]
    raw_texts = ['{"total":5}', *(f'{{{member},"total":5}}' for member in members)]
    unicode_escapes = {code_point: f"\\u{code_point:04x}" for code_point in range(128)}
    texts = [
        *raw_texts,
        *map(json.dumps, raw_texts),
        *(f'"{text.translate(unicode_escapes)}"' for text in raw_texts),
    ]
    decoded_df = messages.payload_decode(spark, add_payloads(warehouse, *texts, None))
    totals = (
        decoded_df.filter("key = 'total'").select("payload_id", "long_value").collect()
    )
    assert_same_rows(totals, [(payload_id, 5) for payload_id in range(len(texts))])


def test_parses_all_keys_despite_hash_collisions(spark):
    keys = map("".join, product(["Ab", "BA"], repeat=10))
    df = spark.createDataFrame([(json.dumps(dict.fromkeys(keys, 1)),)], ["payload"])
    assert (
        payloads.explode_metrics(payloads.parse(df)).filter("long_value = 1").count()
        == 2**10
    )


def test_oversized_payload_restatement_detects_nested_changes_and_ignores_formatting(
    spark, warehouse
):
    def nest(value, depth=1_100):
        return '{"a":[' * depth + value + "]}" * depth

    key, digits = "k" * 50_001, "9" * 1_200
    changed_pairs = [
        (f'{{"{key}a":1}}', f'{{"{key}b":1}}'),
        ('["a"]', '["b"]'),
        (f'["{key}a\\ud800"]', f'["{key}b\\ud800"]'),
        (f"[{digits}1]", f"[{digits}2]"),
        (f"[{digits}]", "[0.5]"),
        ('{"a":1,"a":3}', '{"a":2,"a":3}'),
        *((nest("1", depth), nest("2", depth)) for depth in (3, 4, 5, 1_100)),
        (nest("1"), nest('"1"')),
        (nest("[]"), nest("{}")),
    ]
    equivalent_pairs = [
        (
            f'{{"{key}a":["{key}a",{digits}]}}',
            f'{{ "{key}\\u0061": ["{key}\\u0061", {digits}] }}',
        ),
        (nest('"a",1'), nest(' "\\u0061" ,\n1 ')),
    ]
    rows = [
        (
            2 * sender_id + i,
            sender_id,
            "2024-03-30",
            "2024-03-31",
            f'{{"n":{digits},"other":{value}}}',
        )
        for sender_id, values in enumerate(changed_pairs + equivalent_pairs)
        for i, value in enumerate(values)
    ]
    audit_df = messages.payload_delivery_audit(
        spark, warehouse.add("payloads", *rows).path
    )
    restated_days = [
        row["restated_days"] for row in audit_df.orderBy("sender_id").collect()
    ]
    assert restated_days == [1] * len(changed_pairs) + [0] * len(equivalent_pairs)


def test_total_overflow_is_isolated_to_its_run(spark, warehouse, output):
    warehouse.add("dim_segment", ("All", "s", 0)).add(
        "dim_target", ("Web", "page", ["p", "p"], 0)
    )
    for run_id, views in enumerate((2**63 - 1, 4)):
        body = f'{{"results":[{{"views":{views},"id":{"9" * 1_200}}}]}}'
        warehouse.add(
            "responses", (run_id, run_id, "page", "s", "p", None, None, 200, body)
        )
    usage_df = messages.response_usage_tables(spark, warehouse.path, output.path)
    assert dict(usage_df.select("run_id", "total").collect()) == {0: None, 1: 8}
    assert [row["subject"] for row in read_alerts(output).collect()] == ["run_id 0"]


def test_coupon_summary_totals(spark, warehouse):
    cases = {
        "{}": (0, 0, 0),
        '{"X_total_trials":5}': (0, 0, 0),
        f'{{"X{ACTIVE_SUFFIX}":null,"X_total_trials":5}}': (0, 0, 5),
        f'{{"X{ACTIVE_SUFFIX}":"2","X_total_trials":5.5}}': (0, 0, 0),
        f'{{"X{ACTIVE_SUFFIX}_Y{ACTIVE_SUFFIX}":2,"X{ACTIVE_SUFFIX}_Y_total_trials":3}}': (
            2,
            0,
            3,
        ),
        f'{{"no coupon code{ACTIVE_SUFFIX}":9,"No Coupon Code{ACTIVE_SUFFIX}":2,"no coupon code{ACTIVE_SUFFIX}":1,'
        '"No Coupon Code_total_trials":20,"no coupon code_total_trials":3}': (3, 3, 0),
        f'{{"A{ACTIVE_SUFFIX}":{2**62},"B{ACTIVE_SUFFIX}":{2**62}}}': (None, 0, 0),
    }
    summary_df = messages.coupon_summary(
        spark, add_payloads(warehouse, *cases)
    ).orderBy("payload_id")
    assert [row[2:] for row in summary_df.collect()] == list(cases.values())


def test_outbox_queues_each_message_once_and_skips_failed_payloads(
    spark, warehouse, output
):
    messages.report_outbox(
        spark, add_payloads(warehouse, '{"total":7}', '{"total":'), output.path
    )
    add_payloads(warehouse, '{"total":7}', '{"total":', "{}")
    result_df = messages.report_outbox(spark, warehouse.path, output.path).orderBy(
        "payload_id"
    )
    assert [row["status"] for row in result_df.collect()] == [
        "ready",
        "failed",
        "ready",
    ]

    queued = (
        spark.read.parquet(output.location("outbox")).orderBy("payload_id").collect()
    )
    assert [row["payload_id"] for row in queued] == [0, 2]
    assert json.loads(queued[0]["body"])["text"].startswith(
        "Stats for \n•  Lifetime user total: 7\n"
    )
    assert [row["subject"] for row in read_alerts(output).collect()] == ["payload_id 1"]


def make_response_row(request_id, body, status=200, run_id=1, target_id="f"):
    return request_id, run_id, "feature", "s", target_id, None, None, status, body


def make_clicks_body(count):
    return json.dumps({"results": [{"clicks": count}, {"clicks": 1000}]})


def test_response_total_is_zero_when_empty_and_null_on_failure(
    spark, warehouse, output
):
    warehouse.add(
        "responses",
        make_response_row(1, make_clicks_body(4)),
        make_response_row(2, '{"results":[]}'),
        make_response_row(3, '{"results":[{"views":4}]}'),
        make_response_row(4, make_clicks_body("4")),
        make_response_row(5, make_clicks_body(4), status=429),
        make_response_row(6, None, status=None),
    )
    assert sorted(
        messages.response_totals(spark, warehouse.path, output.path).collect()
    ) == [
        *[(1, "ok", 4), (2, "ok", 0), (3, "ok", 0)],
        *[(4, "malformed", None), (5, "http_error", None), (6, "http_error", None)],
    ]
    assert sorted(read_alerts(output).select("subject", "cause").collect()) == [
        ("request_id 4", "the total is not a whole number"),
        ("request_id 5", "HTTP status 429"),
        ("request_id 6", "the call timed out"),
    ]


def test_usage_tables_are_written_only_for_complete_runs(spark, warehouse, output):
    warehouse.add("dim_segment", ("Solo", "s", 0))
    warehouse.add("dim_target", ("Group", "feature", ["f", "g", "f"], 0))
    warehouse.add(
        "responses",
        make_response_row(1, None, status=500),
        make_response_row(2, make_clicks_body(5)),
        make_response_row(3, make_clicks_body(1), target_id="g"),
        make_response_row(4, make_clicks_body(5), run_id=2),
    )
    messages.response_usage_tables(spark, warehouse.path, output.path)
    assert spark.read.parquet(output.location("run_clicks")).collect() == [
        (1, "Solo", "Group", 11)
    ]
    assert [row["subject"] for row in read_alerts(output).collect()] == ["run_id 2"]
