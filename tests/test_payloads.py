import json

import pyarrow as pa

from marginflow.functions import json_tokens
from marginflow.functions.json_tokens import tokenize_line
from marginflow.operators import payloads
from marginflow.plans import preparation
from marginflow.sources.tables import write_payload_lines

LINE_SCHEMA = "line_id long, feed_id long, received_at timestamp, value string"
FEEDS = "feed_id long, n_features int"


def test_tokenizer_line_rules():
    assert tokenize_line("")[0] == "empty"
    assert tokenize_line("   ")[0] == "empty"
    assert tokenize_line('{"0": {"a": 1}')[0] == "not_json"
    assert tokenize_line("{'0': 1}")[0] == "not_json"
    assert tokenize_line('{"0": 1} x')[0] == "not_json"
    assert tokenize_line("[1, 2]")[0] == "not_object"
    assert tokenize_line("{}")[:2] == ("object", 0)
    status, n, members = tokenize_line('{"0": {"feature-0": NaN, "label": 1}, "0": 3}')
    assert status == "object" and n == 2 and members[0]["is_record"] and not members[1]["is_record"]


def test_batches_are_parsed_in_slices_of_bounded_size():
    lines = ["x" * 300_000, None, "y" * 900_000, "", "z"] * 3
    parts = [p.column("value").to_pylist() for p in json_tokens._slices(pa.record_batch([pa.array(lines)], ["value"]), "value")]
    assert [line for p in parts for line in p] == lines
    for part in parts:
        sizes = [len(line or "") for line in part]
        assert sum(sizes) - max(sizes) < json_tokens.SLICE_BYTES


def test_record_rules(spark):
    lines = [  # made-up payload lines for the test
        (1, 7, None, '{"0": {"feature-1": 2, "feature-0": 1.5, "label": 1, "note": "x"}}'),
        (2, 7, None, '{"0": {"feature-0": 1, "feature-1": 2}}'),
        (3, 7, None, '{"0": {"feature-0": 1, "feature-1": 2, "label": 1.5}}'),
        (4, 7, None, '{"0": {"feature-0": 1, "feature-1": 2, "label": "2"}}'),
        (5, 7, None, '{"0": {"feature-0": 1, "label": 0}}'),
        (6, 7, None, '{"0": {"feature-0": 1, "feature-1": NaN, "label": 0}}'),
        (7, 7, None, '{"0": {"feature-0": 1, "feature-0": 1, "feature-1": 2, "label": 0}}'),
        (8, 7, None, '{"0": 5}'),
        (9, 7, None, '{"0": {"feature-0": 1, "feature-01": 2, "label": 0}}'),
        (10, 7, None, '{"0": {"feature-0": 1, "feature-1": null, "label": 0}}'),
    ]
    df = spark.createDataFrame(lines, LINE_SCHEMA)
    feeds = spark.createDataFrame([(7, 2)], FEEDS)
    got = {r["line_id"]: (r["reason"], r["features"], r["label"])
           for r in payloads.decode_lines(df, feeds).collect()}
    assert got[1] == (None, [1.5, 2.0], 1)
    assert got[2][0] == "label_missing"
    assert got[3][0] == "label_invalid" and got[4][0] == "label_invalid"
    assert got[5][0] == "feature_keys" and got[9][0] == "feature_keys"
    assert got[6][0] == "feature_value" and got[10][0] == "feature_value"
    assert got[7][0] == "repeated_key"
    assert got[8][0] == "not_object"


def test_numeric_and_text_key_order(spark):
    rec = {f"feature-{i}": float(i) for i in range(12)}
    rec["label"] = 1
    df = spark.createDataFrame([(1, 7, None, json.dumps({"0": rec}))], LINE_SCHEMA)
    feeds = spark.createDataFrame([(7, 12)], FEEDS)
    parsed = payloads.explode_members(payloads.parse_lines(df), ["line_id", "feed_id"])
    from pyspark.sql import functions as F
    num = parsed.select(payloads.numeric_features(F.col("fields"))[1].alias("v")).first()["v"]
    txt = parsed.select(payloads.text_order_features(F.col("fields"))[0].alias("k")).first()["k"]
    assert num == [float(i) for i in range(12)]
    assert txt[:4] == ["feature-0", "feature-1", "feature-10", "feature-11"]
    assert payloads.decode_lines(df, feeds).first()["reason"] is None


def test_roundtrip_returns_every_sample(spark, small_dir):
    rows = preparation.payload_roundtrip(spark, small_dir)
    assert rows.count() > 0
    assert rows.where("not same").count() == 0


def test_valid_lines_that_json_readers_refuse():
    record = '{"0": {"feature-0": 1.5, "label": 2, "note": %s}}'
    for ignored in ("9" * 5000, "[" * 200_000 + "]" * 200_000, '"\\ud800"'):
        status, members, [member] = tokenize_line(record % ignored)
        assert (status, members, len(member["fields"])) == ("object", 1, 3)
    assert tokenize_line(record % ("[" * 200_000 + "]" * 199_999 + "}"))[0] == "not_json"
    [member] = tokenize_line('{"\\ud800": {"a": 1, "a": 2}}')[2]
    assert member["row_key"] == "\\ud800"
    assert [f["repeated"] for f in member["fields"]] == [False, True]


def test_payload_files_hold_one_line_per_batch_in_order(spark, tmp_path):
    rows = [(feed, batch, f'{{"0":{batch}}}') for feed in (1, 2) for batch in (5, 30, 4, 100)]
    write_payload_lines(spark.createDataFrame(rows, "feed_id long, batch_id long, value string").repartition(3), str(tmp_path / "out"), "batch_id")
    for feed in (1, 2):
        files = sorted((tmp_path / "out" / f"feed_id={feed}").glob("*.txt"))
        assert [x for f in files for x in f.read_text().splitlines()] == ['{"0":4}', '{"0":5}', '{"0":30}', '{"0":100}']


def test_samples_are_decoded_without_listing_every_field(spark):
    record = ", ".join(f'"feature-{i}": {i}.5' for i in reversed(range(12)))
    lines = [  # made-up payload lines for the test
        (1, 7, None, f'{{"0": {{{record}, "label": 3, "note": {{"a": [1]}}}}, "1": {{{record}}}}}'),
        (2, 7, None, '{"0": {"feature-0": true, "feature-1": 1, "label": 1}, "1": {"feature-0": 1, "feature-99999999999999999999": 1, "label": 1}}'),
        (3, 8, None, '{"0": {"feature-0": 1, "feature-1": %s, "label": 1}, "1": {"feature-0": -2, "feature-1": 1e3, "label": 9999999999}}' % ("9" * 500)),
    ]
    parsed = payloads.parse_lines(spark.createDataFrame(lines, LINE_SCHEMA), every_field=False)
    members = payloads.explode_members(parsed, ["line_id", "feed_id"])
    assert "fields" not in members.columns
    feeds = spark.createDataFrame([(7, 12), (8, 2)], FEEDS)
    got = {(r["line_id"], r["row_key"]): (r["reason"], r["features"], r["label"]) for r in payloads.classify_records(members, feeds).collect()}
    assert got == {(1, "0"): (None, [i + 0.5 for i in range(12)], 3), (1, "1"): ("label_missing", None, None),
                   (2, "0"): ("feature_keys", None, None), (2, "1"): ("feature_keys", None, None),
                   (3, "0"): ("feature_value", None, None), (3, "1"): ("label_invalid", None, None)}
    unlabelled = {(r["line_id"], r["row_key"]): r["features"] for r in payloads.classify_records(members, feeds, label_needed=False).where("reason is null").collect()}
    assert unlabelled == {(1, "0"): [i + 0.5 for i in range(12)], (1, "1"): [i + 0.5 for i in range(12)], (3, "1"): [-2.0, 1000.0]}
    narrow = payloads.classify_records(members, spark.createDataFrame([(7, 2)], FEEDS)).where("line_id = 2")
    assert {r["row_key"]: r["reason"] for r in narrow.collect()} == {"0": "feature_value", "1": "feature_keys"}
