"""Request bodies and model answers: strict JSON, statuses and typed criteria."""

from pyspark.sql import functions as F

from abode.operators import requests as R

# Bodies and answers below are made up for the tests.
BODIES = [
    (1, '{"message": "  find a home\\u3000"}', "find a home", "ok"),
    (2, '{"message": " \\u00a0\\n\\u3000"}', None, "empty_message"),
    (3, None, None, "empty_message"),
    (4, '{"message": 5}', None, "empty_message"),
    (5, '{"message": ["a"]}', None, "empty_message"),
    (6, '{"msg": "hi"}', None, "empty_message"),
    (7, '{"message": "hi"', None, "empty_message"),
    (8, '{"message": "a", "extra": 1}', "a", "ok"),
    (9, '{"message": "a"} trailing', None, "empty_message"),
    (10, "{'message': 'a'}", None, "empty_message"),
    (11, '{"message": null}', None, "empty_message"),
    (12, '{"message": "\\t\\r\\nx y\\n"}', "x y", "ok"),
]


def requests_df(spark, rows):
    return spark.createDataFrame([(i, 100 + i, None, None, b) for i, b, *_ in rows],
                                 "request_id BIGINT, session_id BIGINT, received_at TIMESTAMP, "
                                 "logged_at TIMESTAMP, body STRING")


def test_request_validation(spark):
    got = {r.request_id: (r.message, r.status)
           for r in R.validate_requests(R.parse_requests(requests_df(spark, BODIES))).collect()}
    for i, _, message, status in BODIES:
        assert got[i] == (message, status), i


ANSWERS = [
    (1, "Sure: {\"age\": \"age<1\"} thanks", "decoded"),
    (2, "```json\n{\"age\": \"age<1\"}\n```", "decoded"),
    (3, '{"age":null}', "decoded"),
    (4, '{"x":1}', "decoded"),
    (5, '{"age":"age<1","age":"age<2"}', "decoded"),
    (6, "{}", "not_understood"),
    (7, "no braces here", "not_understood"),
    (8, "", "not_understood"),
    (9, '{"age":"age<1"} or {"age":"age<2"}', "not_understood"),
    (10, "{'age':'age<1'}", "not_understood"),
    (11, '{"location":(25.0,121.5)}', "not_understood"),
    (12, '{"age":"age<1",}', "not_understood"),
    (13, '{"location":"Daan","distance":3}', "invalid_criteria"),
    (14, '{"location":[25,121.5],"distance":"3"}', "invalid_criteria"),
    (15, '{"location":[25,121.5],"distance":0}', "decoded"),
    (16, '{"location":[],"distance":"3"}', "decoded"),
    (17, '{"labels_to_include":"park"}', "invalid_criteria"),
    (18, '{"labels_to_include":""}', "decoded"),
    (19, '{"location":[25,121.5,1],"distance":2}', "invalid_criteria"),
    (20, '{"price": 24000000}', "decoded"),
    (21, None, "not_understood"),
]


def test_decode_statuses_and_values(spark):
    reqs = requests_df(spark, [(i, '{"message": "find"}') for i, *_ in ANSWERS])
    validated = R.validate_requests(R.parse_requests(reqs))
    outputs = spark.createDataFrame(
        [(i, 1, None, 200 if t is not None else 503, t) for i, t, _ in ANSWERS],
        "request_id BIGINT, attempt INT, called_at TIMESTAMP, http_status INT, model_text STRING")
    decoded = R.decode_criteria(validated, R.select_model_answers(outputs))
    got = {r.request_id: r for r in decoded.collect()}
    for i, _, status in ANSWERS:
        assert got[i].status == status, i
    assert got[5].age == "age<2"
    assert got[1].age == "age<1"
    assert got[15].location == [25.0, 121.5] and got[15].distance == 0.0
    assert got[20].price is None
    assert got[13].location is None


def test_attempt_selection(spark):
    outputs = spark.createDataFrame(
        [(1, 1, 503, None), (1, 2, 200, "a"), (1, 3, 200, None), (2, 1, 429, None), (3, 2, 200, "b"),
         (3, 1, 200, "c")],
        "request_id BIGINT, attempt INT, http_status INT, model_text STRING").withColumn(
        "called_at", F.current_timestamp())
    got = {r.request_id: (r.attempts, r.succeeded, r.model_text)
           for r in R.select_model_answers(outputs).collect()}
    assert got == {1: (3, True, None), 2: (1, False, None), 3: (2, True, "b")}


def test_json_block_extract(spark):
    df = spark.createDataFrame([("x {a} y {b} z",), ("no",), ("} {",), ("{\n}",)], "t STRING")
    got = [r[0] for r in df.select(R.extract_json_block(F.col("t"))).collect()]
    assert got == ["{a} y {b}", None, None, "{\n}"]


def test_prompt_contains_message_and_keys(spark):
    reqs = requests_df(spark, [(1, '{"message": "  two rooms near a park "}')])
    prompt = R.with_prompt(R.validate_requests(R.parse_requests(reqs))).collect()[0].prompt
    assert "two rooms near a park" in prompt
    for key in ("location", "distance", "age", "size", "price", "labels_to_exclude", "labels_to_include"):
        assert key in prompt
    assert "ten minutes" in prompt and "kilometers" in prompt and "null" in prompt
