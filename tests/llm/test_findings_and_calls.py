"""Secret scanning and tool calls.  All keys and chat turns are made up."""
import hashlib
import json

from cardwatch.llm import secret_scan, tool_calls


def test_secrets_are_told_from_checksums(spark):
    made = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    rows = [(i, f'use token = "{made(i)}" now' if i % 2 else f"see commit {made(i)} there", bool(i % 2)) for i in range(200)]
    findings = spark.createDataFrame(rows, "doc_id long, text string, is_secret boolean")
    held = [(i, text.replace(made(i), made(i + 1000))) for i, text, _ in rows[:20]] + [(500, None), (501, "")]
    got = secret_scan.scan_secrets(spark.createDataFrame(held, "doc_id long, text string"), findings).collect()
    assert {r.doc_id: r.is_secret for r in got} == {i: bool(i % 2) for i in range(20)}


def test_empty_tables_and_findings_of_one_kind(spark):
    docs = "doc_id long, text string"
    labelled = lambda rows: spark.createDataFrame(rows, docs + ", is_secret boolean")
    held = spark.createDataFrame([(1, 'token = "made-up-1"')], docs)
    assert secret_scan.scan_secrets(spark.createDataFrame([], docs), labelled([])).count() == 0
    for findings in (labelled([]), labelled([(5, 'token = "made-up-2"', False)])):
        assert [r.is_secret for r in secret_scan.scan_secrets(held, findings).collect()] == [True]


def test_short_and_unusual_secrets_are_candidates():
    found = lambda value: [value[a:b] for a, b in secret_scan.candidate_spans(value)]
    # Made-up credentials.
    assert found('db_password = "p@ss!w&rd" # x') == ["p@ss!w&rd"]
    assert found("PASSWORD: hunter2\napi-key=abc$def") == ["hunter2", "abc$def"]
    assert found("{'secret': 'onlyletters'}") == ["onlyletters"]
    assert found("\u5bc6\u94a5ab12cd34ef56ab12cd34") == ["ab12cd34ef56ab12cd34"]
    assert found("no assignment, only words") == []


def test_calls_are_linked_ordered_and_checked(spark):
    call = lambda i, args, uses=(), name="find": {"id": i, "name": name, "arguments": args, "uses": list(uses)}
    calls = [call("b", '{"q": "x", "n": 2}', ["a"]), call("a", '{"n":1,"q":"y"}'), call("c", '{"n": "two"}', ["d"]),
             call("d", "[", ["c"]), call("a", '{"q": "z"}')]
    turns = [(1, 0, "assistant", json.dumps({"tool_calls": calls})), (1, 1, "tool", '{"tool_call_id": "a", "content": "r"}'),
             (1, 2, "tool", None), (2, 0, "assistant", "no json"), (None, None, None, None)]
    tools = spark.createDataFrame([("find", {"q": ("string", True), "n": ("integer", False)})],
                                  "name string, parameters map<string, struct<type: string, required: boolean>>")
    got = tool_calls.link_tool_calls(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), tools)
    rows = {r.position: r for r in got.collect()}
    assert [rows[k].level for k in range(4)] == [1, 0, None, None]
    assert rows[1].result_turn == 1 and rows[1].errors == []
    assert rows[1].json == '{"arguments":{"n":1,"q":"y"},"id":"a","name":"find","result":"r"}'
    assert rows[2].errors == ["missing q", "type of n", "cycle", "no result"]
    assert rows[3].errors == ["arguments are no object", "cycle", "no result"]
    assert rows[4].errors == ["repeated id"]
