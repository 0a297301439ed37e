"""Tests for assistant conversations and responses. All chat turns and response bodies here are synthetic."""

import json

import pytest

from tests.support import assert_rows_equal, at, connect_duckdb, item, message
from tierforge.assistant import conversations, rules
from tierforge.assistant.answer_charts import compute_chart_points
from tierforge.assistant.answers import ResultCache, answer_responses
from tierforge.assistant.chart_choice import Plot, choose_charts
from tierforge.assistant.insights import describe_result
from tierforge.assistant.responses import (
    HISTORY_SCHEMA,
    append_replies,
    parse_responses,
)
from tierforge.plans.sql import SqlRunner
from tierforge.queries.conversations import conversation_assemble
from tierforge.queries.responses import (
    analyst_answer_run,
    answer_chart_spec,
    answer_charts,
    chart_insights,
)
from tierforge.sources.schemas import MESSAGES_SCHEMA, RESPONSES_SCHEMA


def make_success_response(*items: dict) -> str:
    return json.dumps(
        {"request_id": "r", "message": {"role": "analyst", "content": items}}
    )


def drop_null_fields(value):
    if isinstance(value, dict):
        return {
            key: drop_null_fields(entry)
            for key, entry in value.items()
            if entry is not None
        }
    return (
        [drop_null_fields(entry) for entry in value]
        if isinstance(value, list)
        else value
    )


def test_parse_responses_requires_single_json_object_with_expected_schema(frame):
    valid_body = make_success_response(item("text", "hi"))
    cases = [
        (399, f" {valid_body}\n", "ok"),
        (200, make_success_response(), "ok"),
        (200, '{"message": {"content": [1, null, {"suggestions": "x"}]}}', "ok"),
        (400, valid_body, "error"),
        (500, "{}", "error"),
        *[
            (200, body, "malformed")
            for body in (
                valid_body[:-1],
                valid_body + "x",
                valid_body + valid_body,
                valid_body + "]",
                f"{valid_body},{valid_body}",
                f"[{valid_body}]",
            )
        ],
        *[
            (200, body, "malformed")
            for body in ('{"message": "accepted"}', '{"message": {"content": "[]"}}')
        ],
        *[
            (500, body, "malformed")
            for body in (
                None,
                "",
                "null",
                "7",
                '"{}"',
                "[]",
                "{'a': 1}",
                "<html></html>",
            )
        ],
    ]
    parsed_rows = parse_responses(
        frame("status int, content string, expected string", cases)
    ).collect()
    assert [row.outcome for row in parsed_rows] == [row.expected for row in parsed_rows]


def test_parse_responses_tolerates_duplicate_unknown_keys_and_malformed_items(frame):
    bodies = [
        (200, '{"request_id":"r","x":1,"x":2,"message":{"content":[]}}'),
        (
            200,
            '{"message":{"content":[{"suggestions":"x","type":"sql","y":1,"y":[],"statement":"SELECT \\u0031"}]}}',
        ),
        (500, '{"x":{"y":1,"y":2},"error_code":"busy","message":"Later."}'),
    ]
    parsed_df = parse_responses(frame("status int, content string", bodies))
    assert_rows_equal(
        parsed_df.select(
            "outcome", "request_id", "items.statement", "error_code", "error_message"
        ),
        [
            ("ok", "r", [], None, None),
            ("ok", None, ["SELECT 1"], None, None),
            ("error", None, None, "busy", "Later."),
        ],
    )


def test_append_replies_adds_latest_response_once_per_unanswered_question(layer, frame):
    existing_messages = [
        message(conv_id, 0, "question") for conv_id in (1, 1, 2, 3, 4, 5)
    ] + [message(4, 1, "stored answer")]
    history = layer.table("history").create(HISTORY_SCHEMA)
    history.append(frame(MESSAGES_SCHEMA, existing_messages))
    responses = [
        (10, 1, 0, 503, "{}", at(1)),
        *[
            (
                11,
                1,
                0,
                200,
                make_success_response(item("text", "yes"), item("sql", "SELECT 1")),
                at(2),
            )
        ]
        * 2,
        (20, 2, 0, 429, '{"message": "Slow down."}', at(1)),
        (30, 3, 0, 200, make_success_response(), at(1)),
        (31, 3, 0, 200, "<html>", at(1)),
        (40, 4, 0, 200, make_success_response(), at(1)),
    ]
    for _ in range(2):
        append_replies(
            history, frame(RESPONSES_SCHEMA, responses), layer.table("unreadable")
        )
    appended_df = (
        history.read()
        .filter("origin IS NOT NULL")
        .selectExpr("conv_id", "turn", "origin", "content.text", "content.statement")
    )
    error_text = "response code: 429; request-id: ; error code: ; message: Slow down."
    assert_rows_equal(
        appended_df,
        [
            (1, 1, "reply", ["yes", None], [None, "SELECT 1"]),
            (2, 1, "error", [error_text], [None]),
        ],
    )
    assert_rows_equal(
        layer.read("unreadable").select("response_id", "body"), [(31, "<html>")]
    )


def test_statements_are_cached_and_only_errors_are_retried(
    spark, new_layer, frame, monkeypatch
):
    data_layer = new_layer("data")
    data_layer.table("t").replace(frame("a int, b int", [(1, 2), (3, 4)]))
    runner = SqlRunner(spark).expose(data_layer)
    run_calls = []
    monkeypatch.setattr(
        runner,
        "run",
        lambda text, into: run_calls.append(text)
        or SqlRunner.run(runner, text, into=into),
    )
    statements = [
        "SELECT * FROM t",
        "SELECT a FROM t",
        "SELECT c FROM t",
        "DELETE FROM t",
    ]
    body = make_success_response(
        item("text", "see"), *(item("sql", text) for text in statements), item("sql")
    )
    responses_df = frame(
        RESPONSES_SCHEMA, [(i, i, 0, 200, body, at(0)) for i in (1, 2, 2)]
    )
    cache = ResultCache(new_layer("cache"), runner)

    for _ in range(2):
        answers_df = answer_responses(responses_df, cache)
        expected = [
            (1, "rows", 2, True),
            (2, "rows", 2, False),
            (3, "error", None, False),
            (4, "refused", None, False),
        ]
        assert_rows_equal(
            answers_df.select("item_index", "outcome", "row_count", "chartable"),
            expected * 2,
        )
    assert sorted(run_calls) == sorted([*statements, "SELECT c FROM t"])
    assert_rows_equal(
        cache.result(answers_df.filter("chartable").first().statement_id).read(),
        [(1, 2), (3, 4)],
    )


def test_answer_row_and_column_counts_match_duckdb(spark, data_dir):
    conn = connect_duckdb(data_dir)
    bodies = dict(
        conn.execute("SELECT response_id, content FROM analyst_responses").fetchall()
    )
    answers = {
        (
            json.loads(bodies[row.response_id])["message"]["content"][row.item_index][
                "statement"
            ],
            *row[4:7],
        )
        for row in analyst_answer_run(spark, data_dir).collect()
    }
    assert len(answers) == len({statement for statement, *_ in answers})
    assert {outcome for _, outcome, *_ in answers} == {
        "rows",
        "empty",
        "error",
        "refused",
    }
    for statement, outcome, row_count, column_count in answers:
        if outcome in ("rows", "empty"):
            result = conn.execute(statement)
            assert (column_count, row_count) == (
                len(result.description),
                len(result.fetchall()),
            )


def test_request_payloads_round_trip_to_source_conversations(spark, data_dir):
    turns_by_conv_id = {}
    for row in spark.read.parquet(f"{data_dir}/chat_messages.parquet").collect():
        turns_by_conv_id.setdefault(row.conv_id, {})[row.turn] = row.asDict(
            recursive=True
        )
    requests = conversation_assemble(spark, data_dir).collect()
    assert len(requests) == len(turns_by_conv_id)
    for row in requests:
        turns = [entry for _, entry in sorted(turns_by_conv_id[row.conv_id].items())]
        model = next(
            (
                entry["semantic_model"]
                for entry in reversed(turns)
                if entry["semantic_model"]
            ),
            None,
        )
        expected_messages = [
            {name: entry[name] for name in ("role", "content", "request_id")}
            for entry in turns
        ]
        assert json.loads(row.request) == drop_null_fields(
            {
                "messages": expected_messages,
                "semantic_model_file": model and f"@{model}",
            }
        )
        assert row[1:4] == (
            len(turns),
            ",".join(entry["role"] for entry in turns),
            model and model.split("/")[-1],
        )


def test_request_payload_is_independent_of_page_size(frame):
    messages_df = frame(
        MESSAGES_SCHEMA,
        [message(1, turn, f'say "{turn}"') for turn in (9, 0, 1, 1, 4, 5)]
        + [message(1, 10, None)],
    )
    assert_rows_equal(
        conversations.build_request_payloads(messages_df, turns_per_page=2),
        conversations.build_request_payloads(messages_df),
    )


def test_explode_content_items_handles_null_empty_and_unknown_items(frame):
    items = [
        None,
        item("chart", "x"),
        item("text"),
        item("suggestions", ["a", None, "a"]),
        item("suggestions", []),
    ]
    exploded_df = conversations.explode_content_items(
        frame(
            MESSAGES_SCHEMA,
            [message(1, 0, items), message(1, 1, None), message(1, 2, [])],
        )
    )
    assert_rows_equal(
        exploded_df.select("item_index", "suggestion_index", "item_value"),
        [(2, 0, None), (3, 0, "a"), (3, 1, None), (3, 2, "a")],
    )


@pytest.mark.parametrize(
    ("question", "chart"),
    [
        ("Spread of POWER over  time?", ("line", "ts", "power")),
        (
            "power, power and humidity: any relationship or spread",
            ("scatter", "power", "humidity"),
        ),
        ("variation as a percentage", ("histogram", None, "count")),
        ("breakdown of defects", ("pie", "machine_type", "defects")),
        ("overtime over the time", ("bar", "machine_type", None)),
    ],
)
def test_chart_rules_apply_in_order(frame, question, chart):
    assert_rows_equal(
        rules.recommend_charts(frame("question string", [(question,)])),
        [(question, *chart)],
    )


def test_chart_selection_requires_keyword_and_compatible_columns(
    spark, new_layer, frame
):
    data_layer = new_layer("data")
    schema = "machine_id int, kind string, a double, ts timestamp_ntz, b int"
    data_layer.table("t").replace(frame(schema, [(1, "k", 1.0, at(0), 2)]))
    cases = [
        ("Breakdown and TREND", "*", ("line", "ts", "a")),
        (
            "a trend, or else a breakdown",
            "machine_id, kind, b",
            ("pie", "machine_id", "b"),
        ),
        ("any relationship or spread?", "*", ("scatter", "a", "b")),
        ("any relationship or spread?", "ts, b", ("histogram", "b", None)),
        (
            "widespread\n Inferred question: distribution",
            "b, kind",
            ("bar", "kind", "b"),
        ),
        (None, "b, a", ("scatter", "b", "a")),
        ("percentage", "a", ("none", None, None)),
        ("over time", "machine_id, ts", ("none", None, None)),
    ]
    statements = [f"SELECT {columns} FROM t" for _, columns, _ in cases] + [
        "FROM t",
        "SELECT a FROM t WHERE b < 0",
    ]
    responses_df = frame(
        RESPONSES_SCHEMA,
        [
            (n, n, 0, 200, make_success_response(item("sql", sql)), at(0))
            for n, sql in enumerate(statements)
        ],
    )
    messages_df = frame(
        MESSAGES_SCHEMA,
        [message(n, 0, question) for n, (question, *_) in enumerate(cases) if question]
        * 2,
    )
    cache = ResultCache(new_layer("cache"), SqlRunner(spark).expose(data_layer))
    choices_df = choose_charts(
        answer_responses(responses_df, cache), messages_df, cache
    )
    expected = [(response_id, *chart) for response_id, (*_, chart) in enumerate(cases)]
    assert_rows_equal(
        choices_df.select("response_id", "chart_type", "x_column", "y_column"), expected
    )


def test_insights_summarize_full_result(frame):
    rising_df = frame(
        "ts timestamp_ntz, mean_temperature double",
        [(at(i), 20.0 + i) for i in range(5)] + [(None, 99.0)],
    )
    assert describe_result(rising_df, "line") == [
        (
            *("mean_temperature", "Time", "Mean temperature (°C)"),
            "Mean temperature (°C): the highest value is 24 (Time: 2024-12-01 04:00:00).\n"
            "Mean temperature (°C): the lowest value is 20 (Time: 2024-12-01 00:00:00).\n"
            "The average over 5 points is 22, leaving out 1 without a usable value.\n"
            "The values rise strongly over time (r = 1.00).",
        )
    ]
    assert (
        "2 of them are distinct"
        in describe_result(frame("kind string", [("a",)] * 3 + [(None,)]), "none")[0][
            -1
        ]
    )
    assert (
        "nothing to draw"
        in describe_result(frame("x double, y double", [(None, 1.0)]), "scatter")[0][-1]
    )


def test_only_additive_measures_get_totals_and_shares(frame):
    raw_df = frame(
        "kind string, temperature double, defects int",
        [("a", 10.0, 1), ("a", 30.0, 2), ("b", 5.0, 1)],
    )
    temperature_text, defects_text = (
        entry[-1] for entry in describe_result(raw_df, "pie")
    )
    assert (
        temperature_text.startswith(
            "Average of temperature (°C): the highest value is 20 (Kind: a)."
        )
        and "%" not in temperature_text
    )
    assert (
        defects_text.startswith("Total of defects: the highest value is 3 (Kind: a).")
        and "75% of the total" in defects_text
    )
    expected = [("temperature", "a", 20.0, None), ("temperature", "b", 5.0, None)]
    expected += [("defects", "a", 3.0, 0.75), ("defects", "b", 1.0, 0.25)]
    assert_rows_equal(
        compute_chart_points(Plot(raw_df, "pie")).select("measure", "x", "y", "share"),
        expected,
    )

    aggregated_df = frame(
        "kind string, defects double, total_temperature double",
        [("a", 1.5, 40.0), ("b", 1.0, 5.0)],
    )
    statement = "SELECT kind, AVG(defects) AS defects, SUM(temperature) AS total_temperature FROM t GROUP BY 1"
    assert not any(
        "of the total" in entry[-1]
        for entry in describe_result(aggregated_df, "bar", statement)
    )


def test_line_chart_keeps_all_series_and_measures_and_downsamples_by_span_and_width(
    frame,
):
    rows = [
        (at(hour), kind, float(hour % 7), float(-hour))
        for hour in range(600)
        for kind in ("a", None)
    ]
    result_df = frame(
        "ts timestamp_ntz, kind string, power double, pressure double", rows
    )
    expected_counts = [
        (measure, series, 600)
        for measure in ("power", "pressure")
        for series in ("a", "(none)")
    ]
    assert_rows_equal(
        compute_chart_points(Plot(result_df, "line"))
        .groupBy("measure", "series")
        .count(),
        expected_counts,
    )
    assert (
        compute_chart_points(
            Plot(result_df.filter("ts < '2024-12-02'"), "line")
        ).count()
        == 4 * 24
    )
    assert (
        compute_chart_points(Plot(result_df, "line"), width=10)
        .filter("measure = 'pressure' AND series = 'a'")
        .count()
        == 20
    )
    assert (
        "of all series together fall strongly"
        in describe_result(result_df, "line")[1][-1]
    )


@pytest.fixture(scope="module")
def chosen_charts(spark, data_dir) -> dict[tuple, str]:
    return {
        row[:2]: row.chart_type for row in answer_chart_spec(spark, data_dir).collect()
    }


def test_non_empty_answers_get_three_or_four_chart_insights(
    spark, data_dir, chosen_charts
):
    insight_rows = chart_insights(spark, data_dir).collect()
    assert set(chosen_charts.values()) == {
        "line",
        "scatter",
        "histogram",
        "pie",
        "bar",
        "none",
    }
    assert {row[:2]: row.chart_type for row in insight_rows} == chosen_charts
    assert all(
        row.x_label and row.y_label and len(row.insights.splitlines()) in (3, 4)
        for row in insight_rows
    )


def test_answer_charts_preserve_min_max_totals_and_counts(
    spark, data_dir, chosen_charts
):
    points_by_chart = {}
    conn = connect_duckdb(data_dir)
    for point in answer_charts(spark, data_dir).collect():
        points_by_chart.setdefault(point[:4], []).append(point)
    bodies = dict(
        conn.execute("SELECT response_id, content FROM analyst_responses").fetchall()
    )
    assert {chart[:2] for chart in points_by_chart} == {
        (
            json.loads(bodies[response_id])["message"]["content"][item_index][
                "statement"
            ],
            chart_type,
        )
        for (response_id, item_index), chart_type in chosen_charts.items()
        if chart_type != "none"
    }
    for (statement, chart_type, x, y), points in points_by_chart.items():
        result_pdf = conn.execute(statement).df()
        non_null_pdf = result_pdf.dropna(subset=[x, y])
        y_values = [point.y or 0 for point in points]
        if chart_type == "line":
            assert (min(y_values), max(y_values)) == pytest.approx(
                (non_null_pdf[y].min(), non_null_pdf[y].max())
            )
        elif chart_type in ("bar", "pie"):
            assert sum(y_values) == pytest.approx(result_pdf[y].sum())
        else:
            assert sum(point.rows for point in points) == len(non_null_pdf)
