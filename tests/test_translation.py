"""Tests for question rewriting and SQL translation. All chat turns are synthetic."""

import pytest

from tests.support import assert_rows_equal, at, connect_duckdb, message
from tierforge.assistant.semantics import FACTORY_MODEL
from tierforge.assistant.standalone import build_standalone_queries
from tierforge.assistant.translation import simplify_questions, translate_conversations
from tierforge.queries.conversations import (
    QUESTION_SPLIT_SQL,
    history_summarize,
    question_simplify,
)
from tierforge.queries.questions import question_to_sql
from tierforge.sources.schemas import MESSAGES_SCHEMA

READINGS = """
    machine_id bigint, ts timestamp_ntz, machine_type string, product_type string, status string, temperature double,
    power_usage double, units_produced bigint"""


def test_rewrites_questions_using_table_vocabulary(frame):
    expected = {
        "Hi, vibation TREND on the kiln? 🙏": "Show the average vibration per day where machine type is Kiln.",
        "hourly defects and thepressure": "Show the total defects detected and average pressure per hour.",
        "List the 7 machines with the lowest power": "List the 7 machines with the lowest average power usage.",
        "What's the spread of humidity per product type?": "Show the distribution of humidity for each product type.",
        "Compare scrap on the mill and the press": "Show the total defects detected for each machine type "
        "where machine type is Mill or Press.",
        "Maximum heat except for the kiln": "Show the maximum temperature where machine type is not Kiln.",
        "Total power last month": "Show the total power usage last month.",
        "How many readings had heat above 80?": "Show the number of readings where temperature is above 80.",
        "Where shall we have lunch?": "Suggest questions about the readings.",
        "Email the power data to the shift lead": "Suggest questions about power usage.",
    }
    messages = frame(
        MESSAGES_SCHEMA,
        [message(conv_id, 0, question) for conv_id, question in enumerate(expected)],
    )
    assert_rows_equal(
        simplify_questions(messages).select("question", "simplified"), expected.items()
    )


def test_reports_unsupported_filters_as_ignored(frame):
    messages = frame(
        MESSAGES_SCHEMA,
        [message(1, 0, "The 3 machines with most power on line 37 since fault E2807")],
    )
    assert simplify_questions(messages).first().ignored == "line 37 since fault e2807"


def test_follow_ups_inherit_context_from_previous_question(frame):
    turns = [
        "Hourly power of the mill",
        "Here it is.",
        "and yesterday?",
        None,
        "Any correlation with defects?",
    ]
    simplified = simplify_questions(
        frame(
            MESSAGES_SCHEMA, [message(1, turn, text) for turn, text in enumerate(turns)]
        )
    )
    assert_rows_equal(
        simplified.filter("turn > 0").select("turn", "simplified"),
        [
            (
                2,
                "Show the average power usage per hour yesterday where machine type is Mill.",
            ),
            (4, "Show the correlation between defects detected and power usage."),
        ],
    )


def test_generated_sql_returns_expected_rows(spark, frame):
    readings = frame(
        READINGS,
        [
            (1, at(3), "O'Neil lathe", "Widget A", "Operational", 10.0, 1.0, 30),
            (1, at(12), "O'Neil lathe", "Widget B", "Operational", 20.0, 2.0, 10),
            (2, at(36), "Drill", "Widget A", "Operational", 60.0, 6.0, 60),
            (2, at(37), "Drill", None, "Offline", float("nan"), None, None),
        ],
    )
    expected = {
        "Daily temperature of the O'Neil lathe": [(15.0,)],
        "Which machine made the most widget A?": [(2, 60)],
        "What percentage of units comes from each machine type?": [
            ("O'Neil lathe", 0.4),
            ("Drill", 0.6),
        ],
        "What share of units falls on the night shift?": [(0.3,)],
        "power versus temperature": [(1.0, 3)],
        "temperature per machine type yesterday'; --": [("Drill", 60.0)],
    }
    unanswerable = [
        "Lunch at the drill?",
        "temperature yesterday'; DROP TABLE readings; --",
        "Stop the drill",
    ]
    questions = enumerate([*expected, *unanswerable])
    messages = frame(
        MESSAGES_SCHEMA,
        [message(conv_id, 0, text, hours=50) for conv_id, text in questions],
    )
    replies = {
        row.question: row
        for row in translate_conversations(messages, readings).collect()
    }
    for question, rows in expected.items():
        answer = spark.sql(
            replies[question].statement.replace(FACTORY_MODEL.table, "{table}"),
            table=readings,
        )
        assert_rows_equal(answer.drop("day_start"), rows)
    assert {replies[question].reply_type for question in unanswerable} == {
        "suggestions"
    }

    suggestions = replies["Lunch at the drill?"].suggestions.splitlines()
    follow_ups = frame(
        MESSAGES_SCHEMA,
        [message(conv_id, 0, text) for conv_id, text in enumerate(suggestions)],
    )
    assert [
        row.reply_type
        for row in translate_conversations(follow_ups, readings).collect()
    ] == ["sql"] * 3


def test_generated_aggregates_and_filters_match_reference_sql(spark, frame, data_dir):
    expected = {
        "What was the maximum temperature of the kiln?": "max(temperature) FROM t WHERE machine_type = 'Kiln'",
        "Average temperature for all machine types except the kiln": """avg(temperature) FROM t
            WHERE machine_type <> 'Kiln'""",
        "Total power usage last month": "sum(power_usage) FROM t WHERE month(ts) = 12",
        "Average defects per machine type": """machine_type, avg(defects_detected) FROM t
            WHERE machine_type IS NOT NULL GROUP BY 1""",
        "How many readings had temperature above 80?": "count(*) FROM t WHERE temperature > 80",
        "Which 5 machines have the highest vibration?": """machine_id, avg(vibration) FROM t WHERE machine_id > 0
            GROUP BY 1 ORDER BY 2 DESC LIMIT 5""",
    }
    conn = connect_duckdb(data_dir)
    january_hours = 24 * 40
    sensor_columns = "temperature", "vibration", "power_usage"
    finite_exprs = ", ".join(
        f"if(isfinite({name}), {name}, NULL) AS {name}" for name in sensor_columns
    )
    conn.execute(
        f"CREATE VIEW t AS SELECT * REPLACE ({finite_exprs}) FROM raw_readings"
    )
    messages = frame(
        MESSAGES_SCHEMA,
        [message(i, 0, text, hours=january_hours) for i, text in enumerate(expected)],
    )
    for reply in translate_conversations(
        messages, spark.read.parquet(f"{data_dir}/raw_readings.parquet")
    ).collect():
        assert reply.ignored is None
        reference_sql = f"SELECT {expected[reply.question]}"
        assert_rows_equal(
            conn.execute(reply.statement).fetchall(),
            conn.execute(reference_sql).fetchall(),
        )


def test_every_conversation_gets_valid_sql_or_suggestions(spark, data_dir):
    replies = question_to_sql(spark, data_dir).collect()
    conn = connect_duckdb(data_dir)
    assert [(len(replies),)] == conn.execute(
        "SELECT count(DISTINCT conv_id) FROM chat_messages WHERE role = 'user'"
    ).fetchall()
    assert all((row.statement is None) != (row.suggestions is None) for row in replies)
    for statement in {row.statement for row in replies} - {None}:
        conn.execute(statement)


def test_rewritten_questions_match_measures_in_stored_rewrites(spark, data_dir):
    """The query never reads the stored rewrites, so they serve as held-out labels."""
    simplified = {
        (row.conv_id, row.turn): row.simplified
        for row in question_simplify(spark, data_dir).collect()
    }
    matches = [
        measure.word in simplified[conv_id, turn]
        for conv_id, turn, _, inferred, _ in connect_duckdb(data_dir)
        .execute(QUESTION_SPLIT_SQL)
        .fetchall()
        for measure in FACTORY_MODEL.measures
        if measure.word in (inferred or "")
    ]
    assert len(matches) > 500 and sum(matches) / len(matches) == pytest.approx(
        1, abs=0.03
    )


def test_standalone_query_includes_recent_topic(frame):
    turns = [
        "What about humidity?",
        *["ok"] * 5,
        "Fault E2807 on the kiln, line 4",
        "I'd check vibration.",
        "And what's next?",
    ]
    rows = [message(1, turn, text) for turn, text in enumerate(turns)] + [
        message(2, 0, None)
    ]
    queries = {
        (row.conv_id, row.turn): row
        for row in build_standalone_queries(frame(MESSAGES_SCHEMA, rows)).collect()
    }
    assert (
        queries[1, 8].search_query
        == "And whats next? (about vibration kiln e2807 fault line)"
    )
    assert (queries[1, 0].search_query, queries[2, 0].search_query) == (
        "What about humidity?",
        "",
    )


def test_every_question_gets_one_standalone_query(spark, data_dir):
    questions = (
        connect_duckdb(data_dir)
        .execute(f"SELECT conv_id, turn FROM ({QUESTION_SPLIT_SQL})")
        .fetchall()
    )
    assert_rows_equal(
        history_summarize(spark, data_dir).select("conv_id", "turn"), questions
    )
