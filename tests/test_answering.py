"""Tests for semantic models and question answering. All models and chat turns are synthetic."""

import math
import re
from collections import defaultdict
from datetime import timedelta

import pytest

from tests.support import assert_rows_equal, at, connect_duckdb, message
from tierforge import Layer
from tierforge.assistant.answering import answer_questions, with_figures
from tierforge.assistant.answers import ResultCache
from tierforge.assistant.model_entries import (
    BROKEN_ENTRIES,
    VOCABULARY,
    load_semantic_models,
    profile_entries,
)
from tierforge.assistant.translation import translate
from tierforge.plans.sql import SqlRunner
from tierforge.queries.questions import SEMANTIC_MODEL_LOAD_SQL, question_answer
from tierforge.sources.schemas import MESSAGES_SCHEMA

QUESTIONS_SCHEMA = "conv_id bigint, turn bigint, question string, semantic_model string, sent_at timestamp_ntz"
MODELS_SCHEMA = """
    model_path string, entry_name string, kind string, table_name string, column_name string,
    default_aggregate string, synonyms array<string>, sample_values array<string>"""

ENTRIES = [
    ("heat", "measure", " READINGS", "Heat ", "max", ["Warmth", "load", None], None),
    ("units", "measure", "readings", "units", "sum", [" LOAD"], None),
    ("serials", "measure", "readings", "serial", "sum", None, None),
    ("readings", "measure", "readings", None, "count", None, None),
    (
        "kind",
        "dimension",
        "readings",
        "kind",
        None,
        ["kinds"],
        ["Kiln", "Mill", "Lathe", "Lathe", None],
    ),
    ("machine", "dimension", "readings", "machine_id", None, ["machines"], None),
    ("day", "time", "readings", "ts", None, ["daily"], None),
    ("line", "dimension", "lines", "line_no", None, ["lines"], None),
    ("faults", "measure", "faults", None, "count", None, None),
    ("fault code", "dimension", "faults", "code", None, None, None),
    ("crew", "dimension", "roster", "crew", None, None, None),
    ("speed", "measure", "readings", "speed", "avg", None, None),
    ("grade", "measure", "readings", "kind", "avg", None, None),
]


@pytest.fixture(scope="module")
def plant(spark, frame, tmp_path_factory) -> Layer:
    layer = Layer(spark, str(tmp_path_factory.mktemp("plant")))
    readings = [
        (9, at(1), "Kiln", 10.0, 5),
        (9, at(1), "Kiln", 10.0, 5),
        (10, at(25), "Mill", 40.0, 10),
        (10, at(26), "Mill", math.nan, None),
        (11, None, "Press", math.inf, 1),
        (None, at(26), None, 20.0, 2),
    ]
    schema = (
        "machine_id bigint, ts timestamp_ntz, kind string, heat double, units bigint"
    )
    layer.table("readings").replace(
        frame(schema, readings).selectExpr("*", f"{2**62} AS serial")
    )
    layer.table("lines").replace(
        frame("machine_id bigint, line_no int", [(9, 1), (10, 2), (11, None)])
    )
    layer.table("faults").replace(
        frame("machine_id bigint, code string", [(9, "E1"), (9, "E1"), (10, "E2")])
    )
    return layer


@pytest.fixture(scope="module")
def checked(plant, frame):
    models = frame(
        MODELS_SCHEMA,
        [("m", *entry) for entry in ENTRIES * 2] + [("other", *ENTRIES[0])],
    )
    tables = {name: plant.read(name) for name in ("readings", "lines", "faults")}
    return profile_entries(
        load_semantic_models(
            models.selectExpr("*", "string(NULL) AS unit"), tables, plant
        ),
        tables,
    )


@pytest.fixture
def answer(spark, frame, plant, checked, layer):
    cache = ResultCache(layer, SqlRunner(spark).expose(plant))

    def answer_rows(rows: list[tuple]):
        history = layer.table("history").create(MESSAGES_SCHEMA)
        answers = answer_questions(
            frame(QUESTIONS_SCHEMA, rows), plant.read(VOCABULARY), cache, history
        )
        return with_figures(answers, cache, layer.table("figures"))

    return answer_rows


def test_entries_are_validated_profiled_and_published_or_quarantined(plant, checked):
    profiles = checked.filter(
        "model_path = 'other' OR entry_name IN ('heat', 'readings', 'kind', 'grade')"
    )
    assert_rows_equal(
        profiles.select(
            "model_path",
            "entry_name",
            "is_ambiguous",
            "filled_rows",
            "stale_values",
            "unlisted_values",
        ),
        [
            ("m", "heat", True, 5, None, None),
            ("other", "heat", False, 5, None, None),
            ("m", "readings", False, 6, None, None),
            ("m", "kind", False, 5, 1, 1),
            ("m", "grade", False, None, None, None),
        ],
    )
    invalid_entries = [
        ("crew", "no_table"),
        ("speed", "no_column"),
        ("grade", "wrong_type"),
    ]
    assert_rows_equal(
        plant.read(BROKEN_ENTRIES).select("entry_name", "reason"), invalid_entries
    )
    assert plant.read(VOCABULARY).count() == len(ENTRIES) - len(invalid_entries) + 1


def test_questions_and_follow_ups_return_expected_results(answer):
    conversations = [
        {
            "Show WARMTH": {None: 40},
            "and the mean?": {None: 20},
            "Hi, now per kind": {"Kiln": 10, "Mill": 40},
        },
        {
            "Total units of the kiln": {None: 10},
            "Same for the mill and the kiln": {None: 20},
            "Units": {None: 23},
        },
        {
            "Units per crew": "suggestions",
            "Now per line": {"1": 10, "2": 10},
            "Only yesterday": {"2": 10},
        },
        {"Average speed": "suggestions", "Now per kind": "suggestions"},
        {
            "Units per day": {"2024-12-01": 10, "2024-12-02": 12},
            "Now per kind except mill": {"Kiln": 10, "Press": 1},
        },
        {"Which machine has the most units?": {"9": 10}},
        {"Which two kinds have the fewest units": {"Press": 1, "Kiln": 10}},
        {
            "How many readings had heat at least 20?": {None: 2},
            "And the maximum?": "suggestions",
        },
        {"Lowest heat where units is between 6 and 10": {None: 40}},
        {"Units from 2024-12-02 through 2024-12-09": {None: 12}},
        {
            "How many readings last month": {None: 0},
            "Heat last month": {None: None},
            "Now per kind": "empty",
        },
        {
            "How many faults had fault code e1?": {None: 2},
            "Faults per kind": {"Kiln": 2, "Mill": 1},
        },
        {
            "Faults on line 2": {None: 1},
            "Faults of machine 9": {None: 2},
            "Faults yesterday": "suggestions",
        },
        {
            "Total load": "suggestions",
            "Median heat": "suggestions",
            "Heat on 2024-13-45": "suggestions",
        },
        {
            "Units where heat above 30 or units below 2": "suggestions",
            "Delete the readings": "suggestions",
        },
        {None: "suggestions", "Now per kind": "suggestions", "Total serials": "error"},
    ]
    rows, expected = [], []
    for conv_id, conversation in enumerate(conversations):
        for index, (question, result) in enumerate(conversation.items()):
            rows.append((conv_id, 2 * index, question, "m", at(50)))
            if isinstance(result, str):
                expected.append((conv_id, 2 * index, question, result, None, None))
            else:
                as_floats = {
                    group: None if value is None else float(value)
                    for group, value in result.items()
                }
                expected += [
                    (conv_id, 2 * index, question, "rows", *entry)
                    for entry in as_floats.items()
                ]
    assert_rows_equal(
        answer(rows * 2).select(
            "conv_id", "turn", "question", "outcome", "group_label", "figure"
        ),
        expected,
    )


def test_questions_and_replies_are_appended_to_history_exactly_once(
    answer, frame, layer
):
    layer.table("history").append(
        frame(MESSAGES_SCHEMA, [message(3, 1, "already stored")])
    )
    batch = [
        (1, 0, "Total units", "m", at(0)),
        (2, 0, "Total units", "unknown", at(0)),
        (3, 0, "Heat", "m", at(0)),
    ]
    for _ in range(2):
        answer(batch)
        assert layer.table("history").load_count() == 3
    assert_rows_equal(
        answer([(1, 2, "Only for the mill", "m", at(1))]).select("figure"), [(10.0,)]
    )
    expected = [(1, turn, "user", ["text"]) for turn in (0, 2)]
    expected += [(1, turn, "analyst", ["text", "sql"]) for turn in (1, 3)]
    expected += [(2, 0, "user", ["text"]), (2, 1, "analyst", ["text", "suggestions"])]
    expected += [(3, 0, "user", ["text"]), (3, 1, "analyst", ["text"])]
    assert_rows_equal(
        layer.read("history").select("conv_id", "turn", "role", "content.type"),
        expected,
    )


def test_long_follow_up_chain_preserves_context(frame, plant, checked, small_slices):
    texts = ["Minimum heat of the kiln", *["Now per kind", "Now per line"] * 150]
    questions = frame(
        QUESTIONS_SCHEMA,
        [(1, turn, text, "m", at(0)) for turn, text in enumerate(texts)],
    )
    translated = translate(
        questions.withColumnRenamed("semantic_model", "model_path"),
        plant.read(VOCABULARY),
    )
    last_turn = translated.filter("turn = 300").first()
    assert (
        last_turn.interpretation
        == "Show the minimum heat for each line where kind is Kiln."
    )


class ReferenceTranslator:
    """Translate the stored questions to SQL by matching their few sentence templates with regular expressions."""

    FUNCTIONS = {
        "average": "avg",
        "mean": "avg",
        "total": "sum",
        "maximum": "max",
        "minimum": "min",
    }
    SIGNS = {"above": ">", "below": "<", "at least": ">=", "at most": "<="}

    def __init__(self, entries: list[tuple]):
        self.words = {
            phrase.lower(): (
                kind,
                table.strip().lower(),
                column and column.strip(),
                default_agg,
            )
            for name, kind, table, column, default_agg, synonyms, _ in entries
            for phrase in filter(None, [name, *(synonyms or [])])
        }
        self.values = {
            v.lower(): (entry[3], v) for entry in entries for v in entry[6] or [] if v
        }
        kinds = "measure", "dimension"
        measure, group = (
            "|".join(word for word, entry in self.words.items() if entry[0] == kind)
            for kind in kinds
        )
        value = "|".join(self.values)
        function = f"(?P<function>{'|'.join(self.FUNCTIONS)})"
        self.form = re.compile(
            rf"(which (?P<top>\d+) (?P<ranked>{group}) have the (?P<end>most|highest|lowest) "
            "|show |what was the |how many )?"
            rf"({function} )?(?P<measure>{measure})( were raised)?( (per|by) (?P<group>{group}|day))?"
            rf"( (where|had) (?P<bounded>{measure})( is)? (?P<sign>{'|'.join(self.SIGNS)}) (?P<bound>[\d.]+))?"
            rf"( (with status|of the|for the|for|(?P<negated>for all machine types except the)) (?P<value>{value})"
            rf"( and (?P<second>{value}) parts)?)?( had fault code (?P<code>e\d+))?( on line (?P<line>\d+))?"
            r"( (on|from) (?P<first>[\d-]+)( through (?P<last>[\d-]+))?| (?P<relative>yesterday|last month))?"
        )
        self.follow_up = re.compile(
            rf"now per (?P<group>{group})|(same|only) for the (?P<value>{value})|and the {function}"
        )

    def parts(self, question: str | None, context: dict | None) -> dict | None:
        text = re.sub(r"^hi, |\?|( please| 🙏)$", "", (question or "").strip().lower())
        if follow_up_match := self.follow_up.fullmatch(text):
            return context and context | {
                name: part for name, part in follow_up_match.groupdict().items() if part
            }
        return (
            match.groupdict() if text and (match := self.form.fullmatch(text)) else None
        )

    def sql(self, parts: dict | None, today) -> str | None:
        if not parts or (parts["line"] and "line" not in self.words):
            return None
        _, table, column, default_agg = self.words[parts["measure"]]
        day = f"{'ts' if table == 'raw_readings' else 'raised_at'}::DATE"
        dimension = parts["group"] or parts["ranked"]
        group = (
            day
            if dimension == "day"
            else self.words[dimension][2] if dimension else "NULL"
        )
        where = [
            f"isfinite({column or 0})",
            f"{group} IS NOT NULL" if dimension else "true",
        ]
        if parts["bounded"]:
            filter_col = self.words[parts["bounded"]][2]
            where.append(
                f"isfinite({filter_col}) AND {filter_col} {self.SIGNS[parts['sign']]} {parts['bound']}"
            )
        if parts["value"]:
            canonical_values = [
                self.values[value][1]
                for value in (parts["value"], parts["second"])
                if value
            ]
            where.append(
                f"{self.values[parts['value']][0]} {'NOT' if parts['negated'] else ''} IN {canonical_values}"
            )
        where += [f"fault_code = upper('{parts['code']}')"] if parts["code"] else []
        where += [f"line_no = {parts['line']}"] if parts["line"] else []
        where += (
            [
                f"{day} BETWEEN '{parts['first']}' AND '{parts['last'] or parts['first']}'"
            ]
            if parts["first"]
            else []
        )
        if parts["relative"] == "yesterday":
            where.append(f"{day} = '{today - timedelta(1)}'")
        elif parts["relative"]:
            where.append(f"date_diff('month', {day}, DATE '{today}') = 1")
        group_by = f"GROUP BY {group}" if dimension else ""
        top_n = (
            f"ORDER BY 2 {'ASC' if parts['end'] == 'lowest' else 'DESC'}, {group} LIMIT {parts['top']}"
            if parts["top"]
            else ""
        )
        return f"""SELECT {group}::VARCHAR, {self.FUNCTIONS.get(parts["function"], default_agg)}({column or "*"})::DOUBLE
            FROM {table} LEFT JOIN machine_lines USING (machine_id) WHERE {" AND ".join(where)} {group_by} {top_n}"""


def test_answers_to_stored_questions_match_reference_translator(spark, data_dir):
    connection = connect_duckdb(data_dir)
    entries = defaultdict(list)
    for path, *entry in connection.execute(
        f"""SELECT DISTINCT m.* EXCLUDE (unit) FROM semantic_models m
            JOIN ({SEMANTIC_MODEL_LOAD_SQL}) USING (model_path, entry_name) WHERE status = 'ok'"""
    ).fetchall():
        entries[path].append(entry)
    translators, expected, contexts = (
        {path: ReferenceTranslator(rows) for path, rows in entries.items()},
        [],
        {},
    )
    questions = connection.execute(
        "SELECT DISTINCT * FROM new_questions ORDER BY 1, 2"
    ).fetchall()
    for conv_id, turn, question, path, sent_at in questions:
        contexts[conv_id] = path in translators and translators[path].parts(
            question, contexts.get(conv_id)
        )
        statement = path in translators and translators[path].sql(
            contexts[conv_id], sent_at.date()
        )
        result_rows = (
            [("rows", *row) for row in connection.execute(statement).fetchall()]
            if statement
            else []
        )
        fallback_row = "empty" if statement else "suggestions", None, None
        expected += [(conv_id, turn, *row) for row in result_rows or [fallback_row]]
    assert {row[2] for row in expected} >= {"rows", "suggestions"}
    assert_rows_equal(question_answer(spark, data_dir), expected)
