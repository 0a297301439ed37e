import pytest

from tests.support import assert_rows_equal
from tierforge import Layer
from tierforge.plans.sql import SqlRunner

ROWS = [(1, "O'Hara"), (2, "drop; it")]


@pytest.fixture(scope="module")
def people(spark, frame, tmp_path_factory):
    layer = Layer(spark, str(tmp_path_factory.mktemp("people")))
    for name in ("people", "hidden"):
        layer.table(name).replace(frame("id int, name string", ROWS))
    frame("id int", [(1,)]).write.saveAsTable("in_the_catalog")
    return layer


@pytest.fixture(scope="module")
def runner(spark, people):
    return SqlRunner(spark).expose(people, ["people"])


@pytest.mark.parametrize(
    ("text", "outcome"),
    [
        ("select * from PEOPLE where name = 'drop; it'", "rows"),
        (
            "\n WITH p AS (SELECT * FROM people) SELECT count(*) FROM p -- all\n;",
            "rows",
        ),
        ("(SELECT id FROM people) UNION ALL (SELECT 3)", "rows"),
        ("SELECT id, id, NULL, make_interval(1, 2, 3, 4), 'a b,c' FROM people", "rows"),
        ("SELECT * FROM people WHERE id < 0", "empty"),
        ("SELECT * FROM people WHERE 1 = 0", "empty"),
        ("SELECT MIN(id, FROM people", "error"),
        ("SELECT missing FROM people", "error"),
        ("SELECT 1 / (id - 2) FROM people", "error"),
        ("SELECT * FROM hidden", "error"),
        ("SELECT * FROM in_the_catalog", "error"),
        ("SELECT (SELECT max(id) FROM default.in_the_catalog) FROM people", "error"),
        ("", "refused"),
        ("DROP VIEW people", "refused"),
        ("selection", "refused"),
        ("SELECT 1; DELETE FROM people", "refused"),
        ("WITH p AS (SELECT 2) INSERT INTO in_the_catalog SELECT * FROM p", "refused"),
        (
            "WITH p AS (SELECT 2 AS id) FROM p INSERT INTO in_the_catalog SELECT id",
            "refused",
        ),
        ("SELECT reflect('java.lang.Math', 'abs', id) FROM people", "refused"),
        ("SELECT TRANSFORM (id) USING 'cat' FROM people", "refused"),
    ],
)
def test_query_returns_expected_outcome(runner, spark, text, outcome):
    result = runner.run(text)
    assert result.outcome == outcome, result.message
    assert (result.rows is None) == (outcome in ("error", "refused"))
    assert spark.table("in_the_catalog").count() == 1


def test_files_cannot_be_read_by_path(runner, people):
    [file_path, *_] = people.read("hidden").inputFiles()
    assert runner.run(f"SELECT * FROM parquet.`{file_path}`").outcome == "error"


def test_bound_parameters_prevent_sql_injection(runner):
    query = "SELECT * FROM people WHERE name = :name"
    assert_rows_equal(runner.run(query, {"name": "O'Hara"}).rows, ROWS[:1])
    assert_rows_equal(
        runner.run("SELECT id FROM people WHERE id > ?", [1]).rows, [(2,)]
    )
    for payload in ("x' OR '1'='1", "x\\' OR 1=1 --"):
        assert runner.run(query, {"name": payload}).outcome == "empty"


def test_views_do_not_leak_into_caller_session(runner, spark):
    assert not spark.catalog.tableExists("people")


def test_timeout_cancels_query_without_affecting_next_query(spark, people):
    short_timeout_runner = SqlRunner(spark, timeout=5).expose(people, ["people"])
    result = short_timeout_runner.run(
        "SELECT max(hash(id)) FROM range(1000000000000000)"
    )
    assert (result.outcome, result.message) == ("error", "cancelled after 5 seconds")
    assert (
        SqlRunner(spark, timeout=600)
        .expose(people, ["people"])
        .run("SELECT * FROM people")
        .outcome
        == "rows"
    )
