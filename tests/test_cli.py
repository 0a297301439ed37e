import pytest

from tests.support import assert_rows_equal, at
from tierforge import Layer
from tierforge.cli import main


@pytest.fixture
def paths(frame, tmp_path):
    """Write a raw layer, control table and mapping, and return a function that builds CLI path options."""
    rows = [(1, "old", at(0)), (1, "new", at(800)), (2, "other", at(0))]
    frame("id int, name string, date_inserted timestamp_ntz", rows).write.parquet(
        str(tmp_path / "raw" / "raw_people")
    )
    (tmp_path / "control.csv").write_text(
        "table_name,primary_key,table_creation\nRAW_PEOPLE,ID,Y\n"
    )
    (tmp_path / "mapping.csv").write_text(
        "source_table,target_table,column_name,is_primary_key,transformation\n"
        "bronze_people,dim_person,id,TRUE,\nbronze_people,dim_person,name,FALSE,UPPER()\n"
    )
    return lambda *names: [
        f"--{name.removesuffix('.csv')}={tmp_path / name}" for name in names
    ]


def test_layers_can_be_refreshed_and_queried(spark, paths, tmp_path, capsys):
    assert (
        main(
            ["refresh", *paths("raw", "bronze", "silver", "control.csv", "mapping.csv")]
        )
        == 0
    )
    assert "dim_person" in capsys.readouterr().out

    sql_args = ["sql", f"--layer={tmp_path / 'silver'}"]
    output_path = str(tmp_path / "answer")
    assert (
        main(
            [
                *sql_args,
                "SELECT id FROM dim_person WHERE name = :name",
                "--bind",
                "name",
                "new",
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert_rows_equal(spark.read.parquet(output_path), [(1,)])
    assert main([*sql_args, "DROP TABLE dim_person"]) == 1


@pytest.mark.parametrize(
    "step", ["mirror", "sync", "sync --incremental", "backfill raw_people --key id"]
)
def test_all_bronze_load_commands_produce_same_silver_table(
    spark, paths, tmp_path, step
):
    control_args = [] if step.startswith("backfill") else paths("control.csv")
    assert main([*step.split(), *paths("raw", "bronze"), *control_args]) == 0
    assert (
        main(
            [
                "silver",
                "split",
                "--transform",
                *paths("bronze", "silver", "mapping.csv"),
            ]
        )
        == 0
    )
    assert_rows_equal(
        Layer(spark, str(tmp_path / "silver")).read("dim_person"),
        [(1, "NEW"), (2, "OTHER")],
    )


def test_sync_exits_nonzero_on_table_failure(paths, tmp_path):
    (tmp_path / "control.csv").write_text(
        "table_name,primary_key,table_creation\nRAW_PEOPLE,BADGE,Y\n"
    )
    assert main(["sync", *paths("raw", "bronze", "control.csv")]) == 1


def test_queries_can_be_listed_and_run(spark, data_dir, capsys):
    assert main(["list"]) == 0
    assert main(["query", "chart_bar", "--data", data_dir]) == 0
    stdout = capsys.readouterr().out
    assert "Units produced per product type." in stdout and "bar_position" in stdout
