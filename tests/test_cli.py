"""Test the pipeline end to end through the CLI, from an empty environment to a validated warehouse."""

import inspect
from pathlib import Path

import pytest

from orderlake.cli import main, discover_queries
from orderlake.queries.shop import create_warehouse
from orderlake.sources.database import session_database

AS_OF_ARG = "--as-of=2025-06-30T12:00:00"


@pytest.fixture
def warehouse(spark):
    return create_warehouse(spark)


@pytest.fixture
def run(tmp_path, warehouse):
    """Return a CLI runner. Options without a value default to the test database or a temp directory named after the option."""

    def fill_default_value(arg: str) -> str:
        if not arg.startswith("--") or "=" in arg:
            return arg
        return (
            f"{arg}={warehouse.database if arg == '--database' else tmp_path / arg[2:]}"
        )

    return lambda command, *extra_args: main(
        [*map(fill_default_value, command.split()), *extra_args]
    )


def test_pipeline_loads_all_generated_rows_into_warehouse(
    spark, tmp_path, warehouse, run, capsys
):
    with session_database(spark) as source:
        assert run(f"generate --tables --orders=200 {AS_OF_ARG}") == 0
        assert run("load --tables", f"--jdbc-url={source.url}") == 0
        assert run("extract --raw", f"--jdbc-url={source.url}") == 0
        assert run("manifest --raw") == 0
        assert run(f"transform --raw --clean --analytics {AS_OF_ARG}") == 0
        assert run("publish --analytics --database") == 0
        assert (
            run(
                f"validate --analytics --database {AS_OF_ARG}", f"--source={source.url}"
            )
            == 0
        )
    capsys.readouterr()
    assert (
        run(
            "sql --analytics --database",
            "SELECT concat(count(*), ' lines') FROM fact_sales",
        )
        == 0
    )
    assert "800 lines" in capsys.readouterr().out
    assert run("compact --analytics --database --rows-per-file=50") == 0
    assert run("sql --analytics --database --out", "SELECT * FROM fact_sales") == 0
    assert spark.read.parquet(str(tmp_path / "out")).count() == 800


def test_runs_builtin_query_by_name(spark, awkward_dir, tmp_path, run):
    assert run("query validate_source --out", f"--data={awkward_dir}") == 0
    assert spark.read.parquet(str(tmp_path / "out")).count() == 6
    with pytest.raises(SystemExit, match="unknown query"):
        run("query nothing --data")


def test_builtin_queries_have_docstrings_and_are_listed_in_readme():
    readme = (Path(__file__).parent.parent / "README.md").read_text("utf-8")
    for name, query in discover_queries().items():
        assert inspect.getdoc(query) and f"`{name}`" in readme, name
