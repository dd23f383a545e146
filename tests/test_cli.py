"""End-to-end CLI tests, from a CSV export to the label store."""

import pytest

from loanmart import Mart
from loanmart.cli import main
from loanmart.queries.catalog import discover_queries
from tests.rows import CSV_HEADER

EXPORT_CSV = f"""{CSV_HEADER}
L1,C1,2023-01-01,10,5,1000,100,100,0,500,2023-06-01
L1,C1,2023-01-01,10,6,1000,100,0,100,500,2023-07-01
L2,C2,2023-01-01,10,6,1000,100,100,0,400,2023-07-01
L3,C3,2023-01-01,10,6,1000,100,100,0,400,unknown
"""
MONTH_ARGS = ["--months", "2023-06-01", "2023-07-01"]


@pytest.fixture
def loanmart(spark, capsys):
    """Provide a function that runs a CLI command, asserts success and returns its stdout."""

    def run(*args) -> str:
        assert main([str(arg) for arg in args]) == 0
        return capsys.readouterr().out

    return run


@pytest.fixture
def source(tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "export.csv").write_text(EXPORT_CSV)
    return ["--source", str(tmp_path / "in" / "export.csv")]


@pytest.fixture
def mart(tmp_path):
    return ["--mart", str(tmp_path / "mart")]


def test_builds_refreshes_and_inspects_mart(loanmart, source, mart, tmp_path):
    stdout = loanmart("run", *source, *mart, *MONTH_ARGS)
    assert "gold 2023-06-01: read 1 rows, wrote 0" in stdout
    assert "1 source rows have no readable snapshot date" in stdout
    assert loanmart("resume", *source, *mart, *MONTH_ARGS).count("nothing to do") == 3
    assert loanmart("refresh", *source, *mart, *MONTH_ARGS) == "rebuilt: nothing\n"
    assert "label_bad" in loanmart("reconcile", *source, *mart, *MONTH_ARGS)
    assert "|gold|2023-07-01|2|1|" in loanmart("status", *mart, *MONTH_ARGS).replace(
        " ", ""
    )
    assert "|5|0.0|\n|6|0.5|" in loanmart("bad-rate", *mart).replace(" ", "")
    assert "|L1|C1|1|30dpd_6mob|" in loanmart("labels", *mart).replace(" ", "")
    assert (
        loanmart("export", *mart, "--to", tmp_path / "out").count("holds 2 snapshots")
        == 2
    )


def test_builds_layers_individually_with_custom_label_definition(
    loanmart, source, mart
):
    loanmart("bronze", *source, *mart, "--date", "2023-06-01")
    loanmart("silver", *mart, "--date", "2023-06-01")
    loanmart("gold", *mart, "--date", "2023-06-01", "--min-dpd", 0, "--at-mob", 5)
    assert "|L1|C1|1|0dpd_5mob|" in loanmart("labels", *mart).replace(" ", "")


def test_undeclared_columns_use_explicit_or_inferred_types(
    spark, loanmart, mart, tmp_path
):
    extras = ["late_fee,reminders,branch,code", "2,1,007,1", ",,,", "3,,8,x", ",,,"]
    lines = [f"{line},{extra}" for line, extra in zip(EXPORT_CSV.splitlines(), extras)]
    (tmp_path / "wide.csv").write_text("\n".join(lines))
    type_args = ["--types", "late_fee double, branch string"]
    loanmart("run", "--source", tmp_path / "wide.csv", *mart, *MONTH_ARGS, *type_args)
    silver_df = Mart(spark, mart[1]).silver.read().orderBy("loan_id", "mob")
    extras_df = silver_df.select(extras[0].split(","))
    assert [dtype for _, dtype in extras_df.dtypes] == [
        "double",
        "int",
        "string",
        "string",
    ]
    assert extras_df.collect() == [
        (2, 1, "007", "1"),
        (0, 0, None, None),
        (3, 0, "8", "x"),
    ]


def test_screens_and_loads_delivered_files(loanmart, source, mart, tmp_path):
    assert (
        loanmart("screen", *source, "--to", tmp_path / "out")
        == "3 rows passed, 1 quarantined\n"
    )
    stdout = loanmart("load-files", "--folder", tmp_path / "in", *mart, *MONTH_ARGS)
    assert "bronze 2023-07-01: read 2 rows, wrote 2" in stdout
    assert "0 rejected files" in stdout


@pytest.mark.parametrize(
    ("command", "status", "message"),
    [
        ("silver --date 2023-02-30", 2, "not a real day"),
        ("silver --date 2023-02-01", 1, "has no finished 2023-02-01"),
        ("run --source missing.csv --date 2023-02-01", 1, "does not exist"),
    ],
)
def test_invalid_input_exits_with_error_message(
    spark, mart, capsys, command, status, message
):
    with pytest.raises(SystemExit) as exc_info:
        main([*command.split(), *mart])
    assert exc_info.value.code == status
    assert message in capsys.readouterr().err


def test_reversed_date_range_selects_no_snapshots(loanmart, source, mart):
    args = [*source, *mart, "--months", "2023-07-01", "2023-06-01"]
    assert loanmart("run", *args).count("nothing to do") == 3
    assert "|out_of_range|3|" in loanmart("reconcile", *args).replace(" ", "")


def test_queries_and_streams_run_by_name(spark, loanmart, data_dirs, tmp_path):
    assert len(loanmart("queries").splitlines()) == len(discover_queries())
    data_args = ["--data", data_dirs["odd"]]
    loanmart("query", "label_rate_trend", *data_args, "--out", tmp_path / "trend")
    assert spark.read.parquet(str(tmp_path / "trend")).count() == 24
    assert "bad_rate" in loanmart(
        "stream", "bad-rate", *data_args, "--to", tmp_path / "curve"
    )
