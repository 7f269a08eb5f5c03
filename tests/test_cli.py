import pytest

from tallyport import cli
from tests.builders import make_landing_line, official, make_partners, values


def test_parser_derives_options_from_job_parameters():
    arguments = (
        "extract_mirror_trade data --years 2015-2016,2020 --reporters 102,103 --force"
    )
    options = cli.build_parser().parse_args(arguments.split())
    assert (options.years, options.reporters) == ([2015, 2016, 2020], ["102", "103"])
    assert (options.force, options.rebuild_only) == (True, False)


def test_output_option_writes_result_as_parquet(spark, given, tmp_path):
    data_dir = given(
        fact_trade=[official(5), official(9, partner=3)], dim_partner=make_partners(2)
    )
    output_path = str(tmp_path / "top")
    assert (
        cli.main(["top_partners", data_dir, "--top", "1", "--output", output_path]) == 0
    )
    assert values(spark.read.parquet(output_path), "partner_name") == ["Land 3"]


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize(
    "job, column, exit_code",
    [
        ("landing_grain_conflicts", "core_and_bridge", 1),
        ("acceptance_anchors", "check_name", 0),
    ],
)
def test_failed_check_sets_exit_code(given, capsys, job, column, exit_code):
    data_dir = given(
        trade_landing=[make_landing_line(), make_landing_line(staging_file="bridge")]
    )
    assert cli.main([job, data_dir]) == exit_code
    assert column in capsys.readouterr().out
