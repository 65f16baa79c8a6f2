import pytest

from barsieve import UptrendScreen
from barsieve.cli import main
from barsieve.plans import screens
from tests.support import collect_sorted_rows


def test_flags_override_screen_settings(spark, sample_dir, tmp_path):
    flags = ["--as-of", "2024-04-30", "--fast-window", "20", "--low-multiple", "1.1"]
    main(["trend-screen-as-of", sample_dir, *flags, "--out", str(tmp_path / "picks")])
    settings = UptrendScreen(fast_window=20, low_multiple=1.1)
    expected_df = screens.trend_screen_as_of(
        spark, sample_dir, as_of="2024-04-30", settings=settings
    )
    assert (
        collect_sorted_rows(spark.read.parquet(str(tmp_path / "picks")))
        == collect_sorted_rows(expected_df)
        != []
    )


def test_parses_list_arguments_as_json(spark, sample_dir, capsys):
    main(["sma-factor", sample_dir, "--windows", "[5, 7]", "--show", "1"])
    assert "sma7" in capsys.readouterr().out


def test_help_lists_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "catch-up-and-screen" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (
            ["load-session", "data", "--store-dir", "store", "--day", "2024/06/04"],
            "yyyy-MM-dd",
        ),
        (["load-session", "data", "--store-dir", "store"], "required: --day"),
        (["catch-up", "data"], "required: --store-dir"),
        (["trend-screen", "data", "--top-k", "0"], "at least 1"),
    ],
)
def test_rejects_invalid_arguments(capsys, arguments, message):
    with pytest.raises(SystemExit):
        main(arguments)
    assert message in capsys.readouterr().err
