"""Tests for the command-line interface and settings file."""

import pytest

from rimecast import Settings, TreeSettings, __main__
from tests.support import day, to_sorted_rows, make_site, utc, write_tables


def test_job_runs_with_settings_file_and_writes_result(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(__main__, "build_session", lambda name: spark)
    data_dir = write_tables(
        tmp_path / "in",
        sites=[make_site(1)],
        readings=[(1, "boiler", utc("2025-07-01T12:00"), 1.0)],
    )
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text("special_dates = [2025-07-02]\nseason_start = [12, 1]\n")
    __main__.main(
        [
            "season_labels",
            data_dir,
            "--settings",
            str(settings_path),
            "--result",
            f"{tmp_path}/result",
        ]
    )
    assert to_sorted_rows(spark.read.parquet(f"{tmp_path}/result")) == [
        (1, day("2025-07-01"), 1, 0)
    ]


def test_tree_settings_load_from_file_and_inherit_layered_defaults(tmp_path):
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text(
        'trees = 50\ntree_models = [{model = "xgb", depth = 2}]\ntrials = [{model = "xgb", row_share = 1}]'
    )
    settings = Settings.from_toml(settings_path)
    assert settings.completed(settings.trials[0]) == TreeSettings(
        "xgb", 50, 0.05, 2, 1, 0.9
    )


def test_cli_options_match_job_parameters():
    parser = __main__.build_parser()
    assert "daily_prediction_run" in parser.format_help()
    options = parser.parse_args(
        [
            "daily_prediction_run",
            "in",
            "--output-dir",
            "out",
            "--target-date",
            "2025-01-31",
        ]
    )
    assert (options.output_dir, options.target_date) == ("out", day("2025-01-31"))
    for invalid_args in (
        ["forecast_error", "in", "--output-dir", "out"],
        ["prediction_publish", "in", "--target-date", "x"],
    ):
        with pytest.raises(SystemExit):
            parser.parse_args(invalid_args)


@pytest.mark.parametrize(
    "wrong",
    [
        {"folds": 1},
        {"test_share": 1.0},
        {"average_windows": (0,)},
        {"fill_limit_hours": -1},
    ],
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        Settings(**wrong)
