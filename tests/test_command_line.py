from tests.compare import assert_matches_sql
from wardscore.__main__ import build_parser, discover_jobs, main
from wardscore.learning.model import RiskModel
from wardscore.plans import features_sql, training


def test_help_lists_all_jobs():
    usage = build_parser().format_help()
    assert {
        "train_and_predict",
        "stream_csv_folder",
        "lab_rows",
    } <= discover_jobs().keys()
    assert all(name in usage for name in discover_jobs())


def test_job_parameters_are_parsed_as_typed_options():
    args = build_parser().parse_args(
        ["train_evaluate", "in", "--metric", "auroc", "--landmarks", "64"]
    )
    assert (args.job, args.metric, args.landmarks) == (
        training.train_evaluate,
        "auroc",
        64,
    )


def test_training_options_are_passed_to_model(spark, messy_data, tmp_path):
    options = [
        "--c",
        "2",
        "--gamma",
        "0.05",
        "0.06",
        "--folds",
        "2",
        "--fraction",
        "0.9",
        "--seed",
        "1",
    ]
    main(
        [
            "train_evaluate",
            messy_data,
            "--output-dir",
            str(tmp_path),
            "--result",
            f"{tmp_path}/result",
            *options,
        ]
    )
    model_params = RiskModel.load(spark, f"{tmp_path}/model").parameters()
    assert model_params["c"] == 2 and model_params["gamma"] in (0.05, 0.06)


def test_job_writes_result(spark, small_data, tmp_path):
    main(
        [
            "feature_moments",
            small_data,
            "--output-dir",
            f"{tmp_path}/out",
            "--result",
            f"{tmp_path}/result",
        ]
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/result"),
        features_sql.FEATURE_MOMENTS,
        small_data,
    )
    assert (tmp_path / "out" / "feature_moments").is_dir()
