from wardscore.__main__ import main
from wardscore.llm import jobs


def test_corpus_job_accepts_options_and_writes_result(spark, small_data, tmp_path):
    main(
        [
            "shard_manifest",
            small_data,
            "--shards",
            "3",
            "--result",
            f"{tmp_path}/result",
        ],
        [jobs],
    )
    assert {
        row.shard for row in spark.read.parquet(f"{tmp_path}/result").collect()
    } == {0, 1, 2}
