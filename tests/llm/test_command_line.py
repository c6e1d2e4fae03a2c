from tillbook.llm.__main__ import main


def test_job_writes_result_table_and_archive_files(spark, data_dir, tmp_path):
    main(
        [
            "archive_round_trip",
            "--input",
            str(data_dir / "sf0.001"),
            "--output",
            str(tmp_path),
        ]
    )
    pages_df = spark.read.parquet(str(data_dir / "sf0.001" / "pages.parquet"))
    assert (
        spark.read.parquet(str(tmp_path / "archive_round_trip")).count()
        == pages_df.count()
    )
    assert list((tmp_path / "archive_round_trip_files").glob("*.warc.zst"))
