from costindex.queries import incremental_load_observations, load_observations


def test_file_and_folder_load_the_same_rows(spark, data_root, scratch):
    source = f"{data_root}/sf0.001"
    spark.read.parquet(f"{source}/responses.parquet").repartition(3).write.parquet(f"{scratch}/responses.parquet")
    wanted = load_observations(spark, source).count()
    assert wanted > 0
    assert incremental_load_observations(spark, source).count() == wanted
    assert incremental_load_observations(spark, scratch).count() == wanted
