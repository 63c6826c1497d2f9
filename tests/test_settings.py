from logfold.settings import unless_set


def test_config_defaults_apply_only_to_unset_keys_and_revert_on_exit(spark, configure):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.parquet.outputTimestampType"
    configure(configured_key, 3)
    with unless_set(spark, {configured_key: "99", unset_key: "TIMESTAMP_MILLIS"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            "3",
            "TIMESTAMP_MILLIS",
        )
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        "3",
        None,
    )
