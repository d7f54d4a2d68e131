"""Check that writes are atomic and idempotent."""

from collections import Counter
from pathlib import Path
from unittest.mock import Mock

import pytest

from cohortfuse.operators.basics import create_local_dataframe
from cohortfuse.operators.records import current_records
from cohortfuse.runtime import checkpoint, get_shared_folder
from cohortfuse.sources import files
from cohortfuse.sources.feature_group import FeatureGroup, read_group
from cohortfuse.sources.tables import KeyedTable, LoadTable

RECORD_SCHEMA = "case_id string, size double, eventtime double, origin_no long"


def test_publish_discards_failed_write_and_preserves_completed_write(spark, tmp_path):
    def write_and_fail(folder: str) -> None:
        files.write_text(spark, f"{folder}/half", "")
        raise OSError("disk full")

    target = f"{tmp_path}/with space/result"
    with pytest.raises(OSError, match="disk full"):
        files.publish_atomically(spark, target, write_and_fail)
    assert not list(Path(target).parent.iterdir())
    assert files.publish_atomically(
        spark,
        target,
        lambda folder: files.write_json(spark, f"{folder}/a.json", {"é": 1}),
    )
    assert not files.publish_atomically(spark, target, write_and_fail)
    assert files.read_json(spark, f"{target}/a.json") == {"é": 1}


def test_publish_fails_if_concurrent_writer_finishes_first(spark, tmp_path):
    with pytest.raises(FileExistsError):
        files.publish_atomically(
            spark,
            f"{tmp_path}/t",
            lambda _: files.write_text(spark, f"{tmp_path}/t/other", "first"),
        )
    assert (tmp_path / "t" / "other").read_text() == "first"


def test_scratch_folder_is_deleted_on_context_exit(spark):
    with files.scratch_folder(spark, "test") as folder:
        files.write_text(spark, f"{folder}/a", "")
        assert folder.startswith(get_shared_folder(spark))
    assert not files.exists(spark, folder)


def test_shared_folder_must_be_configured_on_cluster():
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)
    session.conf.get.return_value = "hdfs:///shared/"
    assert get_shared_folder(session) == "hdfs:///shared"


def test_small_checkpoint_has_few_files_without_aqe_coalescing(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    checkpointed_df = checkpoint(session.range(50_000).repartition(100, "id"))
    assert (
        checkpointed_df.rdd.getNumPartitions(),
        checkpointed_df.distinct().count(),
    ) == (3, 50_000)


def test_append_is_idempotent_per_load_and_allows_empty_loads(spark, tmp_path):
    table = LoadTable(spark, str(tmp_path), ["half"])
    df = spark.range(4).selectExpr("id", "id % 2 AS half")
    table.append(df.limit(0))
    assert table.read().columns == ["id", "half"]
    table.append(df, load=1)
    table.append(df, load=1)
    table.append(df)
    assert (
        table.loads(),
        table.read().count(),
        spark.read.parquet(str(tmp_path)).count(),
    ) == ([0, 1, 2], 8, 8)


def test_upserts_replace_by_key_across_snapshots(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    expected = {}
    table.snapshot_every = 3
    for changes in [
        {"a": 1, None: 1},
        {"b": 2},
        {"a": None},
        {"c": 4, "b": 4},
        {None: 5},
    ]:
        table.upsert(
            create_local_dataframe(
                spark, list(changes.items()), "key string, value int"
            )
        )
        expected |= changes
        assert Counter(map(tuple, table.read().collect())) == Counter(expected.items())
    assert table.history.read_with_load().filter("load = 3").count() == 4


def test_writer_prunes_own_superseded_loads_and_replays_are_idempotent(spark, tmp_path):
    def upsert(table: KeyedTable, load: int) -> None:
        table.upsert(
            create_local_dataframe(
                spark, [(str(load % 5), load)], "key string, value int"
            ),
            load,
        )

    previous_writer, current_writer = (
        KeyedTable(spark, str(tmp_path), ["key"]) for _ in range(2)
    )
    previous_writer.snapshot_every = current_writer.snapshot_every = 2
    upsert(previous_writer, 0)
    for load in (0, 1, 2, 3, 4, 5, 6, 6, 1):
        upsert(current_writer, load)
    assert current_writer.history.loads() == [0, 4, 5, 6]
    assert dict(current_writer.read().collect()) == {
        "0": 5,
        "1": 6,
        "2": 2,
        "3": 3,
        "4": 4,
    }


def test_feature_group_retains_all_versions_partitioned_by_event_date(spark, tmp_path):
    group = FeatureGroup(spark, str(tmp_path))
    df = create_local_dataframe(
        spark,
        [("a", 1.0, 86400.0, 1), ("a", 2.0, 86400.0, 2), ("b", None, 0.0, 3)],
        RECORD_SCHEMA,
    )
    group.append_new(df)
    group.append_new(
        df.union(create_local_dataframe(spark, [("a", 9.0, 5.0, 4)], RECORD_SCHEMA))
    )
    assert [tuple(definition.values()) for definition in group.definitions()] == [
        ("case_id", 0, "record_id", "String"),
        ("size", 1, "feature", "Fractional"),
        ("eventtime", 2, "event_time", "Fractional"),
    ]
    assert {path.name[-10:] for path in tmp_path.glob("records/*/event_date=*")} == {
        "1970-01-01",
        "1970-01-02",
    }
    assert group.read().count() == 4
    assert dict(
        current_records(read_group(spark, str(tmp_path)), ["size"]).collect()
    ) == {"a": 2.0, "b": None}


def test_feature_group_rejects_schema_mismatch(spark, tmp_path):
    group = FeatureGroup(spark, str(tmp_path))
    df = create_local_dataframe(spark, [("a", 1.0, 0.0, 1)], RECORD_SCHEMA)
    group.append(df)
    with pytest.raises(ValueError, match="weight"):
        group.append(df.withColumnRenamed("size", "weight"))


def test_read_group_lowercases_column_names_from_external_writer(spark, tmp_path):
    create_local_dataframe(
        spark, [("a", 0.0)], "Case_ID string, EventTime double"
    ).write.parquet(f"{tmp_path}/t")
    assert read_group(spark, f"{tmp_path}/t").columns == ["case_id", "eventtime"]
