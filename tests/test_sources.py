import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from shelfcast.sources import sinks
from shelfcast.sources.folders import Folder
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.schemas import (
    INGEST_SEQ,
    SALES,
    MissingColumnsError,
    TableSchema,
)
from shelfcast.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    create_scratch_folder,
    scratch_scope,
    get_checkpoint_folder,
)
from shelfcast.sources.stored_tables import (
    RETENTION_SETTING,
    AppendLog,
    DatePartitionedTable,
    KeyedTable,
)
from shelfcast.sources.versions import VersionedFolder
from tests.awkward_data import EDGE_CASE_SKUS
from tests.compare import assert_same_rows
from tests.rows import day, make_df, collect_sorted

SALES_HEADER = ",".join(SALES.columns)
PAIRS = TableSchema("pairs", {"key": "string", "value": "double"})


def pairs(spark, **values):
    return make_df(spark, PAIRS.ddl, values.items())


def test_csv_extract_is_cast_to_schema_and_keeps_extra_columns(spark, tmp_path):
    lines = [
        f"till,{SALES_HEADER}",
        '7,2024-01-01," A,""1""",2.5,NA,1e1,1.0',
        "8,,B,NaN,,3,null",
    ]
    (tmp_path / "sales_daily.csv").write_text("\r\n".join(lines), encoding="utf-8-sig")
    assert collect_sorted(
        Inputs(spark, str(tmp_path)).sales, INGEST_SEQ, "till", *SALES.columns
    ) == [
        (1, "7", day(1), ' A,"1"', 2.5, None, 10.0, 1),
        (2, "8", None, "B", None, None, 3.0, None),
    ]


def test_ingest_seq_follows_file_order_across_input_splits(spark, tmp_path, set_conf):
    set_conf("spark.sql.files.maxPartitionBytes", "2000")
    set_conf("spark.sql.files.openCostInBytes", "1")
    folder = tmp_path / "sales_daily.csv"
    folder.mkdir()
    for name, numbers in {
        "a": range(1, 9),
        "b": range(9, 400),
        "c": range(400, 420),
    }.items():
        lines = [SALES_HEADER, *(f"2024-01-01,A,{number},1,1,0" for number in numbers)]
        (folder / f"{name}.csv").write_text("\n".join(lines))
    sales = Inputs(spark, str(tmp_path)).sales
    assert collect_sorted(sales, INGEST_SEQ, "units_sold") == [
        (number, number) for number in range(1, 420)
    ]


def test_parquet_reader_adds_missing_ingestion_columns(spark, tmp_path):
    ddl = "date string, sku_id string, units_sold int, revenue int, unit_price int, promo_flag int"
    df = make_df(spark, ddl, [("2024-01-01", "A", units, 1, 1, 0) for units in (1, 2)])
    df.coalesce(1).write.parquet(str(tmp_path / "sales_daily.parquet"))
    sales = Inputs(spark, str(tmp_path)).sales
    assert {f"{name} {dtype}" for name, dtype in sales.dtypes} == set(
        SALES.ddl.split(", ")
    )
    assert collect_sorted(sales, INGEST_SEQ, "units_sold") == [(1, 1), (2, 2)]


def test_cast_error_reports_column_and_invalid_value(spark, tmp_path):
    (tmp_path / "sales_daily.csv").write_text(
        f"{SALES_HEADER}\n2024-01-01,A,many,1,1,0"
    )
    with pytest.raises(
        Exception, match="units_sold should be a double but holds: many"
    ):
        Inputs(spark, str(tmp_path)).sales.collect()


def test_errors_report_missing_columns_and_tables(spark, tmp_path):
    (tmp_path / "sales_daily.csv").write_text("date,sku_id,units_sold,revenue\n")
    with pytest.raises(
        MissingColumnsError, match="sales_daily lacks .* unit_price, promo_flag"
    ):
        Inputs(spark, str(tmp_path)).sales.collect()
    with pytest.raises(FileNotFoundError, match="sku_master"):
        Inputs(spark, str(tmp_path)).products.collect()


def test_csv_round_trip_is_lossless(spark, output):
    keys = [
        *EDGE_CASE_SKUS,
        None,
        "#comment",
        "a\r\nb",
        '"',
        '""',
        "\\",
        '\\"',
        "\ttab",
    ]
    df = make_df(
        spark, PAIRS.ddl, [(key, value) for key in keys for value in (1e21 / 3, None)]
    )
    df = df.filter(F.isnotnull("key") | F.isnotnull("value"))
    sinks.write_csv(df, output)
    assert_same_rows(sinks.read_written_csv(output, PAIRS), df)


def test_json_report_keeps_null_fields_and_supports_multiline_input(
    spark, output, tmp_path
):
    report = pairs(spark, only=None)
    sinks.write_json_report(report, output)
    (file,) = Path(output.path).glob("*.json")
    assert json.loads(file.read_text()) == {"key": "only", "value": None}
    indented_path = tmp_path / "indented.json"
    indented_path.write_text(json.dumps(json.loads(file.read_text()), indent=2))
    assert_same_rows(
        sinks.read_json_report(Folder(spark, str(indented_path)), PAIRS), report
    )


def test_interrupted_publish_preserves_last_committed_version(spark, output):
    versions = VersionedFolder(output)
    assert versions.latest() is None
    with versions.publish("first") as folder:
        sinks.write_parquet(pairs(spark, a=1), folder)
    with pytest.raises(KeyboardInterrupt), versions.publish("stopped") as folder:
        sinks.write_parquet(pairs(spark, a=2), folder)
        raise KeyboardInterrupt
    assert versions.latest().label == "first"
    with versions.publish("stopped") as folder:
        sinks.write_parquet(pairs(spark, a=3), folder)
    assert collect_sorted(sinks.read_parquet(versions.latest().folder)) == [("a", 3)]


def test_small_upserts_do_not_rewrite_base_files_and_expire_only_their_own_files(
    spark, output, set_conf, monkeypatch
):
    def make_batch(n_rows, month, value):
        return spark.range(n_rows, numPartitions=1).select(
            F.xxhash64("id").alias("key"),
            F.make_date(F.lit(2024), F.lit(month), F.lit(1)).alias("date"),
            F.lit(value).alias("value"),
        )

    keys = ["key", "date"]
    KeyedTable(output, keys).replace(make_batch(5, 3, -2))
    KeyedTable(output, keys).replace(
        make_batch(50_000, 1, -1).union(make_batch(50_000, 2, -1))
    )
    old_files = set(Path(output.path).rglob("*.parquet"))
    set_conf(RETENTION_SETTING, "2")
    table = KeyedTable(output, keys, compact_after=8)
    base_files = set(table.read().inputFiles())
    for batch_id in range(40):
        table.upsert(make_batch(3, 2, batch_id))
    assert (
        old_files < set(Path(output.path).rglob("*.parquet"))
        and len(output.subfolders()) < 16
    )

    monkeypatch.delattr(Folder, "subfolders")
    reopened = KeyedTable(output, keys)
    assert collect_sorted(reopened.read().groupBy("value").count()) == [
        (-1, 99_997),
        (39, 3),
    ]
    assert set(reopened.read_around(make_batch(1, 1, 0)).inputFiles()) < base_files
    assert base_files < set(reopened.read().inputFiles())


def test_append_log_is_idempotent_per_batch_id(spark, output):
    for batch_id in (0, 1, 1):
        AppendLog(output).append(pairs(spark, a=batch_id), batch_id)
    assert collect_sorted(AppendLog(output).read()) == [("a", 0), ("a", 1)]


def test_replace_dates_overwrites_only_matching_partitions(spark, output):
    ddl = "sku_id string, date date"
    table = DatePartitionedTable(output, "date")
    table.replace_dates(
        make_df(spark, ddl, [("A", day(1)), ("A", day(2)), ("B", day(2))])
    )
    table.replace_dates(make_df(spark, ddl, [("C", day(2))]))
    assert collect_sorted(table.read(ddl)) == [("A", day(1)), ("C", day(2))]


def test_scratch_scope_uses_checkpoint_dir_and_removes_only_its_own_folders(
    spark, tmp_path, set_conf
):
    get_checkpoint_folder(spark)
    set_conf("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    set_conf(CHECKPOINT_SETTING, str(tmp_path))
    unscoped_dir = Path(create_scratch_folder(spark).path)
    with scratch_scope():
        assert str(tmp_path) in materialize(pairs(spark, a=1)).inputFiles()[0]
    assert list(tmp_path.iterdir()) == [unscoped_dir]


def test_scratch_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        create_scratch_folder(spark)
