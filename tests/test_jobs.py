"""End-to-end tests for the deployable jobs, from options to output tables, on synthetic data."""

import json

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql.types import StructType

from rowtide.__main__ import main
from rowtide.errors import ConfigurationError, RegistryError
from rowtide.functions.times import DAY, HOUR, MINUTE, utc
from rowtide.jobs import start_job
from rowtide.operators import decode
from rowtide.session import session_settings
from rowtide.sinks.parquet import ParquetWarehouse
from rowtide.sources.registry import SchemaRegistry
from rowtide.sources.replay import BATCH_ROWS_SETTING
from rowtide.sources.tables import table_path
from rowtide.storage import Folder
from rowtide.streaming.quarantine import QUARANTINE
from tests.compare import assert_rows_equal
from tests.feeds import NOON, change
from tests.odd_tables import REGISTRY, SCHEMA_IDS, write_table

AD_TABLES = {"impression_table": "impressions", "click_table": "clicks"}
SHOP_TABLES = {"customer_table": "customers", "address_table": "addresses"}
ACCOUNT_ALERTS_MODULE = "examples.account_alerts.account_alerts"
BAD_MAGIC_BYTE_MESSAGE = b"\x07corrupted on purpose"
UNREGISTERED_SCHEMA_MESSAGE = b"\x00corrupted on purpose"


def run(spark, broker, job="table_capture", **options):
    if not job.startswith("click"):
        options.setdefault("table_name", "customers")
    return start_job(spark, job, json.dumps(broker.options(**options))).wait().output()


def quarantined(spark, broker):
    warehouse = ParquetWarehouse(
        Folder(spark, broker.options()["state_dir"]) / "tables"
    )
    return warehouse.read(QUARANTINE).select("offset_no", "reason")


@pytest.mark.parametrize(
    "job, options, complaint",
    [
        ("table_capture", {}, "missing required option: table_name"),
        (
            "table_capture",
            {"table_name": "vouchers"},
            "no fields are declared for table",
        ),
        ("table_capture", {"table": "customers"}, "unknown option: table"),
        ("table_capture", {"table_name": "customers", "strict": "no"}, "true or false"),
        (
            "table_capture",
            {"table_name": "customers", "state_dir": None},
            "option: state_dir",
        ),
        (
            "table_capture",
            {"table_name": "customers", "archive": None},
            "bootstrap_servers or",
        ),
        ("click_per_impression", {"click_table": "clicks"}, "option: impression_table"),
        (
            "click_through_rate",
            {"impression_table": "impressions"},
            "option: click_table",
        ),
        ("click_through_rate", AD_TABLES | {"retry_quarantine": True}, "does not take"),
        ("typed_topic", {"table_name": "vouchers"}, "option: schema"),
        (
            "table_mirror",
            {"table_name": "customers", "jdbc_url": "jdbc:x"},
            "take the option jdbc",
        ),
        ("joined_tables", {"customer_table": "customers"}, "option: address_table"),
        ("freshness_check", {}, "option: captures"),
        (
            ACCOUNT_ALERTS_MODULE,
            {"address_table": "addresses"},
            "option: customer_table",
        ),
        ("no_such_job", {}, "unknown job"),
        ("examples.no_such_job", {}, "cannot load the job"),
    ],
)
def test_invalid_options_fail_before_job_starts(spark, broker, job, options, complaint):
    with pytest.raises(ConfigurationError, match=complaint):
        start_job(spark, job, broker.options(**options))
    assert not spark.streams.active


def test_empty_registry_fails_at_startup(spark, broker):
    write_table(broker.root, "registry_schemas", [])
    with pytest.raises(RegistryError, match="no schemas"):
        run(spark, broker, registry_path=table_path(broker.root, "registry_schemas"))


def test_missing_archive_path_raises_error(spark, broker):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        run(spark, broker, archive=str(broker.root / "absent"))


def test_strict_mode_fails_with_reason_and_writes_nothing(spark, broker):
    broker.send("customers", change("customers", id=1), BAD_MAGIC_BYTE_MESSAGE, b"")
    with pytest.raises(StreamingQueryException, match=r"\(bad_magic\) in .*, offset 1"):
        run(spark, broker, strict=True)
    assert not (broker.root / "state" / "tables").exists()


def test_backlog_is_captured_in_multiple_batches(spark, broker):
    for key in (1, 2):
        broker.send("vouchers", change("customers", id=key))
    table_options = {"table_name": "vouchers", "fields": {"vouchers": ["id", "code"]}}
    captured_df = run(spark, broker, batch_bytes=1, **table_options)
    assert_rows_equal(captured_df, [("c", "1", None, NOON), ("c", "2", None, NOON)])
    assert len({file.rpartition("/")[0] for file in captured_df.inputFiles()}) == 2


def test_latest_starting_offsets_apply_only_to_first_start(spark, broker):
    for key in (1, 2, 3):
        broker.send("customers", change("customers", id=key))
        captured_df = run(spark, broker, starting_offsets="latest")
    assert_rows_equal(captured_df.select("id"), [("2",), ("3",)])


def test_backfill_is_not_repeated_on_restart(spark, broker):
    options = {"backfill_archive": str(broker.archive.path), "keep": ["loaded_by"]}
    broker.send("customers", change("customers", id=1))
    run(spark, broker, **options)
    broker.send("customers", change("customers", id=2))
    captured_df = run(spark, broker, **options)
    assert_rows_equal(
        captured_df.select("id", "loaded_by"), [("1", "backfill"), ("2", "stream")]
    )


def test_quarantined_record_is_recovered_exactly_once_after_crash(
    spark, broker, monkeypatch
):
    broker.register(SCHEMA_IDS["customers"][:1])
    new_schema_msg = change("customers", version=1, id=2)
    broker.send(
        "customers", change("customers", id=1), new_schema_msg, BAD_MAGIC_BYTE_MESSAGE
    )
    original_append = ParquetWarehouse.append

    def crash_after_quarantine_write(warehouse, table, df, load_id):
        if table != QUARANTINE:
            raise OSError("simulated crash")
        original_append(warehouse, table, df, load_id)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="simulated"
    ):
        patch.setattr(ParquetWarehouse, "append", crash_after_quarantine_write)
        run(spark, broker)
    assert_rows_equal(
        quarantined(spark, broker), [(1, "unknown_schema"), (2, "bad_magic")]
    )

    broker.register(REGISTRY)
    for _ in range(2):
        assert_rows_equal(
            run(spark, broker, retry_quarantine=True).select("id"), [("1",), ("2",)]
        )
        assert_rows_equal(quarantined(spark, broker), [(2, "bad_magic")])


def test_running_job_loads_newly_registered_schemas(spark, broker):
    broker.register(SCHEMA_IDS["customers"][:1])
    options = broker.options(table_name="customers", trigger="0 seconds")
    job = start_job(spark, "table_capture", options)
    try:
        broker.register(REGISTRY)
        broker.send("customers", change("customers", version=1, id=2))
        job.queries[0].processAllAvailable()
    finally:
        job.stop()
    assert_rows_equal(job.output().select("id"), [("2",)])


@pytest.mark.parametrize(
    "job, expected",
    [
        ("table_mirror", [("1", "new", NOON)]),
        ("table_soft_delete", [("1", "new", False), ("2", "old", True)]),
        (
            "table_history",
            [("1", "old", NOON - HOUR), ("1", "new", NOON), ("2", "old", NOON - HOUR)],
        ),
    ],
)
def test_late_changes_do_not_undo_newer_updates_or_deletes(
    spark, broker, job, expected
):
    newer = change("customers", "u", id=1, email="new"), change("customers", "d", id=2)
    broker.send("customers", *newer)
    run(spark, broker, job)
    older = [change("customers", at=NOON - HOUR, id=key, email="old") for key in (1, 2)]
    broker.send("customers", *older, *newer)
    result_df = run(spark, broker, job)
    first_metadata_column = result_df.columns[result_df.columns.index("email") + 1]
    assert_rows_equal(result_df.select("id", "email", first_metadata_column), expected)


def test_json_topic_is_parsed_with_provided_schema(spark, broker):
    broker.send(
        "vouchers", '{"after": {"id": 7, "code": "\xe9"}}'.encode(), b"{cut off", None
    )
    schema = StructType.fromDDL("after struct<id: bigint, code: string>").jsonValue()
    parsed_df = run(spark, broker, "typed_topic", table_name="vouchers", schema=schema)
    assert_rows_equal(parsed_df, [(7, "\xe9"), (None, None), (None, None)])


def test_click_join_preserves_salt_buckets_and_quarantine_across_restarts(
    spark, broker
):
    broker.send(
        "impressions", *[change("impressions", id=n, ads_id=7) for n in range(9)], b""
    )
    run(
        spark,
        broker,
        "click_per_impression",
        **AD_TABLES,
        lanes={"busy_ads": {"7": 16}},
    )
    broker.send(
        "clicks",
        change("clicks", at=NOON + MINUTE, id=1, ads_id=7),
        BAD_MAGIC_BYTE_MESSAGE,
    )
    joined_df = run(
        spark, broker, "click_per_impression", **AD_TABLES, lanes={"default": 1}
    )
    assert_rows_equal(
        joined_df, [("7", str(n), NOON, "1", NOON + MINUTE) for n in range(9)]
    )
    assert_rows_equal(quarantined(spark, broker), [(9, "too_small"), (11, "bad_magic")])


def test_click_join_loads_newly_registered_schema(spark, broker, monkeypatch):
    broker.send(
        "impressions",
        change("impressions", id=1, ads_id=7),
        UNREGISTERED_SCHEMA_MESSAGE,
    )
    broker.send("clicks", change("clicks", id=2, ads_id=7))
    broker.register(SCHEMA_IDS["customers"])
    original_from_url = SchemaRegistry.from_url

    def fetch_then_register(*args):
        snapshot = original_from_url(*args)
        broker.register(REGISTRY)
        return snapshot

    monkeypatch.setattr(SchemaRegistry, "from_url", staticmethod(fetch_then_register))
    joined_df = run(
        spark, broker, "click_per_impression", **AD_TABLES, input_is_complete=True
    )
    assert_rows_equal(joined_df, [("7", "1", NOON, "2", NOON)])
    assert_rows_equal(quarantined(spark, broker), [(1, "unknown_schema")])


def test_job_fetches_registry_once_and_tolerates_later_outage(
    spark, broker, monkeypatch
):
    for key in range(3):
        broker.send("customers", change("customers", id=key), BAD_MAGIC_BYTE_MESSAGE)
    original_from_url = SchemaRegistry.from_url
    snapshots = []

    def fetch_then_delete_registry(*args):
        snapshots.append(original_from_url(*args, attempts=1))
        (broker.root / "schemas").unlink()
        return snapshots[-1]

    monkeypatch.setattr(
        SchemaRegistry, "from_url", staticmethod(fetch_then_delete_registry)
    )
    assert (run(spark, broker, batch_bytes=1).count(), len(snapshots)) == (3, 1)


@pytest.mark.parametrize("job", ["click_per_impression", "click_through_rate"])
def test_click_job_decodes_once_and_keeps_state_bounded(
    spark, broker, peak_state, monkeypatch, job
):
    decoded_count = spark.sparkContext.accumulator(0)
    original_decode_batch = decode._decode_batch

    def count_and_decode(*args):
        decoded_count.add(len(args[-1]))
        return original_decode_batch(*args)

    def send_impressions_and_run(hours):
        timestamps = [utc(1970, 1, 1) - hour * HOUR for hour in hours]
        broker.send(
            "impressions",
            *[change("impressions", at=ts, id=1, ads_id=7) for ts in timestamps],
        )
        options = {"state_dir": f"{broker.root}/{hours.stop}", "lanes": {"default": 1}}
        result_df = run(
            spark, broker, job, **AD_TABLES, **options, input_is_complete=True
        )
        assert result_df.count() == hours.stop

    monkeypatch.setattr(decode, "_decode_batch", count_and_decode)
    with session_settings(spark, {BATCH_ROWS_SETTING: "100"}):
        baseline = peak_state(lambda: send_impressions_and_run(range(300)))
        assert decoded_count.value == 300
        assert (
            peak_state(lambda: send_impressions_and_run(range(300, 600)))
            <= 1.1 * baseline
            < 300
        )


def test_click_job_resumes_partially_processed_backlog(spark, broker, monkeypatch):
    timestamps = [NOON + day * DAY for day in range(6)]
    broker.send(
        "clicks", *[change("clicks", at=ts, id=2, ads_id=7) for ts in timestamps[::-1]]
    )
    broker.send(
        "impressions",
        *[change("impressions", at=ts, id=1, ads_id=7) for ts in timestamps],
    )
    options = AD_TABLES | {
        "input_is_complete": True,
        "batch_bytes": 1,
        "target_table": "pairs",
    }
    original_append = ParquetWarehouse.append

    def crash_in_second_batch(warehouse, table, df, load_id):
        original_append(warehouse, table, df, load_id)
        if table == "pairs" and load_id.endswith("-1"):
            raise OSError("simulated crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="simulated"
    ):
        patch.setattr(ParquetWarehouse, "append", crash_in_second_batch)
        run(spark, broker, "click_per_impression", **options)
    with pytest.raises(ConfigurationError, match="finish the interrupted run"):
        run(spark, broker, "click_per_impression", **AD_TABLES, trigger="1 minute")
    joined_df = run(spark, broker, "click_per_impression", **options)
    assert_rows_equal(joined_df, [("7", "1", ts, "2", ts) for ts in timestamps])


def test_custom_pipeline_streams_with_custom_options(spark, broker, capsys):
    options = {
        "alert_hours": 1,
        "trigger": "0 seconds",
        "to_console": True,
        "console_rows": 1,
    }
    job = start_job(
        spark, ACCOUNT_ALERTS_MODULE, broker.options(**SHOP_TABLES, **options)
    )
    before_image = {"id": 1, "email": "the-address-before-the-change@x.test"}
    email_change = change("customers", "u", old=before_image, id=1)
    address_changes = [
        change("addresses", at=NOON + minutes * MINUTE, id=minutes, customer_id=1)
        for minutes in (-1, 0, 60, 61)
    ]
    try:
        for send_args in (("customers", email_change), ("addresses", *address_changes)):
            broker.send(*send_args, BAD_MAGIC_BYTE_MESSAGE)
            for query in job.queries:
                query.processAllAvailable()
    finally:
        job.stop()
    assert_rows_equal(
        job.output()["address_id", "new_email"], [("0", None), ("60", None)]
    )
    assert capsys.readouterr().out.count(before_image["email"]) == 1
    assert quarantined(spark, broker).count() == 2


def test_freshness_check_reports_stale_capture_without_modifying_it(spark, broker):
    broker.send(
        "customers",
        change("customers", at=NOON - DAY, id=1),
        None,
        BAD_MAGIC_BYTE_MESSAGE,
    )
    run(spark, broker, keep=["partition_no", "offset_no"])
    broker.send("customers", change("customers", id=2))
    files_before = sorted(broker.root.rglob("*"))
    state_dir = broker.options()["state_dir"]
    options = {
        "captures": {"customers": state_dir, "clicks": state_dir},
        "checked_at": "2024-01-01T13:00",
    }

    def check_freshness():
        report_df = (
            start_job(spark, "freshness_check", broker.options(**options))
            .wait()
            .output()
        )
        return report_df.select("sink_table", "row_count", "is_stale", "backlog")

    assert_rows_equal(
        check_freshness(), [("customers_cdc", 2, True, 1), ("clicks_cdc", 0, True, 0)]
    )
    assert sorted(broker.root.rglob("*")) == files_before
    run(spark, broker, keep=["partition_no", "offset_no"])
    assert_rows_equal(
        check_freshness(), [("customers_cdc", 3, False, 0), ("clicks_cdc", 0, True, 0)]
    )


def test_cli_commands(spark, broker, odd_dir, capsys, monkeypatch):
    monkeypatch.setattr("rowtide.__main__.build_session", lambda name: spark)
    main(["list"])
    assert "option table_name:" in capsys.readouterr().out

    with pytest.raises(SystemExit, match="2"):
        main(["job", "table_capture"])
    assert "missing required option: table_name" in capsys.readouterr().err

    broker.send("customers", change("customers", id=1, email="mirrored@x.test"))
    options = broker.options(table_name="customers")
    main(["job", "table_mirror", "--options", json.dumps(options)])
    read_options = {name: options[name] for name in ("table_name", "state_dir")}
    main(["read", "table_mirror", "--options", json.dumps(read_options)])
    assert "mirrored@x.test" in capsys.readouterr().out

    argv = [
        "plan",
        "addresses_as_of",
        "--data-dir",
        odd_dir,
        "--output",
        f"{broker.root}/then",
    ]
    main([*argv, "--options", '{"moments": ["2024-01-09", "2024-01-16T02:00+02:00"]}'])
    timestamps_df = spark.read.parquet(argv[-1]).select("as_of").distinct()
    assert_rows_equal(timestamps_df, [(utc(2024, 1, 9),), (utc(2024, 1, 16),)])

    for options in ('{"moment": "2024-01-09"}', '{"moments": ["soon"]}', "[]", "{"):
        with pytest.raises(SystemExit, match="2"):
            main([*argv, "--options", options])
