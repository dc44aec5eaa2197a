import json
import random
from datetime import datetime
from pathlib import Path

import pytest

from chronodim.customers.model import CUSTOMER_LINE_FORMAT, SNAPSHOT_TIME, TYPE2, read
from chronodim.customers.reads.jobs import scd2_history
from chronodim.errors import DataCheckFailed, SchemaDrift
from chronodim.operators.constraints import check_columns
from chronodim.operators.type2 import scd2_soft_delete
from chronodim.plans.ingest import ingest_lines, ingest_loadable_files
from chronodim.session import settings
from chronodim.sources.declared import Source
from chronodim.sources.layout import LookupTable
from chronodim.sources.lines import parse_lines
from tests.support import to_multiset, day, get_file_mtimes, frame, get_physical_plan

LINES_SCHEMA = "line_id BIGINT, file_name STRING, raw_line STRING"

# Synthetic input lines, most of them intentionally invalid.
EXPECTED_VERDICTS = {
    ' {"customer_id": -9223372036854775808, "other": [1]} ': "accepted",
    '{"\\u0063ustomer_id": 1, "city": null}': "accepted",
    json.dumps({"customer_id": 1, "account_status": "😀" * 20}): "accepted",
    json.dumps({"customer_id": 1, "account_status": "x" * 21}): "too_long",
    "{}": "missing_required",
    '{"Customer_ID": 1}': "missing_required",
    '{"customer_id": 1, "updated_at": null}': "missing_required",
    '{"customer_id": "1"}': "bad_type",
    '{"customer_id": 1.0}': "bad_type",
    '{"customer_id": 1e2}': "bad_type",
    '{"customer_id": true}': "bad_type",
    '{"customer_id": 9223372036854775808}': "bad_type",
    '{"city": {"name": "Oslo"}}': "bad_type",
    '{"customer_id": 1, "updated_at": "2023-02-29 00:00:00"}': "bad_type",
    '{"customer_id": 1, "updated_at": "2024-01-01 24:00:00"}': "bad_type",
    '{"customer_id": 1, "updated_at": "2024-01-01 23:59:60"}': "bad_type",
    '{"customer_id": 1, "updated_at": "2024-01-01T00:00:00"}': "bad_type",
    '{"customer_id": 1, "updated_at": "2024-01-01 00:00:00\\n"}': "bad_type",
    "": "malformed",
    "null": "malformed",
    '[{"customer_id": 1}]': "malformed",
    "{'customer_id': 1}": "malformed",
    '{"customer_id": 01}': "malformed",
    '{"customer_id": NaN}': "malformed",
    '{"customer_id": 1,}': "malformed",
    '{"customer_id": 1, "city": "a\tb"}': "malformed",
    '{"customer_id": 1, "customer_id": 1}': "malformed",
    '{"customer_id": 1} trailing': "malformed",
    '{"customer_id": 1}, {"customer_id": 2}': "malformed",
    '{"customer_id": 1}, "x"]': "malformed",
}


def lines(*texts):
    return frame(LINES_SCHEMA, [(n, "export", text) for n, text in enumerate(texts)])


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet", "orc"])
def test_export_round_trips_edge_case_values(spark, tmp_path, file_format):
    rng = random.Random(0)
    tokens = [*"\"'\\,|#\n\r\t\0 aNé\ufeff\u2028😀", "\r\n", "null"]
    texts = [None, ""] * 30 + [
        "".join(rng.choices(tokens, k=n % 4 + 1)) for n in range(600)
    ]
    timestamps = [
        None,
        datetime(2024, 3, 10, 2, 30, 0, 123_456),
        datetime(1969, 12, 31, 23, 59, 58),
    ]
    rows = [(text, rng.choice(timestamps), rng.choice(texts)) for text in texts]
    source = Source(
        str(tmp_path / "export"), "a STRING, at TIMESTAMP_NTZ, b STRING", file_format
    )
    source.export(frame(source.columns, rows))
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert to_multiset(source.read(spark)) == to_multiset(rows)


@pytest.mark.parametrize(
    "text", ["id,v\nseven,x\n", "v,id\n1,2\n"], ids=["value", "header"]
)
def test_csv_read_fails_on_schema_mismatch(spark, tmp_path, text):
    (tmp_path / "part.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        Source(str(tmp_path), "id INT, v STRING", "csv").read(spark).collect()


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json"])
def test_missing_column_is_distinguished_from_all_null_column(
    spark, tmp_path, file_format
):
    source = Source(str(tmp_path / "export"), "id INT, town STRING", file_format)
    source.export(frame(source.columns, [(1, None)]))
    source.read_checked(spark)
    with pytest.raises(SchemaDrift, match="city"):
        Source(source.location, "id INT, city STRING", file_format).read_checked(spark)


def test_partition_column_is_not_required_in_data_files(spark, tmp_path):
    source = Source(str(tmp_path / "export"), "id INT, town STRING")
    frame(source.columns, [(1, "Oslo")]).write.partitionBy("town").parquet(
        source.location
    )
    assert to_multiset(source.read_checked(spark, exact=True)) == to_multiset(
        [(1, "Oslo")]
    )


def test_catalog_table_is_projected_and_cast_to_declared_schema(spark):
    frame("extra INT, id INT", [(0, 1)]).createOrReplaceTempView("crm_export")
    df = Source("crm_export", "id BIGINT", "table").read(spark)
    assert (df.dtypes, to_multiset(df)) == ([("id", "bigint")], to_multiset([(1,)]))


def test_parse_lines_assigns_first_matching_verdict():
    parsed_df = parse_lines(lines(*EXPECTED_VERDICTS), CUSTOMER_LINE_FORMAT)
    assert dict(parsed_df.select("raw_line", "verdict").collect()) == EXPECTED_VERDICTS


def test_ingest_parses_valid_lines_and_quarantines_invalid_lines(store):
    run = store.begin("ingest", day(1))
    raw_df = lines('{"customer_id": 1, "city": " Oslo "}', "cut {")
    ingest_lines(run, "good", "bad", raw_df, CUSTOMER_LINE_FORMAT, refuse_drift=False)
    expected_row = (0, "export", 1, None, " Oslo ", None, None, SNAPSHOT_TIME)
    assert to_multiset(run.read("good")) == to_multiset([expected_row])
    assert to_multiset(run.read("bad")) == to_multiset(
        [(1, "export", "cut {", "malformed")]
    )


def test_ingest_rejects_schema_drift_before_writing(store):
    line = json.dumps(dict.fromkeys([*CUSTOMER_LINE_FORMAT.schema.names, "loyalty"]))
    with pytest.raises(SchemaDrift, match="loyalty"):
        ingest_lines(
            store.begin("ingest", day(1)),
            "good",
            "bad",
            lines(line),
            CUSTOMER_LINE_FORMAT,
        )
    assert not get_file_mtimes(store.location)


def test_only_files_matching_declared_schema_are_loaded(store):
    fields = dict.fromkeys(CUSTOMER_LINE_FORMAT.schema.names) | {
        "updated_at": "2024-01-01 00:00:00"
    }
    valid_line = json.dumps(fields | {"customer_id": 1})
    drifted_line = json.dumps(fields | {"customer_id": 2, "loyalty": "A"})
    raw_df = frame(
        LINES_SCHEMA,
        [
            (1, "sound", valid_line),
            (2, "drifted", valid_line),
            (3, "drifted", drifted_line),
        ],
    )
    run = store.begin("ingest", day(1))
    with pytest.raises(SchemaDrift):
        ingest_loadable_files(
            run, "good", "bad", "files", raw_df, CUSTOMER_LINE_FORMAT, strict=True
        )
    ingest_loadable_files(run, "good", "bad", "files", raw_df, CUSTOMER_LINE_FORMAT)
    assert to_multiset(run.read("good").select("line_id")) == to_multiset([(1,)])
    assert run.read("bad").isEmpty()


def test_history_export_is_sorted_across_files(spark, rough_dir):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        files = sorted(scd2_history(spark, rough_dir).inputFiles())
    rows = [row[:2] for file in files for row in spark.read.parquet(file).collect()]
    assert len(files) > 1
    assert rows == sorted(rows)


def test_strict_column_checks_raise_only_on_failure():
    df = frame("id INT, email STRING", [(1, ""), (2, "")])
    assert (
        check_columns(
            df, {"id": ["unique"], "email": ["not_null"]}, strict=True
        ).count()
        == 2
    )
    with pytest.raises(DataCheckFailed, match="email"):
        check_columns(df, {"email": ["not_null", "unique"]}, strict=True)


def test_reregistered_lookup_table_prunes_partitions_and_buckets(
    spark, rough_dir, tmp_path
):
    dim_df = read(spark, rough_dir, "dim_customer_scd2")
    location = str(tmp_path / "versions")
    assert to_multiset(
        LookupTable("first_name", location, TYPE2, buckets=4).write(dim_df)
    ) == to_multiset(dim_df)
    lookup_df = LookupTable("second_name", location, TYPE2, buckets=4).open(
        spark, dim_df.schema
    )
    assert sorted(path.name for path in Path(location).glob("is_current=*")) == [
        "is_current=false",
        "is_current=true",
    ]

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        customer_df = lookup_df.where("is_current AND customer_id = 7")
        assert to_multiset(customer_df) == to_multiset(
            dim_df.where("is_current AND customer_id = 7")
        )
        plan = get_physical_plan(customer_df.groupBy("customer_id").count())
        assert "SelectedBucketsCount: 1 out of 4" in plan
        assert "PartitionFilters: [isnotnull(is_current" in plan
        source_df = read(spark, rough_dir, "src_customers")
        assert (
            get_physical_plan(
                lookup_df.join(source_df, "customer_id", "left_semi")
            ).count("Exchange")
            == 1
        )
        soft_delete_df = scd2_soft_delete(lookup_df, source_df, TYPE2, day(99))
        assert "Bucketed: true" in get_physical_plan(soft_delete_df)
