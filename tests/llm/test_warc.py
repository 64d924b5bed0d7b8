import gzip
import random

import pytest
from pyspark.sql import datasource as api
from pyspark.sql.functions import col
from pyspark.sql.types import BinaryType, LongType, StringType, StructType

from tests.llm.corpus import physical_plan, with_conflicting_columns
from tests.support.compare import assert_same_rows, rows
from tillhouse.llm.warc.pages import page_records, resolve_revisits
from tillhouse.llm.warc.records import CorruptArchiveError, encode_record, gzip_member
from tillhouse.llm.warc.source import WarcReader, read_warc, write_warc

SCHEMA = (
    StructType()
    .add("target_uri", StringType())
    .add("http_status", LongType())
    .add("payload", BinaryType())
)

# Synthetic records that mimic the output of a third-party crawler.
THIRD_PARTY_RECORDS = [
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nX-Note: folded\r\n over lines\r\nContent-Length: 4\r\n\r\ninfo\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: http://a.example/\r\nContent-Type: application/http\r\n"
    b"Content-Length: 65\r\n\r\nHTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n"
    b"2\r\nab\r\n1\r\nc\r\n0\r\n\r\n\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: https://b.example/\r\nContent-Type: application/http\r\n"
    b"Content-Length: 23\r\n\r\nHTTP/1.1 404 No\r\n\r\ngone\r\n\r\n",
]
INFO = (None, None, b"info")
FOUND = ("http://a.example/", 200, b"abc")
GONE = ("https://b.example/", 404, b"gone")


def read_directly(path, *filters, **options):
    reader = WarcReader(SCHEMA, {"path": str(path), "pushdown": "true", **options})
    assert not reader.pushFilters(list(filters))
    batches = [
        batch for partition in reader.partitions() for batch in reader.read(partition)
    ]
    return [tuple(row.values()) for batch in batches for row in batch.to_pylist()]


@pytest.mark.parametrize("pack", [bytes, gzip.compress, gzip_member])
def test_header_filters_apply_to_third_party_archives(tmp_path, pack):
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(map(pack, THIRD_PARTY_RECORDS)))
    assert read_directly(tmp_path / "crawl.warc.gz") == [INFO, FOUND, GONE]
    assert read_directly(tmp_path, api.In(("record_type",), ("response",))) == [
        FOUND,
        GONE,
    ]
    assert read_directly(tmp_path, api.GreaterThan(("http_status",), 399)) == [GONE]
    assert read_directly(
        tmp_path, api.Not(api.StringStartsWith(("target_uri",), "https"))
    ) == [FOUND]
    assert read_directly(tmp_path, api.IsNull(("target_uri",))) == [INFO]


@pytest.mark.parametrize("pack", [bytes, gzip.compress, gzip_member])
def test_truncated_file_raises_unless_skip_damaged_is_set(tmp_path, pack):
    (tmp_path / "crawl.warc.gz").write_bytes(
        b"".join(map(pack, THIRD_PARTY_RECORDS))[:-20]
    )
    for filters in [[], [api.IsNull(("target_uri",))]]:
        with pytest.raises(CorruptArchiveError, match="crawl.warc.gz"):
            read_directly(tmp_path, *filters)
    assert read_directly(tmp_path, skip_damaged="true") == [INFO, FOUND]


def test_filtered_out_payload_is_not_decompressed(tmp_path):
    member = bytearray(
        gzip_member(
            encode_record({"WARC-Type": "resource"}, random.Random(0).randbytes(50_000))
        )
    )
    # Corrupt the payload so that any attempt to decompress it fails.
    member[20_000] ^= 0xFF
    (tmp_path / "crawl.warc.gz").write_bytes(
        member + gzip_member(THIRD_PARTY_RECORDS[1])
    )
    assert read_directly(tmp_path, api.EqualTo(("record_type",), "response")) == [FOUND]
    with pytest.raises(CorruptArchiveError):
        read_directly(tmp_path)


def test_files_are_balanced_across_partitions_and_pruned_by_name(tmp_path):
    for name, size in {
        "a.warc": 90,
        "b.warc": 50,
        "c.warc": 40,
        "old.warc": 70,
        "d.warc.draft": 9,
    }.items():
        (tmp_path / name).write_bytes(b"\n" * size)
    reader = WarcReader(
        SCHEMA, {"path": str(tmp_path), "pushdown": "true", "partition_bytes": "100"}
    )
    payload_filter = api.IsNotNull(("payload",))
    assert reader.pushFilters([api.LessThan(("file",), "o"), payload_filter]) == [
        payload_filter
    ]
    assert sorted(partition.value for partition in reader.partitions()) == [
        ["a.warc"],
        ["b.warc", "c.warc"],
    ]


def test_pages_round_trip_and_downstream_filters_do_not_leak_into_scan(
    spark, frame, tmp_path
):
    body = "<p>é</p>" * 20
    pages = [
        (None, "u", body),
        (2, "u", body),
        (2, "u", body),
        (3, None, body),
        (4, "v\r\nPage-ID: 9", None),
    ]
    pages_df = with_conflicting_columns(
        frame(pages, "page_id long, url string, html string"), "payload", "digest"
    )
    write_warc(page_records(pages_df), str(tmp_path), file_bytes=1)
    files = list(tmp_path.iterdir())
    assert [gzip.decompress(file.read_bytes())[:10] for file in files] == [
        b"WARC/1.1\r\n"
    ] * len(pages)
    records_df = read_warc(spark, str(tmp_path))
    assert_same_rows(
        rows(records_df.where("record_type = 'revisit'"), "page_id", "payload"),
        [(None, b""), (3, b"")],
    )
    restored = rows(resolve_revisits(records_df), "page_id", "original.payload")
    assert_same_rows(restored, [(i, (html or "").encode()) for i, _, html in pages])
    responses_df = read_warc(
        spark,
        str(tmp_path),
        "record_type = 'response' AND page_id > 2",
        ["record_type", "page_id"],
    )
    assert rows(responses_df) == [("response", 4)]
    assert "response" not in physical_plan(
        responses_df
    ), "Spark should have left the condition to the source"


def test_filter_can_reference_unselected_columns(spark, tmp_path):
    (tmp_path / "crawl.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS))
    for predicate in ("HTTP_STATUS = 404", col("target_uri").startswith("https")):
        assert rows(read_warc(spark, str(tmp_path), predicate, ["payload"])) == [
            (b"gone",)
        ]
