"""Tests for source readers using files on disk. The malformed contents are synthetic."""

import csv
import gzip
import io
import json

import pytest
from pyspark.sql.functions import col

from reelmill.sources import (
    delivery,
    json_records,
    large_files,
    metadata_csv,
    ratings_csv,
)
from tests import brute_force
from tests.helpers import (
    SPARK_FAILURES,
    assert_same_rows,
    changed_settings,
    collect_dicts,
    to_sorted_rows,
    table,
)
from tests.odd_data import generate_edge_case_tables


@pytest.fixture(params=["whole", "split"])
def either_file_size(request, spark):
    """Run with default and small input splits; the latter read all but tiny files in parallel."""
    conf = {
        "spark.sql.files.maxPartitionBytes": "64",
        "spark.sql.files.maxPartitionNum": "8",
    }
    with changed_settings(spark, conf if request.param == "split" else {}):
        yield


def test_json_arrays_preserve_file_and_record_order(spark, tmp_path, either_file_size):
    pages = [
        {"Release Date": "é", "Release date": ["x"], "none": None},
        {},
        {"year": 1999},
    ]
    pages.append({"}": 'a "}" b } {', "path": "\\", "list": ["}", "]"]})
    (tmp_path / "b.json").write_text(
        json.dumps(pages * 20, indent=2, ensure_ascii=False), "utf-8"
    )
    (tmp_path / "a.json").write_text(json.dumps(pages[1:3]))

    records = json_records.read_json_records(spark, str(tmp_path))

    assert collect_dicts(records) == pages[1:3] + pages * 20
    assert sorted(
        pos for (pos,) in to_sorted_rows(records.select("seq.position"))
    ) == sorted([0, 1, *range(80)])


def test_json_supports_nested_objects_and_duplicate_keys(
    spark, tmp_path, either_file_size
):
    pages = [{"n": i} for i in range(10)]
    pages[4]["crew"] = {"a": {"b": "} {"}, "c": {}, "d": "x" * 200}
    (tmp_path / "pages.json").write_text(
        json.dumps(pages).replace('{"n": 7', '{"n": 0, "n": 7')
    )
    assert spark.conf.get("spark.sql.mapKeyDedupPolicy") == "EXCEPTION"
    assert collect_dicts(json_records.read_json_records(spark, str(tmp_path))) == pages


def test_reads_gzipped_json_array(spark, tmp_path, either_file_size):
    pages = [{"n": i} for i in range(100)]
    (tmp_path / "pages.json.gz").write_bytes(gzip.compress(json.dumps(pages).encode()))
    (tmp_path / "stray.json.gz").write_bytes(
        gzip.compress(json.dumps(pages).encode() + b"}")
    )
    assert collect_dicts(json_records.read_json_records(spark, str(tmp_path))) == pages
    assert large_files.read_texts(spark, str(tmp_path), "}")[0].isEmpty()


def test_malformed_json_file_is_rejected_entirely(spark, tmp_path, either_file_size):
    doc = '[{"a": "b"}]'
    invalid = [
        doc[:-1],
        f"{doc}]",
        f"{doc},{doc}",
        f'{doc}],"end":0}}',
        "[{'a': 1}]",
        "[{}, null]",
    ]
    invalid += ['[{"a": NaN}]', "[{},]", "[[]]", '["{}"]', "{}", "null", " "]
    invalid += [f"{doc}}}", '[{}, {"a": "b}]', "[{} {}]"]
    for i, text in enumerate([*invalid, "[]"]):
        (tmp_path / f"{i}.json").write_text(" " * 99 + text)

    scan = json_records.scan_json(spark, str(tmp_path))

    assert json_records.explode_json_records(scan).isEmpty()
    assert json_records.unreadable_files(scan).count() == len(invalid)


def test_json_lines_preserve_order_across_input_splits(spark, tmp_path):
    pages = [{"n": i} for i in range(900)]
    (tmp_path / "a.jsonl").write_text(
        "\n".join(map(json.dumps, pages[:200])) + "\n\n{},{}\n{cut"
    )
    (tmp_path / "b.jsonl").write_text("\n".join(map(json.dumps, pages[200:])))
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        scan = json_records.scan_json(spark, str(tmp_path), json_lines=True)
        assert scan.rdd.getNumPartitions() > 2
        assert collect_dicts(json_records.explode_json_records(scan)) == pages
        assert json_records.unreadable_files(scan).first().file_path.endswith("a.jsonl")


def test_metadata_columns_are_read_from_header(spark, tmp_path, either_file_size):
    text = (
        'id,"home,page",title\r\n1,NA,"a ""b"",\nc\\"\r\n\r\n2\r\n 3 ,x,y,' + "z" * 99
    )
    (tmp_path / "export.csv").write_bytes(text.encode())

    columns = metadata_csv.read_header_columns(spark, str(tmp_path))
    df = metadata_csv.read_metadata_csv(spark, str(tmp_path), columns).drop("file_path")

    assert df.columns == ["id", "home,page", "title"]
    assert_same_rows(
        df, [("1", None, 'a "b",\nc\\'), ("2", None, None), (" 3 ", "x", "y")]
    )


def test_metadata_header_mismatch_raises(spark, tmp_path, either_file_size):
    (tmp_path / "export.csv").write_text("title,id\n" + "Heat,1\n" * 20)
    with pytest.raises(SPARK_FAILURES, match="export.csv"):
        metadata_csv.read_metadata_csv(spark, str(tmp_path), ["id", "title"]).collect()


def test_metadata_edge_cases_match_reference_parser(spark, tmp_path, either_file_size):
    expected = []
    for file_id, _, text in generate_edge_case_tables()["metadata_files"]:
        (tmp_path / f"{file_id}.csv").write_bytes(text.encode())
        expected += brute_force.parse_csv_records(text)
    df = metadata_csv.read_metadata_csv(spark, str(tmp_path), line_separator="\n")
    assert_same_rows(df.drop("file_path"), expected)


@pytest.mark.parametrize("name", ["export.csv", "export.csv.gz"])
def test_preserves_unescaped_quotes_and_quoted_newlines(
    spark, tmp_path, either_file_size, name
):
    fields = [
        '12" Single',
        '"a\r\nb"',
        '"x\n\n""y"",\n"',
        '"q"rest"',
        'a""b',
        '""""',
        '"\n1,é"',
    ]
    text = "id,title\n" + "".join(f"{a},{b}\n" for a in fields for b in fields)
    content = ("\N{BYTE ORDER MARK}" + text).encode()
    (tmp_path / name).write_bytes(
        gzip.compress(content) if name.endswith(".gz") else content
    )
    df = metadata_csv.read_metadata_csv(spark, str(tmp_path), ["id", "title"])
    assert_same_rows(
        df.drop("file_path"), list(csv.reader(io.StringIO(text, newline="")))[1:]
    )


def test_unterminated_quote_raises(spark, tmp_path, either_file_size):
    (tmp_path / "export.csv").write_text('id,title\n1,"Heat\n' + "2,Up\n" * 30)
    with pytest.raises(SPARK_FAILURES, match="never closed in .*export.csv"):
        metadata_csv.read_metadata_csv(spark, str(tmp_path), ["id", "title"]).collect()


def test_rating_lines_are_split_into_valid_and_rejected(spark, tmp_path):
    malformed = [" ", "1,2,NaN,4", f"{2**63},2,3,4", "1,2,3", "1,2,3,4,"]
    lines = ["1,2,3.5,4", ratings_csv.HEADER, "", " -1 ,, 4, ", *malformed]
    (tmp_path / "ratings.csv").write_bytes("\r\n".join(lines).encode())

    valid = ratings_csv.read_ratings_csv(spark, str(tmp_path))
    rejected = ratings_csv.select_rejected_lines(
        ratings_csv.scan_ratings_csv(spark, str(tmp_path))
    )

    assert_same_rows(valid, [(1, 2, 3.5, 4), (-1, None, 4.0, None)])
    assert sorted(text for _, text in to_sorted_rows(rejected)) == sorted(malformed)


def test_unpacked_files_sort_by_id_with_bounded_directory_fanout(spark, tmp_path):
    ids = [-(2**63), *range(-35, 70), 2**63 - 1]
    rows = [(file_id, "same name.json", "[]") for file_id in reversed(ids)]
    files = table(spark, "file_id bigint, file_name string, file_text string", rows)
    output_dir = delivery.unpack_files(files, str(tmp_path / "files"))

    paths = spark.read.text(output_dir, recursiveFileLookup=True).select(
        "_metadata.file_path"
    )
    paths_with_ids = paths.withColumn(
        "file_id", delivery.unpacked_file_id(col("file_path"))
    )
    assert [file_id for _, file_id in sorted(paths_with_ids.collect())] == ids
    assert (
        max(len(list(path.iterdir())) for path in tmp_path.rglob("*") if path.is_dir())
        == 32
    )
