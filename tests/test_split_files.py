"""Compare byte-range split reads with whole-file reads. All test data is synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from storegauge.sources import company_exports, splits
from storegauge.sources.folders import DeliveryFolder
from storegauge.sources.headers import read_file_headers
from storegauge.sources.lines import split_file_lines, decode_utf8, decode_utf16
from tests.helpers import collect_sorted_rows, session_setting

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
# Characters containing a 0A or 00 byte; some form a false newline across two code units.
EDGE_CASE_FRAGMENTS = ["上", "ਊ", "਀", "一", "અ一", "一અ", "😊", "\U00012800", "\0"]


def make_delivery_folder(
    spark, path, kind: str, contents: list[bytes]
) -> DeliveryFolder:
    (path / kind).mkdir()
    for index, content in enumerate(contents):
        (path / kind / f"{index:02d}.txt").write_bytes(content)
    return DeliveryFolder(spark, str(path))


def encode_utf16_le_and_be(text: str) -> list[bytes]:
    return [
        f"﻿{text}".encode(encoding, "surrogatepass")
        for encoding in ("utf-16-le", "utf-16-be")
    ]


def collect_non_empty_lines(lines_df) -> list[tuple]:
    return collect_sorted_rows(lines_df.filter("line != ''"))


@pytest.mark.parametrize("split_bytes", [101, 4096])
def test_utf16_split_read_matches_whole_file_read(spark, tmp_path, split_bytes):
    rng = random.Random(split_bytes)
    # The lone surrogates and truncated files are intentionally malformed.
    fragments = [
        *EDGE_CASE_FRAGMENTS,
        "a",
        "\t",
        "\r",
        "\r\n",
        "\n",
        "\ud83d",
        "\ude0a",
    ]
    text = "".join(rng.choices(fragments, k=400))
    contents = encode_utf16_le_and_be(text + "上") + encode_utf16_le_and_be(
        "h\n" + "上" * 150 + "\r\n"
    )
    contents += [content[:-1] for content in encode_utf16_le_and_be("h\r\nlast\r\n")]
    contents += [
        *encode_utf16_le_and_be("only a header"),
        "h\nno mark".encode("utf-16-be"),
        b"\xff",
        b"",
    ]
    folder = make_delivery_folder(spark, tmp_path, "changelog", contents)
    layout = {"first": F.col("header")}
    with session_setting(spark, MAX_PARTITION_BYTES_KEY, str(split_bytes)):
        split_lines_df = folder.numbered_lines("changelog", layout, splits.utf16_lines)
    expected = collect_non_empty_lines(
        split_file_lines(folder.files(), decode_utf16(), layout)
    )
    assert collect_non_empty_lines(split_lines_df) == expected and len(expected) > 60


def test_parallel_read_handles_surrogate_pairs_on_split_boundaries(spark, tmp_path):
    text = "Product\tMarket\tOb Date\t\tM0\r\n"
    product_codes = []
    for boundary in range(1, 6):
        product_codes.append(
            "x" * (boundary * 128 - len(text.encode("utf-16")) // 2 - 1)
            + f"😊上{boundary % 4}"
        )
        text += f"{product_codes[-1]}\tVietnam\t2025-01-05\tGame Revenue (5)\t${boundary}\r\n"
    contents = encode_utf16_le_and_be(text)
    assert contents[1][254:258] == contents[1][1278:1282] == "😊".encode("utf-16-be")
    for index, content in enumerate(contents):
        (tmp_path / str(index)).mkdir()
        folder = make_delivery_folder(
            spark, tmp_path / str(index), "performance", [content]
        )
        with session_setting(spark, MAX_PARTITION_BYTES_KEY, "256"):
            num_partitions = (
                folder._pieces(F.lit(True))
                .select(F.spark_partition_id())
                .distinct()
                .count()
            )
            launches_df = company_exports.launch_revenue(folder)
        assert num_partitions == 6
        assert collect_sorted_rows(launches_df, "product_code", "m0") == sorted(
            zip(product_codes, range(1, 6))
        )


def test_utf8_lines_are_numbered_across_splits(spark, tmp_path):
    text = (
        "﻿a|b\r\n" + "".join(f"{n}|é{'x' * (n % 9)}\r\n\n" for n in range(90)) + "last"
    )
    # The second file intentionally contains an invalid UTF-8 byte.
    folder = make_delivery_folder(
        spark, tmp_path, "catalog", [text.encode(), b"h\n\xff\n"]
    )
    layout = {"first": F.col("header")}
    with session_setting(spark, MAX_PARTITION_BYTES_KEY, "128"):
        split_lines_df = folder.numbered_lines("catalog", layout, splits.utf8_lines)
    assert collect_non_empty_lines(split_lines_df) == collect_non_empty_lines(
        split_file_lines(folder.files(), decode_utf8(), layout)
    )


def test_headers_from_file_prefixes_match_whole_file_read(spark, tmp_path):
    long_header = "a\t" + "上😊" * 40
    exports = [
        *encode_utf16_le_and_be(f"{long_header}\r\n" + "row\r\n" * 90),
        *encode_utf16_le_and_be("a\t上"),
    ]
    make_delivery_folder(
        spark, tmp_path, "changelog", [*exports, *encode_utf16_le_and_be(""), b"\xff"]
    )
    make_delivery_folder(
        spark, tmp_path, "catalog", [b"| a | b |\r\n" * 90, b"\xef\xbb\xbf", b"\nlate"]
    )
    make_delivery_folder(spark, tmp_path, "unknown", [b"a,b\n" * 90])
    # The last file intentionally has an unterminated quote.
    mappings = ['a,"' + "b\n" * 70 + '"\n1,2\n', "a,b", '﻿a,"b\n' + "1,2\n" * 9]
    folder = make_delivery_folder(
        spark, tmp_path, "mapping", [text.encode() for text in mappings]
    )
    with session_setting(spark, MAX_PARTITION_BYTES_KEY, "128"):
        headers = read_file_headers(folder).collect()
    assert sorted(headers) == sorted(read_file_headers(folder.files()).collect())
    columns_by_file = {(row.kind, row.file_id): row.column_names for row in headers}
    assert (
        columns_by_file["changelog", 1]
        == columns_by_file["changelog", 2]
        == long_header.split("\t")
    )
    assert columns_by_file["mapping", 1] == ["a", "b\n" * 70]
    assert (
        columns_by_file["catalog", 1],
        columns_by_file["catalog", 2],
        columns_by_file["unknown", 1],
    ) == (["a", "b"], [], [])


def test_file_prefix_is_bounded_regardless_of_file_size(spark, tmp_path):
    folder = make_delivery_folder(
        spark, tmp_path, "catalog", [b"a|b\n" * 50_000, b"a|b\n1|2"]
    )
    prefixes = collect_sorted_rows(
        folder.openings(3), "file_name", "file_bytes", "is_whole"
    )
    assert prefixes == [("00.txt", b"a|b\n" * 3, False), ("01.txt", b"a|b\n1|2", True)]
