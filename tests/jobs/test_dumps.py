"""Test that CSV dumps load losslessly regardless of line endings and file splits."""

import csv
import gzip
import random

import pytest
from marketmill.providers import NEWS
from marketmill.session import materialize
from marketmill.sources.csv_copy import read_csv, write_csv
from tests.support.compare import assert_rows
from tests.support.documents import LOADED_AT

BYTE_ORDER_MARK = chr(0xFEFF)
TEXT_FRAGMENTS = [
    '"',
    '""',
    ",",
    "\n",
    "\r",
    "\r\n",
    " ",
    "\\",
    "é😀",
    "text",
    BYTE_ORDER_MARK,
]


@pytest.fixture
def rows():
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12))) or None
        for _ in range(600)
    ]
    return [
        (f"{BYTE_ORDER_MARK}[]", LOADED_AT),
        ("long\n" * 500, None),
        *zip(texts[::2], texts[1::2]),
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_single_file_across_multiple_splits(
    spark, settings, tmp_path, rows, line_end
):
    settings({"spark.sql.files.maxPartitionBytes": "1000"})
    with open(tmp_path / "dump.csv", "w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file, lineterminator=line_end, quoting=csv.QUOTE_MINIMAL)
        writer.writerows([("_loaded_at", "VALUE"), *(row[::-1] for row in rows)])
    assert_rows(
        read_csv(spark, NEWS, f"{tmp_path}/dump.csv", header=True),
        NEWS.raw_schema,
        rows,
    )


def test_round_trip(spark, raw, tmp_path, rows):
    write_csv(raw(NEWS, *rows), NEWS, f"{tmp_path}/dump")
    assert_rows(read_csv(spark, NEWS, f"{tmp_path}/dump"), NEWS.raw_schema, rows)


def test_records_within_one_split_are_not_shuffled(spark, raw, tmp_path, rows, capsys):
    write_csv(raw(NEWS, *rows), NEWS, f"{tmp_path}/dump")
    read_csv(spark, NEWS, f"{tmp_path}/dump").explain()
    assert "hashpartitioning" not in capsys.readouterr().out


def count_sort_input_rows(df):
    """Execute ``df`` and return the input row count of each Sort node in its physical plan."""

    def visit(node, is_sort_input):
        for metric in ("numOutputRows", "pythonNumRowsReceived"):
            if is_sort_input and node.metrics().contains(metric):
                yield node.metrics().apply(metric).value()
                is_sort_input = False
        for i in range(node.children().size()):
            yield from visit(
                node.children().apply(i), is_sort_input or node.nodeName() == "Sort"
            )

    df.collect()
    return list(visit(df._jdf.queryExecution().executedPlan(), False))


def test_header_detection_does_not_sort_all_lines(
    spark, settings, monkeypatch, tmp_path
):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.files.minPartitionNum": "1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
        }
    )
    texts = [f"{number}\nmore" for number in range(2000)]
    sort_counts = []
    lines = ["VALUE,_loaded_at", *(f'"{text}",{LOADED_AT}' for text in texts)]
    swapped_column_lines = [
        "_loaded_at,VALUE",
        *(f'{LOADED_AT},"{text}"' for text in texts),
    ]
    (tmp_path / "one.csv").write_text("\n".join(lines))
    (tmp_path / "other.csv").write_text("\n".join(swapped_column_lines))

    def materialize_spy(df):
        sort_counts.extend(count_sort_input_rows(df))
        return materialize(df)

    monkeypatch.setattr("marketmill.sources.csv_copy.materialize", materialize_spy)
    actual = read_csv(spark, NEWS, str(tmp_path), header=True)
    assert_rows(actual, NEWS.raw_schema, [(text, LOADED_AT) for text in texts] * 2)
    assert 0 < max(sort_counts + count_sort_input_rows(actual)) <= 10


@pytest.mark.parametrize("text", ["one\n", "a,b,c\n", '"open,b\n', '"a"x,b\n'])
def test_malformed_record_raises(spark, tmp_path, text):
    (tmp_path / "dump.csv").write_text(text)
    with pytest.raises(Exception, match="malformed CSV record"):
        read_csv(spark, NEWS, f"{tmp_path}/dump.csv").collect()
