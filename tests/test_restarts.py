"""Stored tables and document checks hold after a stopped run or a damaged file."""

import pytest

from fxloom.functions.scalar import parse_json
from fxloom.sources.sinks import VersionedTable


def test_stopped_write_does_not_block_later_ones(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.write(spark.range(1))
    (tmp_path / "v2").mkdir()  # a write that stopped before it was complete
    table.write(spark.range(2))
    assert table.read().count() == 2


def test_batch_that_runs_again_reads_what_it_read_first(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.write(spark.range(1), version=1)
    table.write(spark.range(2), version=2)
    assert table.read(before=2).count() == 1
    assert table.read(before=1) is None
    assert table.write(spark.range(9), version=2).count() == 2


@pytest.mark.parametrize(
    "text, valid",
    [('{"a": 1}', True), (" [1, 2] ", True), ("3", True), ('{"a": 1} junk', False), ("1, 2", False), ("1] [2", False), ("", False), (None, False), ('{"a": 1, "a": 2}', False), ('{"a"', False)],
)
def test_exactly_one_json_value(spark, text, valid):
    row = spark.createDataFrame([(text,)], "t string").select(parse_json("t").isNotNull()).first()
    assert row[0] is valid
