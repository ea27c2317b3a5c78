"""Delimited text keeps cells as they are."""

from shopsense.session import work_path
from shopsense.sinks.delimited import write_delimited
from shopsense.sources.delimited import read_delimited, read_delimited_raw


def test_cells_survive_a_round_trip(spark):
    cells = ["a\nb", "a\r\nb", "\n", 'say "x", then', "back\\slash", 'end\\"', " spaced ", "", None, "$|,;", "É"]
    rows = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, cell string")
    for sep in ",$":
        path = work_path(spark, "cells")
        write_delimited(rows, path, sep=sep)
        assert [r.cell for r in read_delimited(spark, path, rows.schema, sep).orderBy("i").collect()] == cells
        assert {r.cell for r in read_delimited_raw(spark, path, ["i", "cell"], sep).collect()} == set(cells)
