"""Replacing text datasets: by any process, in one step, and only where they were made for it."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest

from kestrel.sources.sinks import OutputExistsError, data_folder, read_lines, write_lines

REPLACE = """
import sys
from kestrel.session import get_session
from kestrel.sources.sinks import write_lines
spark = get_session("local[1]")
write_lines(spark.createDataFrame([("new",)], "line string"), sys.argv[1], "overwrite")
"""


def lines(spark, path):
    return sorted(r.line for r in read_lines(spark, path).collect())


def test_another_process_replaces_a_dataset(spark, scratch):
    path = os.path.join(scratch, "data")
    write_lines(spark.createDataFrame([("old",), ("older",)], "line string"), path, "overwrite")
    reader = read_lines(spark, path)
    subprocess.run([sys.executable, "-c", REPLACE, path], check=True, cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    assert lines(spark, path) == ["new"]
    # A reader that started before still has what it began with.
    assert sorted(r.line for r in reader.collect()) == ["old", "older"]
    write_lines(spark.createDataFrame([("more",)], "line string"), path, "append")
    assert lines(spark, path) == ["more", "new"]


def test_an_unfinished_replacement_is_not_read(spark, scratch):
    path = os.path.join(scratch, "data")
    write_lines(spark.createDataFrame([("old",)], "line string"), path, "overwrite")
    os.makedirs(f"{path}/version=2")
    with open(f"{path}/version=2/part-0.txt", "w") as file:
        file.write("half\n")
    assert lines(spark, path) == ["old"]
    write_lines(spark.createDataFrame([("new",)], "line string"), path, "overwrite")
    assert lines(spark, path) == ["new"] and data_folder(spark, path).endswith("version=3")


def test_folders_of_others_are_refused(spark, scratch):
    path = os.path.join(scratch, "theirs")
    os.makedirs(path)
    for mode in ("overwrite", "errorifexists"):
        with pytest.raises(OutputExistsError):
            write_lines(spark.createDataFrame([("x",)], "line string"), path, mode)
    write_lines(spark.createDataFrame([("kept",)], "line string"), f"{scratch}/plain")
    with pytest.raises(OutputExistsError):
        write_lines(spark.createDataFrame([("x",)], "line string"), f"{scratch}/plain", "overwrite")
    assert lines(spark, f"{scratch}/plain") == ["kept"]
