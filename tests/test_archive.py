"""Archives of small files: what goes in, where it lies, and getting single files back."""

from __future__ import annotations

import hashlib
import os
import tarfile

import pytest
from pyspark.sql import functions as F

from kestrel.plans.archive import archive_files, read_index, restore_files
from kestrel.sources.listing import list_tree
from kestrel.sources.sinks import OutputExistsError

JANUARY, MARCH = 1_704_067_200, 1_711_000_000
FILES = {
    "a.txt": (b"one\r\ntwo", JANUARY), "sub/b c+%20.txt": (b"\t x \n\n", JANUARY), "sub/deep/é́ü.bin": (bytes(range(256)) * 40, MARCH),
    "sub/big.bin": (b"0123456789" * 300_000, MARCH), "empty.txt": (b"", MARCH), "_tmp/x.txt": (b"x", MARCH), ".hidden": (b"h", MARCH), "sub/_part": (b"p", JANUARY),
}
VISIBLE = ["a.txt", "sub/b c+%20.txt", "sub/big.bin", "sub/deep/é́ü.bin"]


@pytest.fixture()
def tree(scratch):
    root = os.path.join(scratch, "tree")
    for path, (content, seconds) in FILES.items():
        os.makedirs(os.path.dirname(os.path.join(root, path)), exist_ok=True)
        with open(os.path.join(root, path), "wb") as file:
            file.write(content)
        os.utime(os.path.join(root, path), (seconds, seconds))
    os.makedirs(os.path.join(root, "nothing/here"))
    return root


def state(root):
    return {os.path.join(at, name): (os.stat(os.path.join(at, name)).st_mtime_ns, os.path.getsize(os.path.join(at, name)))
            for at, _, names in os.walk(root) for name in names}


def test_listing_has_every_entry(spark, tree):
    found = {r.path: (r.kind, r.length) for r in list_tree(spark, tree).collect()}
    folders = {"sub": 0, "sub/deep": 0, "_tmp": 0, "nothing": 0, "nothing/here": 0}
    assert found == {p: ("file", len(c)) for p, (c, _) in FILES.items()} | {p: ("dir", 0) for p in folders}


def test_files_come_back_byte_for_byte(spark, tree, scratch):
    before, archive, out = state(tree), f"{scratch}/archive", f"{scratch}/out"
    archive_files(spark, tree, archive)
    got = sorted(tuple(r) for r in restore_files(spark, archive, out).collect())
    assert got == [(p, "2024-01" if FILES[p][1] == JANUARY else "2024-03", len(FILES[p][0]), hashlib.md5(FILES[p][0]).hexdigest()) for p in VISIBLE]
    assert {os.path.relpath(p, out) for p in state(out)} == set(VISIBLE)
    for path in VISIBLE:
        with open(os.path.join(out, path), "rb") as file:
            assert file.read() == FILES[path][0]
    left_out = spark.read.parquet(f"{archive}/left_out").select("path", "reason")
    assert sorted(map(tuple, left_out.collect())) == [(".hidden", "hidden"), ("_tmp/x.txt", "hidden"), ("empty.txt", "empty"), ("sub/_part", "hidden")]
    assert state(tree) == before
    with pytest.raises(OutputExistsError):
        archive_files(spark, tree, archive)


def test_archives_follow_bytes_and_are_plain_tar(spark, tree, scratch):
    for i in range(200):
        with open(os.path.join(tree, f"small{i}"), "wb") as file:
            file.write(b"s")
        os.utime(os.path.join(tree, f"small{i}"), (JANUARY, JANUARY))
    index = archive_files(spark, tree, f"{scratch}/archive")
    assert index.select("archive").distinct().count() == 2
    small = archive_files(spark, tree, f"{scratch}/small", archive_bytes=100_000)
    assert 3 <= small.where("month = '2024-01'").select("archive").distinct().count() <= 4
    for name in (r[0] for r in index.select("archive").distinct().collect()):
        with tarfile.open(f"{scratch}/archive/{name}") as tar:
            for member in tar.getmembers():
                assert tar.extractfile(member).read() == (FILES[member.name][0] if member.name in FILES else b"s")


def test_one_file_is_restored_without_reading_others(spark, tree, scratch):
    archive = f"{scratch}/archive"
    archive_files(spark, tree, archive)
    entry = read_index(spark, archive).where(F.col("path") == "sub/big.bin").head()
    with open(f"{archive}/{entry.archive}", "r+b") as file:
        file.seek(entry.start + 5)
        file.write(b"damage")
    one = restore_files(spark, archive, f"{scratch}/one", F.col("path") == VISIBLE[3])
    assert [r.path for r in one.collect()] == [VISIBLE[3]]
    assert {r.path for r in restore_files(spark, archive, f"{scratch}/month", F.col("month") == "2024-01").collect()} == set(VISIBLE[:2])
    with pytest.raises(Exception, match="damaged"):
        restore_files(spark, archive, f"{scratch}/all")


def test_nothing_to_archive(spark, scratch):
    os.makedirs(f"{scratch}/empty")
    assert archive_files(spark, f"{scratch}/empty", f"{scratch}/archive").count() == 0
    assert restore_files(spark, f"{scratch}/archive", f"{scratch}/out").count() == 0
