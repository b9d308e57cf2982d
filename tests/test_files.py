"""Reading landed CSV text files from a folder, with files split across many tasks."""

import os
import tempfile

from snaptrail.sources import csv_lines, tables
from snaptrail.sources.files import read_landed_lines
from snaptrail.spec import CRIME


def test_folder_lines_keep_file_order_and_validate_alike(spark, small):
    stored = tables.read_table(spark, small, tables.SNAPSHOT_LINES)
    by_file = {}
    for r in stored.orderBy("file_name", "line_no").collect():
        by_file.setdefault(r.file_name, []).append(r.line)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, lines in by_file.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as out:
            out.write("\n".join(lines) + "\n")
    with open(os.path.join(folder, "notes.txt"), "w") as out:
        out.write("not a snapshot\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        read = read_landed_lines(spark, folder)
        rows = read.collect()
        got = {}
        for r in sorted(rows, key=lambda r: (r.file_name, r.line_no)):
            got.setdefault(r.file_name, []).append(r.line)
        assert got == by_file
        assert {r.file_name for r in rows if r.line_no == 1} == set(by_file)
        mine = {tuple(r) for r in csv_lines.file_violations(read, CRIME).collect()}
        theirs = {tuple(r) for r in csv_lines.file_violations(stored, CRIME).collect()}
        assert mine == theirs
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
