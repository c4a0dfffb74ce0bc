"""Text-line parsers, quarantine, writers and the raw-file reader.

Every line here is made up for the test, including the deliberately malformed
ones (junk tokens, non-ASCII digits, numbers beyond 64 bits, stray separators).
"""

from __future__ import annotations

import os

from tessera.sources.text import (
    parse_adjacency_lines,
    parse_integer_lines,
    parse_label_lines,
    parse_matrix_lines,
    parse_vector_lines,
    quarantine_report,
    read_text_files,
)
from tessera.sources.writers import (
    read_matrix_text,
    read_vector_text,
    write_matrix_text,
    write_vector_text,
)

LINES = "file string, line_no bigint, line string"


def lines(spark, file, texts):
    return spark.createDataFrame([(file, i + 1, t) for i, t in enumerate(texts)], LINES)


def valid(parsed, *cols):
    return [tuple(r[c] for c in cols) for r in parsed.valid().orderBy("line_no").collect()]


def bad_numbers(parsed):
    return sorted(r.line_no for r in parsed.quarantine().collect())


def test_integer_lines(spark):
    texts = ["1\r", " 2\t", "+7", "007", "-0", "x", "1.5", "", "1 2", "١٢", "99999999999999999999", "-9223372036854775808"]
    p = parse_integer_lines(lines(spark, "integers/a.txt", texts))
    assert valid(p, "value") == [(1,), (2,), (7,), (7,), (0,), (-(2**63),)]
    assert bad_numbers(p) == [6, 7, 8, 9, 10, 11]
    assert {r.file: r.n_bad for r in p.bad_counts().collect()} == {"integers/a.txt": 6}


def test_adjacency_lines(spark):
    texts = ["0 1 2 ", "5", "3\t4  4", "", "1 x", "7 8.0", "\t9 10\r"]
    p = parse_adjacency_lines(lines(spark, "graph/edgelist-0.txt", texts))
    assert valid(p, "src", "neighbors") == [(0, [1, 2]), (5, []), (3, [4, 4]), (9, [10])]
    assert bad_numbers(p) == [4, 5, 6]


def test_label_lines(spark):
    texts = ["5 a b c", "5", "6  Spaced  title ", "x title", " 7 lead", "8 Søjoor 山\r"]
    p = parse_label_lines(lines(spark, "graph/idslabels-0.txt", texts))
    assert valid(p, "id", "label") == [(5, "a b c"), (6, " Spaced  title "), (8, "Søjoor 山\r")]
    assert bad_numbers(p) == [2, 4, 5]


def test_vector_lines(spark):
    texts = ["0\t0.5", "1.0\t1.5E-5", "2.0 3", "3\t1\t2", "4.5\t1", "x\t1", "5\tNaN", "6\t-2.25\r"]
    p = parse_vector_lines(lines(spark, "graph/vector-0.txt", texts))
    assert valid(p, "id", "value") == [(0, 0.5), (1, 1.5e-5), (2, 3.0), (6, -2.25)]
    assert bad_numbers(p) == [4, 5, 6, 7]


def test_matrix_lines(spark):
    texts = ["0,0\t7.0", "\t1,0\t2.0", "1;0\t2.0", "1,2", "3,4\tx", "5,6\t-1e2"]
    p = parse_matrix_lines(lines(spark, "matrix/c.txt", texts))
    assert valid(p, "i", "j", "value") == [(0, 0, 7.0), (1, 0, 2.0), (5, 6, -100.0)]
    assert bad_numbers(p) == [3, 4, 5]


def test_quarantine_report_uses_each_files_format(spark):
    df = (
        lines(spark, "integers/a.txt", ["1", "x"])
        .unionByName(lines(spark, "graph/idslabels-1.txt", ["3 ok", "3"]))
        .unionByName(lines(spark, "other/z.txt", ["1"]))
    )
    got = {r.file: (r.n_lines, r.n_bad) for r in quarantine_report(df).collect()}
    assert got == {"integers/a.txt": (2, 1), "graph/idslabels-1.txt": (2, 1), "other/z.txt": (1, 1)}


def test_vector_text_round_trip_keeps_doubles_and_order(spark, scratch):
    values = [(3, 0.1 + 0.2), (1, 1e-12), (2, -1e6), (10, 0.25), (7, 3.711405873843806e-05)]
    v = spark.createDataFrame(values, "id bigint, value double").repartition(3)
    path = os.path.join(scratch, "vec")
    write_vector_text(v, path)
    back = read_vector_text(spark, path)
    assert sorted(tuple(r) for r in back.collect()) == sorted(values)
    raw = read_text_files(spark, path).orderBy("file", "line_no").collect()
    assert [int(r.line.split("\t")[0]) for r in raw] == sorted(i for i, _ in values)
    write_vector_text(v.limit(2), path, mode="overwrite")
    assert read_vector_text(spark, path).count() == 2


def test_matrix_text_one_folder_per_operand(spark, scratch):
    cells = [("M", 0, 1, 2.5), ("M", 0, 1, 2.5), ("N", 1, 0, -1.0)]
    df = spark.createDataFrame(cells, "operand string, i bigint, j bigint, value double")
    path = os.path.join(scratch, "mat")
    write_matrix_text(df, path)
    assert sorted(d for d in os.listdir(path) if d.startswith("operand=")) == ["operand=M", "operand=N"]
    assert sorted(tuple(r) for r in read_matrix_text(spark, path).collect()) == sorted(cells)


def test_raw_reader_numbers_lines_across_splits(spark, scratch):
    path = os.path.join(scratch, "raw")
    os.makedirs(path)
    with open(os.path.join(path, "a.txt"), "w") as fh:
        fh.write("".join(f"{i}\n" for i in range(1, 20001)))
    with open(os.path.join(path, "b.txt"), "w") as fh:
        fh.write("x\r\ny\r\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        rows = read_text_files(spark, path, base=path).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    a = sorted((r.line_no, r.line) for r in rows if r.file == "a.txt")
    assert a == [(i, str(i)) for i in range(1, 20001)]
    b = sorted((r.line_no, r.line) for r in rows if r.file == "b.txt")
    assert b == [(1, "x"), (2, "y")]


def test_format_readers_over_raw_files(spark, scratch):
    from tessera.sources.text import read_adjacency, read_integers, read_matrix, read_node_labels, read_vector

    files = {
        "ints": "1\r\n2\r\nx\r\n007",
        "adj": "0 1 2 \n5\n1  x",
        "labels": "5 a b c\n5\n",
        "vec": "0\t0.5\n1.0\t1.5E-5\n2.0 3",
        "cells": "0,0\t7.0\n\t1,0\t2.0\n1;0\t2.0",
    }
    for name, text in files.items():
        os.makedirs(os.path.join(scratch, name))
        with open(os.path.join(scratch, name, "part.txt"), "w") as fh:
            fh.write(text)

    def got(parsed, *cols):
        return [tuple(r[c] for c in cols) for r in parsed.valid().orderBy("line_no").collect()]

    assert got(read_integers(spark, os.path.join(scratch, "ints")), "line_no", "value") == [(1, 1), (2, 2), (4, 7)]
    assert got(read_adjacency(spark, os.path.join(scratch, "adj")), "src", "neighbors") == [(0, [1, 2]), (5, [])]
    labels = read_node_labels(spark, os.path.join(scratch, "labels"))
    assert got(labels, "id", "label") == [(5, "a b c")] and labels.quarantine().count() == 1
    assert got(read_vector(spark, os.path.join(scratch, "vec")), "id", "value") == [(0, 0.5), (1, 1.5e-5), (2, 3.0)]
    assert got(read_matrix(spark, os.path.join(scratch, "cells")), "i", "j", "value") == [(0, 0, 7.0), (1, 0, 2.0)]
