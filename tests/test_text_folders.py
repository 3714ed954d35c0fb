"""Streams over folders of plain text files."""

import os

import pytest

from streamgrid.streaming import patterns, queries

from file_stream import scratch

LINES = ["-73.9, 40.7", "", "not a point", "-73.9, 40.7", "-74.0, 40.8\r", " ", "-73.95, 40.75", "é, 1", "-73.5, 40.5"]


def add_file(folder, number, lines):
    path = f"{folder}/part-{number:03d}.txt"
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write("".join(f"{line}\n" for line in lines))
    os.utime(path, (1_700_000_000 + number, 1_700_000_000 + number))


def test_words_of_a_text_folder_are_counted(spark):
    folder, out, checkpoint = scratch("text"), scratch("out") + "/t", scratch("ck")
    add_file(folder, 0, ["a b a", "b"])
    patterns.word_count_text_folder(spark, folder, out, checkpoint, max_files_per_trigger=1)
    add_file(folder, 1, ["a"])
    patterns.word_count_text_folder(spark, folder, out, checkpoint, max_files_per_trigger=1)
    counts = patterns.read_word_counts(spark, out).groupBy("word").sum("cnt").collect()
    assert dict(map(tuple, counts)) == {"a": 3, "b": 2}
