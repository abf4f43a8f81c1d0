"""Values survive a round trip through files; the rows, with much that files use themselves, are made up for the tests."""

from __future__ import annotations

import tempfile
from collections import Counter
from pathlib import Path

import pytest

from corpusmill.plans.corpora import leaked_texts
from corpusmill.sources.files import write_jsonl

NASTY = ['"', '""', '\\', '\\"', 'a "b", c', ',', 'line\nbreak', 'line\r\nbreak', '\r', '\n', '  blanks  ', '\ttab\t', "'", '#x', '\x01\x1f',
         '007', 'ü😀\u2028', '\\n', 'ends with \\', '"quoted"', ';', '\x0b', 'x' * 50_000, '\xa0', '-', '\ufeffmark', 'nul\x00inside']
MISSING = ["", " ", "None", "nan", "NaN", "NA", "N/A", "n/a", "NULL", "null", "<NA>", "#N/A", None]


def test_leaked_texts(spark):
    split = lambda text, name, n: [("p", text, ["A"], {"A": 1.0}, "A", name)] * n
    rows = split('both "\n\u2028 é\\', "train", 2) + split('both "\n\u2028 é\\', "dev", 3) + split("Train", "train", 1) + split("train", "dev", 1)
    path = tempfile.mkdtemp(prefix="json-")
    write_jsonl(spark.createDataFrame(rows, "pvid string, text string, labels array<string>, cats map<string,double>, stratum string, split string"),
                path, partition_by=["split"])
    assert Counter(tuple(r) for r in leaked_texts(spark, path).collect()) == Counter(
        [('both "\n\u2028 é\\', 2, 3, 5, True), ("Train", 1, 0, 1, False), ("train", 0, 1, 1, False)])
    (Path(path) / "split=dev" / "more.json").write_text('{"pvid": "p", "text": "cut o\n')
    with pytest.raises(Exception, match="unreadable corpus line"):
        leaked_texts(spark, path).collect()
