"""Inputs that only look right, and translators that fail, on rows made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from corpusmill.functions.labels import parse_label_list
from corpusmill.functions.text import json_object


def test_label_lists(spark):
    given = ["['a', \"b\"]", " [ 'it\\'s' ] ", "[]", "['a'] x", "[1, 2]", "[['a']]", "['a',]", "a", None, "['None', 'c']"]
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(given)], "i int, x string")
    found = [r.y for r in rows.select("i", parse_label_list("x").alias("y")).orderBy("i").collect()]
    assert found == [["A", "B"], ["IT'S"], [], [], [], [], [], [], [], ["C"]]


def test_json_objects(spark):
    good = ['{}', ' {"a": [1, {"b": 2}]} ', '{"a": "}{"}']
    bad = ['{} x', '{}{}', '{},{}', '[{}]', '1', '"a"', 'null', '{"a": 1', '', None, '{}],[{}', '{}]']
    rows = spark.createDataFrame([(x,) for x in good + bad], "x string")
    assert [r.x for r in rows.filter(json_object(F.col("x")).isNotNull()).collect()] == good
