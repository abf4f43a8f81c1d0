"""Plan shape: no cartesian products, no nested-loop joins, no unpartitioned windows over whole tables."""

from __future__ import annotations

import re

import pytest

from corpusmill.plans import  evaluation


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_prunes_columns_and_pushes_filters(spark, sf0001):
    plan = physical_plan(evaluation.run_scores(spark, sf0001).select("pvid"))
    assert "PushedFilters: [IsNotNull(run_id), EqualTo(run_id," in plan
    assert "ReadSchema: struct<pvid:string,run_id:bigint>" in plan
