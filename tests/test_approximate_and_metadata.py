"""Approximate jobs within their stated error of the exact answer, and the metadata
view against Python's own JSON reading."""

import json
import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from fitspark import jobs
from fitspark.functions.numbers import pace
from fitspark.operators import runs
from tests.conftest import data_dir


def test_pace_quantiles_within_one_percent_rank(spark):
    for scale in ("sf0.01", "odd"):
        folder = data_dir(scale)
        w = jobs.table(spark, folder, "workouts")
        rows = runs.with_start_ts(runs.filter_min_distance(runs.filter_type(w)))
        rows = rows.where(F.col("start_ts").isNotNull()).select(
            F.trunc(F.to_date("start_ts"), "month").alias("month"), pace("duration", "distance_qty").alias("pace")
        ).where(F.col("pace").isNotNull())
        paces = defaultdict(list)
        for r in rows.collect():
            paces[r.month].append(r.pace)
        got = {r.month: r for r in jobs.pace_quantiles_by_month(spark, folder).collect()}
        assert set(got) == set(paces)
        for month, values in paces.items():
            values.sort()
            n = len(values)
            assert got[month].runs == n
            slack = max(1, math.floor(0.01 * n))
            for q, v in ((0.5, got[month].p50), (0.9, got[month].p90)):
                target = math.ceil(q * n)
                ranks = [i + 1 for i, x in enumerate(values) if x == v]
                assert ranks, (month, q, v)
                assert min(abs(rk - target) for rk in ranks) <= slack, (month, q)


def test_distinct_incoming_ids_within_two_percent(spark):
    for scale in ("sf0.01", "odd"):
        folder = data_dir(scale)
        _, described = jobs._described(spark, folder)
        objects = described.where(F.col("element_type") == "object")
        exact_ids = objects.where(F.col("id").isNotNull()).select("id").distinct().count()
        got = jobs.distinct_incoming_ids(spark, folder).first()
        assert got.elements == objects.count()
        assert abs(got.ids - exact_ids) <= 0.02 * exact_ids


def _strict(text):
    def refuse(name):
        raise ValueError(name)

    try:
        return json.loads(text, parse_constant=refuse)
    except (ValueError, TypeError):
        return None


def _canonical(value):
    if isinstance(value, float) and value.is_integer():
        return int(value)
    if isinstance(value, dict):
        return {k: _canonical(v) for k, v in value.items()}
    if isinstance(value, list):
        return [_canonical(v) for v in value]
    return value


def test_metadata_fields_match_python_json(spark):
    folder = data_dir("odd")
    expected = Counter()
    for wid, text in zip(*pq.read_table(f"{folder}/workouts.parquet", columns=["id", "metadata"]).to_pydict().values()):
        doc = _strict(text) if text is not None else None
        if isinstance(doc, dict):
            for key, value in doc.items():
                expected[(wid, key, json.dumps(_canonical(value), sort_keys=True))] += 1
    got = Counter(
        (r.id, r.key, json.dumps(_canonical(json.loads(r.value)), sort_keys=True))
        for r in jobs.metadata_fields(spark, folder).collect()
    )
    assert got == expected


def test_read_payloads_against_python_json(spark):
    for scale in ("sf0.01", "odd"):
        folder = data_dir(scale)
        table = pq.read_table(f"{folder}/payloads.parquet", columns=["payload_id", "received_at", "body"]).to_pydict()
        order = sorted(zip(table["received_at"], table["payload_id"]))
        expected = {
            pid: (order.index((ts, pid)) + 1, isinstance(_strict(body), dict))
            for pid, ts, body in zip(table["payload_id"], table["received_at"], table["body"])
        }
        got = {r.payload_id: (r.arrival_seq, r.body_ok) for r in jobs.read_payloads(spark, folder).collect()}
        assert got == expected
