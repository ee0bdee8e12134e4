"""Delivered-line parsing against an independent Python parser, and line numbering."""

from __future__ import annotations

import json
import os
import re

import pytest
from pyspark.sql import functions as F

from horizonkit.plans import io_jobs
from horizonkit.sources import lines

_SQ = re.compile(r"'((?:[^'\\]|\\.)*)'")


def _reject(_):
    raise ValueError("not a JSON number")


def python_parse(line: str, session: bool):
    """Typed fields of an accepted line, or None when the line is rejected."""
    text = line.strip()
    if not (text.startswith("{") and text.endswith("}")):
        return None
    try:
        obj = json.loads(_SQ.sub(lambda m: json.dumps(m.group(1)), text), parse_constant=_reject)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    names = ["cid", "sessiondate", "sessionids", "pagecount", "viewcount"] if session else ["cid", "eventdate"]
    out = []
    for n in names:
        v = obj.get(n)
        if n == "sessionids":
            if v is not None and not (isinstance(v, list) and all(x is None or (isinstance(x, int) and not isinstance(x, bool)) for x in v)):
                return None
        elif v is not None and (not isinstance(v, int) or isinstance(v, bool)):
            return None
        out.append(tuple(v) if isinstance(v, list) else v)
    return tuple(out)


def _expected(spark, folder, prefix, session):
    raw = spark.read.parquet(os.path.join(folder, "raw_lines.parquet"))
    rows = raw.where(F.col("file_name").startswith(prefix)).dropDuplicates(["file_name", "line_no"]).collect()
    acc = {}
    rej = set()
    for r in rows:
        p = python_parse(r.line, session)
        if p is None:
            rej.add((r.file_name, r.line_no))
        else:
            acc[(r.file_name, r.line_no)] = p
    return acc, rej


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_session_lines_match_python_parser(spark, data_root, odd_dir, which):
    folder = odd_dir if which == "odd" else os.path.join(data_root, which)
    acc, rej = _expected(spark, folder, "sessions-", True)
    got = io_jobs.parse_session_lines(spark, folder)
    assert got.columns == ["file_name", "line_no", "cid", "sessiondate", "sessionids", "pagecount", "viewcount"]
    mine = {(r[0], r[1]): tuple(tuple(v) if isinstance(v, list) else v for v in r[2:]) for r in got.collect()}
    assert mine == acc
    assert rej, "the delivered lines hold rejected session lines"


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_event_lines_match_python_parser(spark, data_root, odd_dir, which):
    folder = odd_dir if which == "odd" else os.path.join(data_root, which)
    acc, rej = _expected(spark, folder, "events-", False)
    got = io_jobs.parse_event_lines(spark, folder)
    mine = {(r.file_name, r.line_no): (r.cid, r.eventdate) for r in got.collect()}
    assert mine == acc
    raw = spark.read.parquet(os.path.join(folder, "raw_lines.parquet")).where(F.col("file_name").startswith("events-"))
    quarantine = lines.rejected_lines(raw)
    assert {(r.file_name, r.line_no) for r in quarantine.collect()} == rej


def test_rejected_lines_report_adds_up(spark, odd_dir):
    rep = {r.file_name: r for r in io_jobs.rejected_lines_report(spark, odd_dir).collect()}
    for prefix, session in (("events-", False), ("sessions-", True)):
        acc, rej = _expected(spark, odd_dir, prefix, session)
        for name in {k[0] for k in acc} | {k[0] for k in rej}:
            assert rep[name].accepted == sum(1 for k in acc if k[0] == name)
            assert rep[name].rejected == sum(1 for k in rej if k[0] == name)
            assert rep[name].lines == rep[name].accepted + rep[name].rejected


def test_hand_made_lines(spark):
    # made-up delivered lines covering each rule
    cases = [
        ("{'cid': 1, 'sessiondate': 5, 'sessionids': [1, 1, 2], 'pagecount': 3, 'viewcount': 4}", True),
        ('  {"cid": 1, "sessiondate": 5, "extra": "x"}  ', True),
        ("{'cid': 1, 'sessionids': None}", False),
        ("{'cid': '1'}", False),
        ("{'cid': 01}", False),
        ("{'cid': 1, 'sessionids': 7}", False),
        ("{'cid': 1, 'sessionids': []}", True),
        ("{'cid': 1", False),
        ("", False),
        ("{'cid': 1} tail", False),
    ]
    df = spark.createDataFrame([("sessions-1.json", i, t) for i, (t, _) in enumerate(cases)], "file_name string, line_no long, line string")
    got = {r.line_no for r in lines.parse_session_lines(df).collect()}
    assert got == {i for i, (_, ok) in enumerate(cases) if ok}


def test_numbered_lines_across_splits(spark, tmp_path):
    folder = tmp_path / "deliveries"
    folder.mkdir()
    expected = set()
    for f in range(3):
        name = f"events-{f:05d}.json"
        body = [f"{{'cid': {f * 1000 + i}, 'eventdate': {i}}}" for i in range(1, 400)]
        (folder / name).write_text("\n".join(body) + "\n")
        expected |= {(name, i + 1, line) for i, line in enumerate(body)}
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        got = lines.read_numbered_lines(spark, str(folder), glob="*.json")
        assert got.rdd.getNumPartitions() > 3
        assert {tuple(r) for r in got.collect()} == expected
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_a_line_holds_exactly_one_object(spark):
    # made-up lines: two objects, trailing text, a word that is no number and brackets that close too early
    bad = ["{'cid': 1} {'cid': 2}", "{'cid': 1}, {'x': 3}", "{'cid': 1} garbage}", "{'cid': 1, 'x': NaN}", "{'cid': 1},0],[{'x': 3}", "{'cid': 1}],[{'x': 3}"]
    good = ["{'cid': 1}", ' {"cid": 1, "x": [1, {"y": "},{"}]} ']
    rows = [("events-1.json", i, x) for i, x in enumerate(bad + good)]
    got = lines.parse_event_lines(spark.createDataFrame(rows, "file_name string, line_no bigint, line string"))
    assert sorted(r.line_no for r in got.collect()) == [6, 7]
