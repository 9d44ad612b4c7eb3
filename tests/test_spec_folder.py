"""Generating feeds from a folder of template and field files."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from faultline.functions.jsonvalues import plain_type
from faultline.plans import generation as GP
from faultline.sources import envelopes as E

# A made-up feed.
TEMPLATE = {"name": "x", "value": 1, "on": True}
FIELDS = {"name": ["a", "b", "c"], "value": [1, 2, 3, 4]}


def test_files_give_the_same_records_as_the_spec_table(spark, scratch):
    for feed in ("one", "two"):
        Path(scratch, f"{feed}.json").write_text(json.dumps(TEMPLATE, indent=1))
        Path(scratch, f"{feed}_field.json").write_text(json.dumps(FIELDS))
    made = GP.generate_from_spec_folder(spark, scratch, ["two"], amount=25, seed=7, rows_per_file=10, out_dir=f"{scratch}/out")
    table = spark.createDataFrame([("two", json.dumps(TEMPLATE), json.dumps(FIELDS), 40, None, None)],
                                  "feed string, template string, field_spec string, amount long, period_start timestamp, period_end timestamp")
    expected = GP.generated_records(spark, table, 7)[1].where("record_id < 25")
    assert made.count() == 25 and made.exceptAll(expected).count() == 0
    files = E.read_binary_files(spark, f"{scratch}/out/two", "*.txt")
    assert files.count() == 3 and E.read_envelopes(files).count() == 25


def test_a_missing_file_is_named(spark, scratch):
    Path(scratch, "one.json").write_text(json.dumps(TEMPLATE))
    with pytest.raises(AnalysisException, match="one_field.json"):
        GP.generate_from_spec_folder(spark, scratch, ["one"], out_dir=f"{scratch}/out")
    assert not Path(scratch, "out").exists()


def test_plain_json_types(spark):
    texts = {"1": "integer", "1.0": "integer", "1e3": "integer", "1.5": "number", "-0.25": "number", "1e300": "integer", "123456789012345678901234567890": "integer",
             "1234567890123456789012345678901234567890123": "integer", '"1"': "string", "true": "boolean", "null": "null", "{}": "object", "[1]": "array",
             "0": "integer", "1.50": "number", "1e-5": "number", "100.00": "integer"}
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", plain_type(F.parse_json("t")).alias("found"))
    assert {r["t"]: r["found"] for r in df.collect()} == texts
