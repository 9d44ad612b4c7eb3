"""Envelope documents cut into parts, against reading them whole."""

from __future__ import annotations

import json
import os
import random

import pytest

from faultline.session import temporary_setting
from faultline.sources.envelopes import read_binary_files, read_envelopes, unreadable_files
from faultline.sources.largefiles import _pieces, read_large_envelopes


def made_up_value(rng, depth=0):
    kind = rng.randrange(8 if depth < 3 else 4)
    if kind < 3:
        return "".join(rng.choice('ab{}[],:"\\\n é🙂') for _ in range(rng.randrange(12)))
    if kind < 4:
        return rng.choice([None, True, 1, -2.5])
    if kind < 6:
        return [made_up_value(rng, depth + 1) for _ in range(rng.randrange(4))]
    return {f"k{i}{rng.choice('{}[]')}": made_up_value(rng, depth + 1) for i in range(rng.randrange(4))}


def documents():
    rng = random.Random(5)
    out = {}
    for n in range(12):
        members = {f"m{i}": [made_up_value(rng) for _ in range(rng.choice([0, 1, 40]))] if rng.random() < .7 else made_up_value(rng) for i in range(n % 5)}
        out[f"good{n}"] = json.dumps(members, ensure_ascii=n % 2 == 0, indent=rng.choice([None, 1])) + rng.choice(["", "\n", " \n\t"])
    many = json.dumps({"x_generated": [{"i": i, "t": {"a": "}{"}} for i in range(300)]})
    out |= {"many": many, "lines": many.replace("}}, ", "}}\n,\n"), "cut1": many[:-1], "cut2": many[:-2], "cut3": many[:-3], "cut_half": many[:len(many) // 2],
            "twice": many + many, "more": many + "}", "text_after": many + " x", "no_comma": many.replace('}}, {"i": 200', '}} {"i": 200'),
            "last_comma": many.replace("}}]", "}},]"), "list": f"[{many}]", "list_inside": f'[{{"a": {many}}}]', "empty": "", "blank": " \n", "word": "x", "nothing": "{}",
            "escape": many.replace('"}{"', '"\\}{"', 1), "comma_end": many + ",",
            "same_name": '{"a": [' + ",".join(['{"k": 1}'] * 60) + '], "b": 1, "a": [{"k": 2}]}'}
    return {k: v.encode() for k, v in out.items()} | {"bytes_after": many.encode() + b"\xff", "bytes": many.encode().replace(b"}{", b"\xff{", 1)}


def rows(df):
    return sorted((r["path"].rsplit("/", 1)[1], r["envelope_key"], r["position"], json.dumps(json.loads(r["record"]), sort_keys=True) if r["record"] else None)
                  for r in df.collect())


@pytest.mark.parametrize("split_bytes, part_bytes", [(128 << 20, 1 << 20), (700, 150), (97, 1)])
def test_parts_mean_the_same(spark, scratch, split_bytes, part_bytes):
    for name, content in documents().items():
        with open(os.path.join(scratch, f"{name}.json"), "wb") as f:
            f.write(content)
    files = read_binary_files(spark, scratch)
    with temporary_setting(spark, "spark.sql.files.maxPartitionBytes", str(split_bytes)), temporary_setting(spark, "spark.sql.files.openCostInBytes", "0"):
        records, bad = read_large_envelopes(spark, scratch, part_bytes=part_bytes)
        found, refused = rows(records), {r["path"].rsplit("/", 1)[1]: r["reason"] for r in bad.collect()}
    assert refused == {r["path"].rsplit("/", 1)[1]: r["reason"] for r in unreadable_files(files).collect()}
    assert found == rows(read_envelopes(files)) and len(found) > 600


def test_text_is_read_from_the_files_once(spark, scratch):
    with open(os.path.join(scratch, "one.json"), "w") as f:
        f.write('{"a": [{"b": "}[\\\\\\"{"}, {}]}')
    pieces = _pieces(spark, scratch, "*.json")
    assert not [f for f in pieces.inputFiles() if f.endswith(".json")]  # later steps read the stored counts instead
    counts = pieces.orderBy("piece").select("text", "odd", "braces0", "brackets0", "braces1", "brackets1").collect()
    assert [tuple(r) for r in counts] == [('{"a": [{"b": "', 1, 2, 1, -1, 0), ('[\\\\\\"{"', 1, 1, 1, -1, 0), (", {", 0, 0, 0, 0, 0), ("]", 0, -1, -1, 0, 0)]
