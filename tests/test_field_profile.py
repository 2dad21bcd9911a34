"""The profile of fields on hand-worked messages, which are made up."""

from __future__ import annotations

import json
from decimal import Decimal

from gamelake.functions.events import KINDS
from gamelake.operators.quality import raw_field_profile
from gamelake.sources.tables import RAW_SCHEMA


def test_fields_by_version_and_type(spark):
    place = lambda offset: json.dumps({"topic": "t", "partition": 0, "offset": offset, "CreateTime": 1000 * offset})
    chests = [
        ('{"app_version":"1","a":1,"cards_received":[{"k":1},{"k":"x"},{"k":2.5},7]}', place(1)),
        ('{"app_version":"1","a":1,"cards_received":[{"k":1},{"k":"x"},{"k":2.5},7]}', place(1)),
        ('{"app_version":"1","a":null,"cards_received":{}}', place(2)),
        ('{"app_version":"1"}', place(3)),
        ('{"app_version":7,"A":true,"a":1e300}', place(4)),
        ("{}", place(5)),
        ("[1]", place(6)),
        ("no json", place(7)),
        (None, place(8)),
    ]
    raw = {k.name: spark.createDataFrame(chests if k.name == "chests" else [], RAW_SCHEMA) for k in KINDS}
    rows = raw_field_profile(raw).collect()
    found = {tuple(r)[1:4]: (r.messages, r.share_pct, r.first_record_time.second, r.last_record_time.second) for r in rows}
    third, half = Decimal("33.33"), Decimal("50.00")
    assert {r.table_name for r in rows} == {"raw_chest_openings"} and len(rows) == len(found)
    assert found == {
        ("1", "app_version", "string"): (3, Decimal(100), 1, 3),
        ("1", "a", "number"): (1, third, 1, 1),
        ("1", "a", "null"): (1, third, 2, 2),
        ("1", "cards_received", "array"): (1, third, 1, 1),
        ("1", "cards_received", "object"): (1, third, 2, 2),
        ("1", "cards_received[].k", "number"): (1, third, 1, 1),
        ("1", "cards_received[].k", "string"): (1, third, 1, 1),
        (None, "app_version", "number"): (1, half, 4, 4),
        (None, "A", "boolean"): (1, half, 4, 4),
        (None, "a", "number"): (1, half, 4, 4),
    }
