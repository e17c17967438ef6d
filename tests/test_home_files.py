"""Jobs over stored home files, on files made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from hearthgrid.operators.panels import expand_panel_templates

HOME = "FR-75001-RUE8-01"
SCHEMA = "file_id long, tenant_id string, home_id string, path string, saved_at timestamp, content string"


@pytest.fixture
def stored(spark):
    def build(*files):
        """(home, path, day, content) rows; other content than text is JSON."""
        return spark.createDataFrame(
            [(n, "t", home, path, dt.datetime(2024, 1, day),
              content if content is None or isinstance(content, str) else json.dumps(content))
             for n, (home, path, day, content) in enumerate(files)], SCHEMA)
    return build


def record(**changes):
    return {"smartHomeId": HOME, "country": "FR", "postalCode": "75001", "streetName": "Rue",
            "streetNumber": "8", "name": "Flat", "adminRegion": None,
            "createdBy": {"@id": "urn:agent:1"}} | changes


def test_panel_slots(spark):
    boards = spark.createDataFrame(
        [("t", "h", "b", "M", [(1, "B16A"), (2, "RCD40A"), (9, "B16A"), (None, "x")]), ("t", "h", "c", None, None)],
        "tenant_id string, home_id string, board_id string, template string, "
        "breakers array<struct<position:int,breaker_type:string>>")
    slots = spark.createDataFrame([("M", 1, "Any", "B10A"), ("M", 2, "Any", None), ("M", 3, "Any", "B10A"),
                                   ("M", 4, None, None)],
                                  "template string, position int, allowed_type string, default_breaker string")
    vocabulary = spark.createDataFrame(
        [("platform", "B16A", "Breaker"), ("platform", "Breaker", "Any"), ("t", "RCD40A", "Any"),
         ("platform", "B10A", "Any")], "tenant_id string, class string, superclass string")
    got = {(r.position, r.breaker, r.source, r.disallowed)
           for r in expand_panel_templates(boards, slots, vocabulary).collect()}
    assert got == {(1, "B16A", "installed", False), (2, "RCD40A", "installed", True),
                   (3, "B10A", "default", False), (4, None, "empty", False), (9, "B16A", "installed", True)}
