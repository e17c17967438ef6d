"""Names of homes on blank parts, and IDs that IRIs must encode. All rows are
made up."""

from __future__ import annotations

import datetime as dt

import pytest
from hearthgrid.operators.homes import build_homes

NOW = dt.datetime(2024, 7, 1)


@pytest.mark.parametrize("street, number, loose, strict", [
    ("Rue X", "5", "Rue X 5", "Rue X 5"), ("Rue X", "", "Rue X", "ID"), ("Rue X", None, "Rue X", "ID"),
    (None, " 5 ", "5", "ID"), (" ", None, "ID", "ID")])
def test_homes_are_named_after_what_their_address_has(spark, street, number, loose, strict):
    columns = "country postal_code locality admin_region formatted_address latitude longitude place_id place_id_provider"
    requests = spark.createDataFrame([(1, "t", "ID", street, number, *[None] * 9)], "request_id long, tenant_id string, "
                                     "home_id string, street_name string, street_number string, "
                                     + ", ".join(f"{c} string" for c in columns.split()))
    assert build_homes(requests, NOW).first().name == loose
    assert build_homes(requests, NOW, whole_address=True).first().name == strict
