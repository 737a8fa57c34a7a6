"""The flagship summary over the ledger derived from orders matches independently known numbers."""

from __future__ import annotations

import pytest

from datafolder import data_root
from tierbook.plans.stand_in import segmentation_on_orders_stand_in

# Customers, accumulated and redeemed per tier (1, 2, 3) of the stand-in ledger at each data size.
KNOWN = {
    "sf0.001": [(3, 5237, 587), (138, 829871, 216308), (9, 101003, 28742)],
    "sf0.01": [(28, 40651, 10568), (1382, 8337708, 2175850), (90, 1017747, 279937)],
    "sf0.1": [(249, 366804, 107739), (13850, 83283326, 21991046), (900, 10158397, 2751179)],
}


@pytest.mark.parametrize("size", sorted(KNOWN))
def test_stand_in_tiers(spark, size):
    rows = segmentation_on_orders_stand_in(spark, f"{data_root()}/{size}").orderBy("tier").collect()
    assert [(r.customer_count, r.accumulated, r.redeemed) for r in rows] == KNOWN[size]
