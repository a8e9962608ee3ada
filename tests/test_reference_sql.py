"""Every query with a reference statement returns exactly the DuckDB rows."""

import pytest

from fleetpulse.plans import landed, stored
from fleetpulse.reference_sql import reference_sql
from tests.compare import assert_same_rows
from tests.conftest import data_dir

ORDERED = {"list_intervals", "memory_rollup", "counter_names"}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_matches_reference(spark, name, scale):
    folder = data_dir(scale)
    module = landed if hasattr(landed, name) else stored
    df = getattr(module, name)(spark, folder)
    assert_same_rows(df, folder, reference_sql()[name], ordered=name in ORDERED)
