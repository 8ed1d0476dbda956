"""Every job with reference SQL returns what the SQL returns, on two datasets.

``sf0.01`` is a regular export; ``odd`` is a small copy with NULLs, repeated rows
and repeated keys.
"""

import pytest

from habitlens.plans import feeds, oracle_queries, product, snapshot, streams
from tests.conftest import data_dir
from tests.helpers import assert_same

ALIASES = {"read_snapshot": snapshot.read_previous_snapshot}


def job(name):
    if name in ALIASES:
        return ALIASES[name]
    for module in (product, feeds, snapshot, streams):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


SQL = oracle_queries()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, duck, name, scale):
    location = data_dir(scale)
    df = job(name)(spark, location)
    assert_same(df, duck(location), SQL[name])
