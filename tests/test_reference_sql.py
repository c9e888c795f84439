"""Each job against its DuckDB reference SQL, on the smallest tables and on the odd tables."""

from __future__ import annotations

import pytest

from firmlake.plans import  profiles
from tests.oracle import assert_matches


def test_company_profiles(spark, odd_dir):
    """All columns but the dense id, which may be any that no other company has."""
    found = profiles.company_profiles(spark, odd_dir).persist()
    assert found.select("company_id").distinct().count() == found.count()
    assert_matches(found.drop("company_id"), profiles.COMPANY_PROFILES_SQL, odd_dir)
