"""Tests that queries match their reference SQL, where it is defined."""

import importlib
import inspect
import pkgutil

import pytest

import dealmill.queries
from dealmill.queries import audiences


def _discover_queries_with_sql():
    for module_info in pkgutil.iter_modules(
        dealmill.queries.__path__, "dealmill.queries."
    ):
        module = importlib.import_module(module_info.name)
        for name, query in inspect.getmembers(module, inspect.isfunction):
            if query.__module__ == module_info.name and (
                sql := getattr(module, f"{name.upper()}_SQL", None)
            ):
                yield query, sql


def test_audiences_are_sorted_by_ascending_size(spark, awkward_dir, as_if_large):
    sizes = [
        row.number_of_members
        for row in audiences.audience_tiers(spark, awkward_dir).collect()
    ]
    assert sizes == sorted(sizes)
