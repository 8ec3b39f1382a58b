"""Accounts are shared out evenly, and a second assignment changes nothing."""

import collections
import os

from hypothesis import given
from hypothesis import strategies as st

from moraflow.operators.assignment import assign_collectors, even_shares
from moraflow.plans import jobs, runs
from tests.conftest import data_dir

STAFF = "nombre string, rol string, activo boolean"


@given(st.lists(st.integers(0, 12), min_size=1, max_size=8), st.integers(0, 60))
def test_shares_equal_dealing_one_by_one(held, new):
    held = {f"c{n}": count for n, count in enumerate(held)}
    after = dict(held)
    for _ in range(new):
        after[min(after, key=after.get)] += 1
    shares = even_shares(held, new)
    assert sum(shares.values()) == new and min(shares.values(), default=0) >= 0
    assert sorted(held[n] + shares.get(n, 0) for n in held) == sorted(after.values())


def test_owners_who_are_active_keep_their_accounts(spark):
    # Names are made up for the test.
    staff = spark.createDataFrame([("Ana", "cobrador", True), ("Ana", "cobrador", True), ("Eva", "cobrador", True), ("Jefa", "admin", True),
                                   ("Leo", "cobrador", False), ("", "cobrador", True), ("Sol", "Cobrador", True)], STAFF)
    owners = ["Ana", "Ana", "Ana", "Jefa", "Leo", "", None, "ana", "Ana ", "Sol"]
    accounts = spark.createDataFrame([(f"{n:03}", owner) for n, owner in enumerate(owners)], "folio string, cobrador string")
    found = {r.folio: r for r in assign_collectors(accounts, staff).collect()}
    assert len(found) == len(owners)
    for n, owner in enumerate(owners):
        row = found[f"{n:03}"]
        assert row.cobrador_anterior == owner and row.cambia == (n in range(4, 9))
        assert row.cambia or row.cobrador == owner
    assert collections.Counter(r.cobrador for r in found.values()) == {"Ana": 4, "Eva": 4, "Jefa": 1, "Sol": 1}
    nobody = assign_collectors(accounts, staff.where("rol = 'admin'")).collect()
    assert {(r.cobrador, r.cambia) for r in nobody} == {("Jefa", False), (None, False)}
    assert assign_collectors(accounts.limit(0), staff).count() == 0


def test_a_second_assignment_changes_nothing(spark, scratch_dir):
    tables = data_dir("sf0.01")
    first = runs.run_assignment(spark, tables, os.path.join(scratch_dir, "1"))
    assert first.where("cambia").count() > 0
    assert first.count() == jobs.overdue_portfolio(spark, tables).count()
    second = runs.run_assignment(spark, f"{scratch_dir}/1,{tables}", os.path.join(scratch_dir, "2"))
    assert second.where("cambia").count() == 0
    assert {tuple(r) for r in second.select("folio", "cobrador").collect()} == {tuple(r) for r in first.select("folio", "cobrador").collect()}
