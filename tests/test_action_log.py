"""The bulk action-log jobs agree with a one-action-at-a-time replay of the same log."""

import pytest
from pyspark.sql import functions as F

from moraflow.operators import actions as ac
from moraflow.sources.tables import Tables
from tests.compare import norm
from tests.conftest import data_dir
from tests.replay import replay


def rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def world(request, spark):
    folder = data_dir(request.param)
    t = Tables(spark, folder)
    cases, promises, dismissed = replay(rows(t.gestiones), rows(t.compromisos), rows(t.acciones), rows(t.perfiles))
    return t, cases, promises, dismissed


def as_set(records, fields):
    return sorted((tuple(norm(r[f]) for f in fields) for r in records), key=repr)


def test_case_merge_matches_replay(world):
    t, cases, _, _ = world
    out = ac.apply_action_log(t.gestiones, t.compromisos, t.acciones, t.perfiles)["gestiones"]
    fields = out.columns
    assert as_set(rows(out), fields) == as_set(cases.values(), fields)


def test_promise_resolution_matches_replay(world):
    t, _, promises, _ = world
    accepted = ac.accepted_actions(t.acciones, t.perfiles).filter(F.col("kind").isin(*ac.KNOWN_KINDS))
    out = ac.resolve_promises(t.compromisos, accepted)
    fields = out.columns
    assert as_set(rows(out), fields) == as_set(promises.values(), fields)


def test_dismissals_match_replay(world):
    t, _, _, dismissed = world
    accepted = ac.accepted_actions(t.acciones, t.perfiles).filter(F.col("kind").isin(*ac.KNOWN_KINDS))
    out = ac.dismiss_actions(t.gestiones, accepted)
    got = sorted((tuple(norm(v) for v in r) for r in out.collect()), key=repr)
    assert got == sorted((tuple(norm(v) for v in d) for d in dismissed), key=repr)


def test_log_in_pieces_equals_whole(spark, world):
    """Applying the log in two consecutive pieces gives the same cases as applying it whole."""
    t, cases, _, _ = world
    acts = t.acciones
    cut = acts.agg(F.percentile_approx("ts", 0.5).alias("m")).first()["m"]
    first = ac.apply_action_log(t.gestiones, t.compromisos, acts.filter(F.col("ts") <= F.lit(cut)), t.perfiles)
    ges1 = spark.createDataFrame(first["gestiones"].collect(), t.gestiones.schema)
    second = ac.apply_action_log(ges1, t.compromisos, acts.filter(F.col("ts") > F.lit(cut)), t.perfiles)
    fields = second["gestiones"].columns
    assert as_set(rows(second["gestiones"]), fields) == as_set(cases.values(), fields)


def test_scheduled_actions_match_replay(world):
    t, cases, _, _ = world
    accepted = ac.accepted_actions(t.acciones, t.perfiles).filter(F.col("kind").isin(*ac.KNOWN_KINDS))
    out = ac.schedule_actions(ac.merge_case_changes(t.gestiones, accepted), accepted)
    scheduled = {r["folio"] for r in accepted.filter(F.col("kind") == "schedule").collect()}
    want = [{"folio": f, "prox_accion": cases[f]["prox_accion"], "prox_fecha": cases[f]["prox_fecha"]}
            for f in scheduled]
    assert as_set(rows(out), ["folio", "prox_accion", "prox_fecha"]) == as_set(want, ["folio", "prox_accion",
                                                                                      "prox_fecha"])
