"""Scheduled runs write their tables, and running them again on their own output changes nothing."""

import os

import pytest
from pyspark.sql import functions as F

from moraflow.operators.actions import screen_import
from moraflow.operators.notices import FINAL_WARNING, TERMINATION
from moraflow.plans import runs
from moraflow.policy import RunClock
from moraflow.sources.tables import Tables, publish_table, read_stored
from tests.compare import norm
from tests.conftest import data_dir
from tests.xlsx_writer import write_xlsx


def as_set(df):
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def reread(spark, folder, *names):
    return {n: read_stored(spark, folder, n) for n in names}


def test_post_import_twice_changes_nothing(spark, scratch_dir):
    clock = RunClock.from_spark(spark)
    first_dir, second_dir = os.path.join(scratch_dir, "1"), os.path.join(scratch_dir, "2")
    stored = Tables(spark, data_dir("sf0.01"))
    first = runs.run_post_import(spark, stored, first_dir, clock).first()
    assert first["regularizados"] > 0 and first["compromisos_verificados"] > 0
    again = stored.replace(**reread(spark, first_dir, "gestiones", "compromisos", "contactos", "snapshots_cartera"))
    second = runs.run_post_import(spark, again, second_dir, clock).first()
    assert (second["regularizados"], second["acciones_limpiadas"], second["compromisos_verificados"]) == (0, 0, 0)
    for name in ("gestiones", "compromisos", "contactos", "snapshots_cartera"):
        a, b = reread(spark, first_dir, name)[name], reread(spark, second_dir, name)[name]
        assert as_set(a) == as_set(b), name
    snaps = reread(spark, second_dir, "snapshots_cartera")["snapshots_cartera"]
    assert snaps.groupBy("fecha").count().filter(F.col("count") > 1).count() == 0


def test_nightly_run_replaces_supplied_mirrors(spark, scratch_dir):
    clock = RunClock.from_spark(spark)
    summary = runs.run_nightly(spark, data_dir("sf0.01"), scratch_dir, clock)
    assert summary is not None and summary.count() == 1
    log = read_stored(spark, scratch_dir, "registro_importacion")
    current = {r["tipo"] for r in log.filter("vigente").collect()}
    assert current == {"expedientes", "saldos_vencidos", "saldos_expediente", "pagos", "inventario", "cancelados"}
    assert log.filter("vigente").groupBy("tipo").count().filter("count > 1").count() == 0


def test_notices_keep_what_earlier_runs_wrote(spark, scratch_dir):
    clock, stored = RunClock.from_spark(spark), data_dir("sf0.01")
    folders = [os.path.join(scratch_dir, name) for name in ("1", "2", "3", "4")]
    before = Tables(spark, stored).cartas.count()
    after_warnings = runs.run_notices(spark, stored, folders[0], clock, kinds=(FINAL_WARNING,)).count()
    both = runs.run_notices(spark, f"{folders[0]},{stored}", folders[1], clock, kinds=(TERMINATION,))
    warned = read_stored(spark, folders[0], "avisos_precancelacion").count()
    ended = read_stored(spark, folders[1], "avisos_rescision").count()
    assert warned and ended
    assert (after_warnings, both.count()) == (before + warned, before + warned + ended)
    assert read_stored(spark, folders[1], "cartas_archivo").count() >= max(warned, ended)
    # One run over the stored tables issues the same notices, and another over its output none.
    at_once = runs.run_notices(spark, stored, folders[2], clock)
    assert as_set(at_once) == as_set(both)
    again = runs.run_notices(spark, f"{folders[2]},{stored}", folders[3], clock)
    assert as_set(again) == as_set(at_once)
    for name in ("gestiones", "contactos"):
        one, two, same = (reread(spark, folder, name)[name] for folder in (folders[2], folders[1], folders[3]))
        assert as_set(one) == as_set(two) == as_set(same), name


def test_action_log_can_be_applied_again(spark, scratch_dir):
    stored, first, second = data_dir("sf0.001"), os.path.join(scratch_dir, "1"), os.path.join(scratch_dir, "2")
    runs.run_action_log(spark, stored, first)
    runs.run_action_log(spark, f"{first},{stored}", second)
    for name in ("compromisos", "gestiones"):
        assert as_set(reread(spark, first, name)[name]) == as_set(reread(spark, second, name)[name]), name
    taken, refused = (read_stored(spark, first, f"acciones_{name}") for name in ("aceptadas", "rechazadas"))
    actions = Tables(spark, stored).acciones
    assert taken.columns == refused.columns == actions.columns
    assert taken.count() + refused.count() == actions.select("action_id").distinct().count()
    assert taken.join(refused, "action_id").count() == 0


def test_import_needs_an_active_admin(spark):
    staff = Tables(spark, data_dir("sf0.01")).perfiles
    admin = staff.filter("activo and rol = 'admin'").first()["nombre"]
    collector = staff.filter("activo and rol = 'cobrador'").first()["nombre"]
    assert screen_import(staff, admin).first()["permitida"] is True
    assert screen_import(staff, collector).first()["permitida"] is False
    assert screen_import(staff, "nadie").first()["permitida"] is False


def test_runs_chain_over_layered_folders(spark, scratch_dir):
    clock = RunClock.from_spark(spark)
    night, morning = os.path.join(scratch_dir, "noche"), os.path.join(scratch_dir, "manana")
    runs.run_nightly(spark, data_dir("sf0.01"), night, clock)
    layered = f"{night},{data_dir('sf0.01')}"
    runs.run_morning_queue(spark, layered, morning, clock)
    queue = read_stored(spark, morning, "cola_trabajo")
    assert queue.count() > 0
    t = Tables(spark, layered)
    assert t.gestiones.count() == read_stored(spark, night, "gestiones").count()
    assert t.perfiles.count() == Tables(spark, data_dir("sf0.01")).perfiles.count()


def test_a_run_stopped_while_writing_leaves_the_last_complete_table(spark, scratch_dir):
    new, old = os.path.join(scratch_dir, "nuevo"), os.path.join(scratch_dir, "viejo")
    cases = Tables(spark, data_dir("sf0.001")).gestiones

    @F.udf("string")
    def stop(folio):
        raise OSError("made-up stop while writing")

    def stopped_run(folder):
        with pytest.raises(Exception, match="made-up stop"):
            publish_table(cases.withColumn("folio", stop("folio")), folder, "gestiones")

    publish_table(cases, old, "gestiones")
    stopped_run(new)
    assert as_set(Tables(spark, f"{new},{old}").gestiones) == as_set(cases)  # the new folder has no complete table yet
    with pytest.raises(FileNotFoundError):
        Tables(spark, new).gestiones
    publish_table(cases.limit(3), old, "gestiones")
    stopped_run(old)
    assert Tables(spark, old).gestiones.count() == 3


def test_a_folder_of_workbooks_is_imported_by_one_run(spark, scratch_dir):
    books, out = os.path.join(scratch_dir, "libros"), os.path.join(scratch_dir, "salida")
    os.makedirs(books)
    # Made-up reports: two of overdue accounts, one without folios, one of no known kind, one empty, one that is no workbook.
    header = ["FOLIO DE LA VENTA", "CLIENTE", "NUMERO DE PARCIALIDADES VENCIDAS"]
    write_xlsx(f"{books}/1.xlsx", header, [["7", "Ana", 3], ["8", "Luis", 1]])
    write_xlsx(f"{books}/2.xlsx", header, [["7", "Ana", 4]])
    write_xlsx(f"{books}/3.xlsx", header, [[None, "Eva", 4]])
    write_xlsx(f"{books}/4.xlsx", ["Otra cosa"], [["x"]])
    write_xlsx(f"{books}/5.xlsx", header, [])
    with open(f"{books}/6.xlsx", "wb") as file:
        file.write(b"no workbook")
    stored = data_dir("sf0.001")
    for _ in range(2):  # importing the folder again changes nothing
        log = runs.run_import(spark, books, stored, out, RunClock.from_spark(spark))
        assert {(os.path.basename(r.archivo), r.tipo, r.filas, r.estado) for r in log.collect()} == {
            ("1.xlsx", "saldos_vencidos", 2, "reemplazado"), ("2.xlsx", "saldos_vencidos", 1, "vigente"),
            ("3.xlsx", "saldos_vencidos", 0, "sin_folio"), ("4.xlsx", None, 0, "desconocido"),
            ("5.xlsx", None, 0, "vacio"), ("6.xlsx", None, 0, "ilegible")}
        after = Tables(spark, f"{out},{stored}")
        assert [(r.folio, r.parcialidades_vencidas) for r in after.saldos_vencidos.collect()] == [("7", 4)]
        assert after.expedientes.count() == Tables(spark, stored).expedientes.count()
