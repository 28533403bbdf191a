"""Merging batches into a table split by id: untouched parts stay unwritten, and a batch counts once."""

from __future__ import annotations

import pytest

from tejido.sources.tables import scratch_dir
from tejido.streaming import incremental

EXPORT = ("row_no long, Marca_Temporal string, Nombre_Actividad string, Fecha_Actividad string, Hora_Inicio string, "
          "Direccion_Actividad string")


def _batch(spark, *rows):
    return spark.createDataFrame([(no, stamp, name, None, "", "Calle 1") for no, stamp, name in rows], EXPORT)


def _table(spark, target: str) -> list[tuple]:
    return sorted((r["v"]["row_no"], r["v"]["Marca_Temporal"], r["n_versions"]) for r in incremental.read_target(spark, target).collect())


def test_merges(spark):
    target = f"{scratch_dir(spark, 'test-upsert')}/target"
    assert _table(spark, target) == []
    first = _batch(spark, *[(i, "7/1/2025 8:00:00", f"activity {i}") for i in range(40)])
    assert len(incremental.merge_batch(spark, first, target, 0, n_parts=16)) > 10
    # a later version, an earlier one, one without a time, a new activity
    second = _batch(spark, (100, "2025-01-08 08:00:00", "activity 3"), (101, "6/1/2025 8:00:00", "activity 3"), (102, "soon", "activity 3"))
    expected = sorted([(i, "7/1/2025 8:00:00", 1) for i in range(40) if i != 3] + [(100, "2025-01-08 08:00:00", 4)])
    assert len(incremental.merge_batch(spark, second, target, 1, n_parts=16)) == 1
    assert _table(spark, target) == expected
    assert incremental.merge_batch(spark, second, target, 1, n_parts=16) == []
    assert _table(spark, target) == expected
    assert incremental.merge_batch(spark, second.limit(0), target, 2, n_parts=16) == []
    assert _table(spark, target) == expected


def test_a_batch_that_breaks_off_is_merged_again(spark, monkeypatch):
    target = f"{scratch_dir(spark, 'test-upsert')}/target"
    rows = _batch(spark, (1, None, "a"), (2, None, "a"), (3, "", "b"))
    hadoop = incremental._hadoop

    def no_marker(session, folder):
        files, path = hadoop(session, folder)

        class Files:
            exists, listStatus = staticmethod(files.exists), staticmethod(files.listStatus)

            def create(self, _):
                raise InterruptedError
        return Files(), path

    monkeypatch.setattr(incremental, "_hadoop", no_marker)
    with pytest.raises(InterruptedError):
        incremental.merge_batch(spark, rows, target, 0)
    monkeypatch.undo()
    assert _table(spark, target) == []
    incremental.merge_batch(spark, rows, target, 0)
    assert _table(spark, target) == [(2, None, 2), (3, "", 1)]
