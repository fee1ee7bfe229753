"""Writers that stopped halfway neither lose nor repeat rows, and odd cells
keep to their rules."""

import datetime
import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pulcro.operators.profile import as_text
from pulcro.plans.cleaning import merge_into_curated, read_curated, read_history
from pulcro.sources.tables import batch_number, batch_paths, read_snapshot, write_batch, write_snapshot

AWARDS = "id_procedimiento long, fecha_actualizacion date, monto_contrato_con_impuestos double, x string"
D1, D2, D3 = (datetime.date(2022, 1, d) for d in (1, 2, 3))


def test_batch_that_stopped_halfway_does_not_count(spark, tmp_path):
    out = str(tmp_path / "out")
    shutil.copytree(write_batch(spark.range(5), out, 3), f"{out}/batch=000000000004", ignore=lambda *_: ["_SUCCESS"])
    assert [batch_number(p) for p in batch_paths(spark, out)] == [3]
    for _ in range(2):  # a replay replaces the batch
        write_batch(spark.range(7), out, 4)
    assert spark.read.parquet(*batch_paths(spark, out)).count() == 12


def test_snapshot_survives_a_stopped_writer(spark, tmp_path):
    target = str(tmp_path / "snap")
    write_snapshot(spark.range(3), target)
    spark.range(9).write.parquet(f"{target}/batch=000000000001/data")
    with pytest.raises(RuntimeError):
        write_snapshot(spark.range(4), target, expected_rows=5)
    assert read_snapshot(spark, target).count() == 3
    write_snapshot(spark.range(7), target)
    assert read_snapshot(spark, target).count() == 7
    with pytest.raises(FileNotFoundError):
        read_snapshot(spark, str(tmp_path / "none"))


def _batches(spark):
    """Versions of awards 1, 2 and 25, some late, some repeated."""
    return [spark.createDataFrame(rows, AWARDS) for rows in (
        [(1, D1, 5.0, "a"), (1, D1, 5.0, "a"), (1, D2, 5.0, "b"), (2, D1, 1.0, "c"), (25, None, None, None)],
        [(1, D3, 5.0, "d"), (2, datetime.date(2021, 1, 1), 9.0, "late")],
        [(25, None, 2.0, "e"), (1, D2, 5.0, "b")])]


@pytest.mark.parametrize("order", [(0, 0, 1, 1, 2), (2, 1, 0), (1, 0, 2, 0)])
def test_merge_keeps_every_version_once(spark, tmp_path, order):
    out, batches, times = str(tmp_path / "curated"), _batches(spark), {}
    for i in order:
        merge_into_curated(batches[i], out, part_ids=10)
        history = {r["x"]: r["replaced_at"] for r in read_history(spark, out).collect()}
        assert times.items() <= history.items()  # a replaced version keeps its time
        times = history
    assert sorted(r["x"] for r in read_curated(spark, out).collect()) == ["c", "d", "e"]
    assert sorted(map(str, (r["x"] for r in read_history(spark, out).collect()))) == ["None", "a", "b", "late"]


def test_merge_that_stopped_halfway(spark, tmp_path):
    """A merge stops, another batch comes next, and no version is lost or in
    both tables; the first batch can still be merged later."""
    out, (first, second, third) = str(tmp_path / "curated"), _batches(spark)
    merge_into_curated(first, out, part_ids=10)
    merge_into_curated(second, out, part_ids=10)
    os.remove(f"{batch_paths(spark, out)[-1].removeprefix('file:')}/_SUCCESS")
    assert sorted(map(str, (r["x"] for r in read_curated(spark, out).collect()))) == ["None", "b", "c"]
    merge_into_curated(third, out, part_ids=10)
    assert sorted(r["x"] for r in read_curated(spark, out).collect()) == ["b", "c", "e"]
    assert sorted(map(str, (r["x"] for r in read_history(spark, out).collect()))) == ["None", "a"]
    merge_into_curated(second, out, part_ids=10)
    assert sorted(r["x"] for r in read_curated(spark, out).collect()) == ["c", "d", "e"]


def test_merge_touches_only_its_parts(spark, tmp_path):
    out, (first, _, third) = str(tmp_path / "curated"), _batches(spark)
    merge_into_curated(first, out, part_ids=10)
    merge_into_curated(third.where("id_procedimiento = 25"), out, part_ids=10)
    assert os.listdir(batch_paths(spark, out)[-1].removeprefix("file:")).count("part=0") == 0


def test_merge_stops_when_the_table_is_broken(spark, tmp_path):
    out, (first, second, _) = str(tmp_path / "curated"), _batches(spark)
    merge_into_curated(first, out)
    for path in glob.glob(f"{out}/batch=*/part=*/*.parquet"):
        with open(path, "w") as f:
            f.write("not a table")
    with pytest.raises(Exception, match="footer|PARQUET|parquet"):
        merge_into_curated(second, out)


@pytest.mark.parametrize("value, text", [
    (85289.0, "85289.0"), (1e7, "10000000.0"), (12345678.912, "12345678.912"), (1e30, "1" + "0" * 30 + ".0"),
    (-1.5e-7, "-0.00000015"), (0.0, "0.0"), (123456789012345680.0, "123456789012345680.0"), (None, None)])
def test_amount_as_text(spark, value, text):
    row = spark.createDataFrame([(value,)], "v double").select(as_text(F.col("v"), T.DoubleType())).first()
    assert row[0] == text and (text is None or float(row[0]) == value)
