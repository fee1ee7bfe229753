import os
import tempfile

from pulcro.plans.cleaning import clean_award_table
from pulcro.streaming import jobs


def test_restart_neither_loses_nor_repeats(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    raw = spark.read.parquet(f"{base}/procedimientos_adj.parquet")
    root = tempfile.mkdtemp(prefix="pulcro-stream-")
    src, out, ck = f"{root}/in", f"{root}/out", f"{root}/ck"
    parts = raw.randomSplit([0.5, 0.5], seed=1)
    parts[0].write.parquet(f"{src}/part=0")
    jobs.start_award_cleaning(spark, src, base, out, ck)
    parts[1].write.parquet(f"{src}/part=1")
    jobs.start_award_cleaning(spark, src, base, out, ck)
    got = jobs.read_committed(spark, f"{out}/cleaned")
    want = clean_award_table(spark, base)
    assert got.count() == raw.count()
    assert got.select(want.columns).exceptAll(want).count() == 0
