"""Streams: late and repeated rows, any order of files, table folders, and stops at any write."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F
from offerlens.plans import analysis, streams
from offerlens.sources.store import BatchTable, BucketTable, VersionedTable
from offerlens.sources.tables import RUNS, read_table, table_path
from offerlens.streaming.alerts import AlertStream
from offerlens.streaming.common import table_stream
from offerlens.streaming.current import CurrentPlanStream
from offerlens.streaming.tier_prices import TierPriceStream
from tests._compare import normalise


def _rows(df, *columns):
    return normalise(tuple(r) for r in df.select(*columns or df.columns).collect())


@pytest.fixture(scope="module")
def newest_first(spark, sf_small, tmp_path_factory):
    """The offers as a folder of four files, of which the newest landed first."""
    path = str(tmp_path_factory.mktemp("landing") / "offers.parquet")
    offers = read_table(spark, sf_small, "offer_observations")
    cuts = offers.approxQuantile("run_id", [0.25, 0.5, 0.75], 0)
    part = sum((F.when(F.col("run_id") > c, 1).otherwise(0) for c in cuts), F.lit(0))
    landed = time.time() - 1000
    for i in (3, 2, 1, 0):
        offers.where(part == i).coalesce(1).write.mode("append").parquet(path)
        for name in os.listdir(path):
            file = os.path.join(path, name)
            if os.path.getmtime(file) > landed + 500:
                os.utime(file, (landed + 10 * (3 - i), landed + 10 * (3 - i)))
    return path


def test_files_in_reverse_order_give_the_same_prices(spark, sf_small, newest_first, tmp_path):
    job = TierPriceStream(spark, str(tmp_path / "reverse"))
    job.start(table_stream(spark, newest_first, max_files=1), str(tmp_path / "checkpoint")).awaitTermination()
    assert len(job.counted._batches()) == 4
    assert _rows(job.result()) == _rows(streams.stream_daily_tier_prices(spark, sf_small, work=str(tmp_path / "whole")))


@pytest.mark.parametrize("writes", range(1, 4))
def test_a_stop_in_any_write_changes_nothing(spark, sf_small, tmp_path, monkeypatch, writes):
    """The second of two batches is stopped in one of its three writes, then delivered again."""
    offers = read_table(spark, sf_small, "offer_observations")
    middle = offers.approxQuantile("run_id", [0.5], 0)[0]
    first, second = offers.where(F.col("run_id") <= middle), offers.where(F.col("run_id") > middle)
    base, providers = (read_table(spark, sf_small, t) for t in ("current_plans", "provider_registry"))

    def jobs(name):
        work = str(tmp_path / name)
        return TierPriceStream(spark, f"{work}/prices"), CurrentPlanStream(spark, base, providers, f"{work}/plans")

    def results(prices, plans):
        return _rows(prices.result()), _rows(prices.emitted()), _rows(plans.current())

    smooth, stopped = jobs("smooth"), jobs("stopped")
    for job in smooth:
        job.process(first, 0)
        job.process(second, 1)
    for job in stopped:
        job.process(first, 0)
        left, writers = [writes], {table: table._write for table in (BatchTable, BucketTable, VersionedTable)}

        def failing(self, df, version, tag):
            # The stop leaves a written folder that no record names.
            if left[0] <= 1:
                df.write.parquet(f"{self.root}/v{version:06d}-unrecorded-{writes}")
                raise InterruptedError
            left[0] -= 1
            return writers[type(self)](self, df, version, tag)

        with monkeypatch.context() as patch:
            for table in (BatchTable, BucketTable, VersionedTable):
                patch.setattr(table, "_write", failing)
            try:
                job.process(second, 1)
            except InterruptedError:
                pass
        job.process(second, 1)
        job.process(second, 1)
    assert results(*stopped) == results(*smooth)
    keys = stopped[0].emitted().groupBy("window_start", "tier").count()
    assert keys.where("count > 1").isEmpty() and not keys.isEmpty()


def test_alert_history_is_that_of_single_runs_in_any_order(spark, sf_small, tmp_path):
    # Made-up runs: the first five ids of the table, one of them failed, delivered out of order and twice.
    ids = [r[0] for r in read_table(spark, sf_small, RUNS).select("run_id").orderBy("run_id").limit(5).collect()]
    status = dict(zip(ids, ["completed", "completed", "failed", "completed", "completed"]))
    offers = analysis.alert_plans(spark, sf_small)
    job = AlertStream(spark, offers, str(tmp_path / "alerts"))
    for n, batch in enumerate([[ids[3], ids[0]], [ids[2], ids[4], ids[3]], [ids[1]]]):
        rows = spark.createDataFrame([(r, status[r]) for r in batch], "run_id long, status string")
        job.process(rows, n)
        job.process(rows, n)
    got = job.latest()
    before = {ids[1]: ids[0], ids[3]: ids[1], ids[4]: ids[3]}
    for run, baseline in before.items():
        want = analysis.run_alerts(spark, sf_small, run, baseline)
        assert _rows(got.where(F.col("run_id") == run)) == _rows(want)
    assert {r[0] for r in got.where(F.col("run_id") == ids[0]).select("type").distinct().collect()} <= {"focal_undercut"}
    assert {r[0] for r in job.log.read().select("run_id").collect()} == {ids[0], ids[1], ids[3], ids[4]}


def test_a_single_file_is_a_stream_too(spark, sf_small, tmp_path):
    path = table_path(sf_small, RUNS)
    seen = []
    query = table_stream(spark, path).writeStream.foreachBatch(lambda df, _: seen.append(df.count()))
    query.option("checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True).start().awaitTermination()
    assert sum(seen) == read_table(spark, sf_small, RUNS).count()


def test_a_small_batch_writes_only_its_own_buckets(spark, sf_small, tmp_path):
    offers, base, providers = (read_table(spark, sf_small, t) for t in ("offer_observations", "current_plans", "provider_registry"))
    job = CurrentPlanStream(spark, base, providers, str(tmp_path))
    job.process(offers.where("run_id % 2 = 0"), 0)
    before = {tuple(r) for r in job.current().collect()}
    # Made-up offer: the last one again, seen a year later under a new name.
    late = offers.where("price is not null and speed is not null").orderBy(F.desc("obs_id")).limit(1)
    job.process(late.withColumns({"plan_name": F.lit("Brand New"), "scraped_at": F.col("scraped_at") + F.expr("interval 1 year")}), 1)
    records = job.published._records()
    assert [r.tag for r in records] == ["base", "batch=0", "batch=1"] and len(records[2].buckets) == 1 < len(records[0].buckets)
    after = {tuple(r) for r in job.current().collect()}
    assert before < after and [r[2] for r in after - before] == ["Brand New"]
    assert max(r[0] for r in before) + 1 == next(iter(after - before))[0]
