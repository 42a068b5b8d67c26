"""Jobs give the same rows if, between their steps, all that executors hold is lost."""

import pytest

from fieldlens.llm import jobs
from fieldlens.sources.store import Store
from tests.support import collect_sorted_rows


def simulate_executor_loss(spark):
    """Forget every shuffle output and cached block. Only the shared folder is left."""
    environment = spark.sparkContext._jsc.sc().env()
    tracker = environment.mapOutputTracker()
    shuffles = tracker.shuffleStatuses().values().toList().iterator()
    while shuffles.hasNext():
        shuffles.next().removeOutputsOnExecutor(environment.executorId())
    tracker.incrementEpoch()
    for cached_id in spark.sparkContext._jsc.getPersistentRDDs():
        environment.blockManager().master().removeRdd(cached_id, True)


@pytest.mark.parametrize(
    "job",
    [jobs.score_toxicity, jobs.audit_filter_orders, jobs.resample_towards_benchmark],
    ids=lambda j: j.__name__,
)
def test_a_loss_after_every_step_changes_nothing(spark, small_dir, monkeypatch, job):
    unharmed, losses = job(spark, small_dir), []
    expected = collect_sorted_rows(unharmed)

    def followed_by_loss(step):
        def run(*arguments, **options):
            result = step(*arguments, **options)
            losses.append(simulate_executor_loss(spark))
            return result

        return run

    for owner, name in [
        (Store, "write"),
        *((type(unharmed), name) for name in ("count", "toArrow", "checkpoint")),
    ]:
        monkeypatch.setattr(owner, name, followed_by_loss(getattr(owner, name)))
    result = job(spark, small_dir)
    assert collect_sorted_rows(result) == expected and len(losses) > 2
    simulate_executor_loss(spark)
    assert collect_sorted_rows(result) == expected
