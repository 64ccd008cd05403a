"""Jobs that fit several models fit them at the same time: each fit here waits until all three have begun."""

import datetime as dt
import threading

from playrank.plans import training

SMALL = training.AlsSettings(rank=2, max_iter=1)


def _waits_for_others(function):
    together = threading.Barrier(3, timeout=120)

    def wait(*args, **options):
        together.wait()
        return function(*args, **options)

    return wait


def _interactions(spark):
    return spark.range(600).selectExpr(
        "cast(id % 60 as int) as player_idx", "cast(id div 60 as int) as app_id", "cast(5 + (id * 7919) % 1000 as int) as playtime_forever")


def test_rank_search(spark, tmp_path):
    class Evaluator:
        evaluate = staticmethod(_waits_for_others(lambda scored: float(scored.count())))

    _, scaled = training.scaled_folds(_interactions(spark))
    rows = training.rank_results(scaled, str(tmp_path / "results"), ranks=[2], s=SMALL, evaluator=Evaluator()).collect()
    assert sorted((r.rank, r.fold) for r in rows) == [(2, 0), (2, 1), (2, 2)]
    assert all(r.n_scored > 0 and r.rmse == r.n_scored for r in rows)


def test_kfold_cross_validation(spark, monkeypatch):
    monkeypatch.setattr(training, "fit_als", _waits_for_others(training.fit_als))
    rows = training.kfold_cross_validation(_interactions(spark), s=SMALL).collect()
    # All 446 rows of the training side are validated, but for the 7 of a player who has no row in the other folds.
    assert [(r.fold, r.n_train, r.n_scored) for r in rows] == [(0, 300, 146), (1, 294, 145), (2, 298, 148)]
