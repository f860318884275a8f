"""The modelling job end to end on the sf0.1 tables, with the group minimum
lowered so that cleaned sales exist and small fits to keep it quick."""

from __future__ import annotations

import math
import os

import pytest
from vinyard.plans.modeling import ModelSettings, PriceModels, QUANTILE_COLUMNS
from vinyard.plans.pipeline import SalesPipeline


@pytest.fixture(scope="module")
def models(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    pipeline = SalesPipeline(spark, tables, min_group_rows=20)
    settings = ModelSettings(boosted_iterations=15, boosted_depth=4, quantile_rounds=8, quantile_depth=3,
                             quantile_learning_rate=0.3, grid=[(0.2, 10, 3, 0.0), (0.2, 20, 3, 1.0)])
    return PriceModels(pipeline, settings)


def test_scores_cover_the_split_and_reload(models):
    assert models.has_training_rows()
    scored = models.scored("validate")
    validate_rows = models.frames()["validate"].count()
    assert scored.count() == validate_rows > 0
    rows = scored.collect()
    for r in rows:
        for c in ["actual", "boosted", *QUANTILE_COLUMNS.values()]:
            assert r[c] is not None and math.isfinite(r[c])
    fitted = models.boosted().predict(models.frames()["validate"], "p").select("p").collect()
    assert sorted(r["p"] for r in fitted) == pytest.approx(sorted(r["boosted"] for r in rows))


def test_saved_models_score_without_any_fit(models, monkeypatch):
    from vinyard.operators import models as M
    models.train_all()
    for fit in ("fit_linear", "fit_boosted", "fit_quantile_boost", "fit_feature_prep"):
        monkeypatch.delattr(M, fit)
    later = PriceModels(models.p, saved=models.p.store.path("models"))
    assert sorted(map(tuple, later.score().collect())) == sorted(map(tuple, models.scored("validate").collect()))



def test_ablation_report_has_the_four_variants(models):
    from vinyard.plans.modeling import ablation_metrics
    rows = {r["variant"]: r for r in ablation_metrics(models).collect()}
    assert set(rows) == {"full", "no_target_encoding", "no_external", "no_tags"}
    for r in rows.values():
        assert r["pct_under"] + r["pct_over"] == 100.0
        assert r["rmse"] >= r["mae"]


def test_grid_search_marks_one_best_setting(models):
    from vinyard.plans.modeling import grid_search_results
    rows = grid_search_results(models).collect()
    assert len(rows) == len(models.settings.grid)
    assert sum(r["best"] for r in rows) == 1
    best = [r for r in rows if r["best"]][0]
    assert best["cv_rmse"] == min(r["cv_rmse"] for r in rows)
