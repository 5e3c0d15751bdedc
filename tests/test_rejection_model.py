"""The rejection model: one score per request, and skill on later leaves."""

from pyspark.ml import PipelineModel

from leavescreen.plans.rejection_model import CATEGORICAL, NUMERIC, score_requests, train_and_score
from leavescreen.sources.tables import load_tables


def test_scores_are_unique_and_the_saved_model_gives_them_again(spark, data_dir, tmp_path):
    t = load_tables(spark, str(data_dir / "sf0.01"), ["requests", "predictions", "leaves"])
    trained = train_and_score(t, model_path=str(tmp_path / "model"))
    assert trained.auc >= 0.65
    assert trained.model.stages[-1].numFeatures == len(CATEGORICAL) + len(NUMERIC)
    scores = {(r["request_no"], r["member_id"]): r["score"] for r in trained.scored.collect()}
    assert 0 < len(scores) == trained.scored.count()
    again = score_requests(PipelineModel.load(str(tmp_path / "model")), t).collect()
    found = {(r["request_no"], r["member_id"]): r["score"] for r in again}
    assert len(found) == len(again)
    assert all(abs(found[k] - v) < 1e-9 for k, v in scores.items())
