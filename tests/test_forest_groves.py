"""Tests for random forest training on data that spans multiple partitions."""

from statistics import fmean

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.regression import RandomForestRegressor

from parcelpace import ModelSettings
from parcelpace.models import duration, layout


@pytest.mark.parametrize(
    ("task_rows", "tasks", "sizes"), [(99, 1, [3, 3, 2, 2]), (30, 2, [5, 5])]
)
def test_subforests_are_split_across_tasks_and_trees_are_weighted_equally(
    spark, monkeypatch, tmp_path, task_rows, tasks, sizes
):
    input_df = spark.range(41).selectExpr(
        "id AS area_code",
        "id % 7 AS day_code",
        "id AS deliveries",
        "id * id AS deliveries_seconds",
    )
    train_df = duration.examples(input_df, 41, ["area_code"]).repartition(4, "label")
    fit_calls = []
    original_fit = RandomForestRegressor.fit

    def spy_fit(estimator, dataset):
        fit_calls.append((dataset.count(), dataset.rdd.getNumPartitions()))
        return original_fit(estimator, dataset)

    monkeypatch.setattr(RandomForestRegressor, "fit", spy_fit)
    monkeypatch.setattr(layout, "_MOST_ROWS_PER_TASK", task_rows)
    forest = duration.grow_forest(train_df, train_df, ModelSettings(forest_trees=10))
    assert fit_calls == [(41, tasks)] * len(sizes)
    assert [subforest.getNumTrees for subforest in forest.stages[:-1]] == sizes
    trees = [tree for subforest in forest.stages[:-1] for tree in subforest.trees]
    assert len({tree.toDebugString.partition("\n")[2] for tree in trees}) == 10

    forest.save(str(tmp_path / "forest"))
    for row in (
        PipelineModel.load(str(tmp_path / "forest")).transform(train_df).collect()
    ):
        tree_predictions = [20 * 20 + tree.predict(row.features) for tree in trees]
        assert row.prediction == pytest.approx(fmean(tree_predictions))
