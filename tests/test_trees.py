"""The node table must predict what the fitted model predicts."""

import pytest

from harvestcast.plans.models import fit_level_model
from harvestcast.plans.trees import split_counts, tree_nodes


def test_nodes_form_trees_that_predict_like_the_model(spark, sf0001):
    model, split, features = fit_level_model(spark, sf0001)
    rows = tree_nodes(spark, model, features)
    nodes = {(r.tree, r.node): r for r in rows.collect()}
    n_train = split.filter("split = 'train'").count()
    children = [(t, c) for (t, _), r in nodes.items() if r.feature for c in (r.left_node, r.right_node)]
    roots = {(t, 0) for t in range(model.getNumTrees)}
    assert sorted(children) == sorted(set(nodes) - roots)
    assert all(nodes[r].n_rows == n_train for r in roots)
    for (t, _), r in nodes.items():
        if r.feature:
            assert r.n_rows == nodes[t, r.left_node].n_rows + nodes[t, r.right_node].n_rows
            assert r.value is None and r.threshold is not None
        else:
            assert r.value is not None and r.left_node is None and r.threshold is None
    scored = model.transform(split.filter("split = 'test'")).select("features", "prediction").collect()
    assert scored
    for r in scored:
        total = 0.0
        for root in roots:
            at = nodes[root]
            while at.feature:
                at = nodes[at.tree, at.left_node if r.features[features.index(at.feature)] <= at.threshold else at.right_node]
            total += at.value
        assert total == pytest.approx(r.prediction)
    counts = {r.feature: r.splits for r in split_counts(rows).collect()}
    assert sum(counts.values()) == sum(r.feature is not None for r in nodes.values())
    gains = {r.feature: r.gain for r in split_counts(rows).collect()}
    assert all(g > 0 for g in gains.values())
