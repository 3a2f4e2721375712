"""Compare batch scoring with MLlib probabilities and brute-force pairwise AUC."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from dockline.operators import classifiers, importance, roc, scorers
from dockline.session import materialize
from tests.brute_force import pairwise_auc

FEATURE_COLUMNS = (
    "shipping_mode_name",
    "payment_type",
    "order_item_quantity",
    "sales",
    "is_international",
)


@pytest.fixture(scope="module")
def lines(spark):
    """Return synthetic order lines with noisy labels, so trees grow more leaves than fit in a 64-bit mask."""
    return materialize(
        spark.range(1500).selectExpr(
            "id AS order_item_id",
            "concat('modé ', id % 5) AS shipping_mode_name",
            "'' AS payment_type",
            "pmod(hash(id, 1), 40) AS order_item_quantity",
            "pmod(hash(id, 2), 300) AS sales",
            "0 AS is_international",
            "int(pmod(hash(id, 3), 100) < 20 + 8 * (id % 5) + pmod(hash(id, 2), 300) / 10) AS is_late",
        )
    )


@pytest.fixture(scope="module")
def trees(lines):
    config = classifiers.Boosting(max_rounds=3, max_depth=10, min_leaf_rows=4)
    training_set = classifiers.prepare_training_set(lines, FEATURE_COLUMNS)
    ensemble = classifiers.boost(training_set, config).trees
    assert ensemble.trees[0].numNodes > 2 * 64
    return training_set.model_with(ensemble)


def with_expected_probability(df, model):
    return (
        model.transform(df)
        .select(*df.columns, vector_to_array("probability")[1].alias("expected"))
        .toPandas()
    )


def test_permutation_scores_match_mllib_without_tree_traversal(
    lines, trees, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(GBTClassificationModel, "transform", None)
        scores_df = importance.shuffled_scores(lines, trees, 2, 42).drop("is_late")
    donors_df = lines.selectExpr("order_item_id AS donor_id", "struct(*) AS donor")
    swap_exprs = {
        name: F.expr(f"if(feature = '{name}', donor.{name}, {name})")
        for name in FEATURE_COLUMNS
    }
    permuted_df = (
        scores_df.join(lines, "order_item_id")
        .join(donors_df, "donor_id")
        .withColumns(swap_exprs)
        .drop("donor")
    )
    scored_pdf = with_expected_probability(permuted_df, trees)
    assert len(scored_pdf) == 1500 * len(FEATURE_COLUMNS) * 2
    assert scored_pdf.p_late.to_numpy() == pytest.approx(
        scored_pdf.expected.to_numpy(), abs=1e-12
    )
    assert scored_pdf.groupby(list(FEATURE_COLUMNS)).p_late.nunique().max() == 1


def test_auc_per_variant_is_exact_across_bands_for_uniform_tied_and_clustered_scores(
    harsh_spark, monkeypatch
):
    monkeypatch.setattr(roc, "ROWS_PER_BAND", 150)
    scored_df = harsh_spark.range(0, 900, 1, 3).selectExpr(
        "int(pmod(hash(id), 900) < id) AS is_late",
        "array(id / 900, id DIV 300 / 2, 0.5D, 0.5D + id * 1e-15) AS scores",
    )
    scored_pdf = scored_df.toPandas()
    num_late = scored_pdf.is_late.sum()
    assert sorted(roc.roc_auc_per_variant(scored_df).collect()) == [
        (
            variant,
            num_late,
            900 - num_late,
            pytest.approx(
                pairwise_auc(scored_pdf.is_late, scored_pdf.scores.str[variant]),
                abs=1e-12,
            ),
        )
        for variant in range(4)
    ]


def test_scores_for_known_unseen_and_extreme_values_match_mllib_without_tree_traversal(
    lines, trees, monkeypatch
):
    # Half-integer values fall exactly on the split thresholds between integers.
    overrides = {
        "shipping_mode_name": "elt(int(order_item_id % 4) + 1, 'unseen', NULL, shipping_mode_name, shipping_mode_name)",
        "order_item_quantity": "order_item_quantity + order_item_id % 3 / 2",
        "sales": "sales * if(order_item_id % 7 = 0, order_item_id - 700, 1)",
    }
    edge_cases_df = lines.withColumns(
        {name: F.expr(expr) for name, expr in overrides.items()}
    )
    with monkeypatch.context() as patch:
        patch.setattr(GBTClassificationModel, "transform", None)
        scores_df = classifiers.with_probability(edge_cases_df, trees)
    scored_pdf = with_expected_probability(scores_df, trees)
    assert len(scored_pdf) == 1500
    assert scored_pdf.p_late.to_numpy() == pytest.approx(
        scored_pdf.expected.to_numpy(), abs=1e-12
    )


def test_duplicate_donor_codes_are_scored_once(lines, trees, monkeypatch):
    scorer = scorers.TreeScorer(trees)
    base_codes = scorer.encode(
        scorers.with_inputs(lines, trees)
        .toArrow()[scorers.INPUTS_COLUMN]
        .combine_chunks()
    )
    donor_codes = np.roll(base_codes, 1, axis=0)
    swaps = [
        np.where(
            np.arange(len(FEATURE_COLUMNS)) == feature_index, donor_codes, base_codes
        )
        for feature_index in range(len(FEATURE_COLUMNS))
    ]
    variants = [
        base_codes,
        *(codes for swapped in swaps for codes in (swapped, base_codes, swapped)),
    ]
    expected = np.column_stack([scorer.probabilities(codes) for codes in variants])

    leaf_sums = []
    original_sum_of_leaves = scorer._sum_of_leaves
    monkeypatch.setattr(
        scorer,
        "_sum_of_leaves",
        lambda mask_words: leaf_sums.append(original_sum_of_leaves(mask_words))
        or leaf_sums[-1],
    )
    assert np.array_equal(
        scorer.probabilities_with_swaps(
            base_codes, np.stack([donor_codes, base_codes, donor_codes], axis=1)
        ),
        expected,
    )
    assert (
        sum(map(len, leaf_sums)) == len(base_codes) + (donor_codes != base_codes).sum()
    )


def test_donors_are_shuffled_in_batches_and_permute_all_rows(lines, trees, monkeypatch):
    shuffle_inputs = []
    original_repartition = type(lines).repartition
    monkeypatch.setattr(
        type(lines),
        "repartition",
        lambda df, *args: shuffle_inputs.append(df) or original_repartition(df, *args),
    )
    scores_pdf = (
        importance.shuffled_scores(lines, trees, 2, 42)
        .where("feature = 'sales'")
        .toPandas()
    )
    assert 0 < sum(df.count() for df in shuffle_inputs) < 100
    for repeat in range(2):
        repeat_pdf = scores_pdf[scores_pdf["repeat"] == repeat]
        assert (
            sorted(repeat_pdf.donor_id)
            == sorted(repeat_pdf.order_item_id)
            == list(range(1500))
        )
        assert (repeat_pdf.donor_id != repeat_pdf.order_item_id).all()


@pytest.mark.parametrize(
    ("rounds", "depth", "leaf_rows"), [(3, 8, 4), (34, 2, 20), (2, 3, 1000)]
)
def test_shallow_tree_scores_match_mllib_without_per_row_masks(
    lines, monkeypatch, rounds, depth, leaf_rows
):
    training_set = classifiers.prepare_training_set(lines, FEATURE_COLUMNS)
    config = classifiers.Boosting(
        max_rounds=rounds, max_depth=depth, min_leaf_rows=leaf_rows
    )
    model = training_set.model_with(classifiers.boost(training_set, config).trees)
    overrides = {
        "shipping_mode_name": "elt(copy + 1, shipping_mode_name, 'unseen', NULL)",
        "order_item_quantity": "order_item_quantity + copy / 2",
        "sales": "sales * if(copy = 2, order_item_id - 700, 1)",
    }
    replicated_df = lines.selectExpr("*", "explode(sequence(0, 2)) AS copy")
    edge_cases_df = replicated_df.withColumns(
        {name: F.expr(expr) for name, expr in overrides.items()}
    )
    scorer = scorers.TreeScorer(model)
    monkeypatch.setattr(scorer, "_masks", None)
    codes = scorer.encode(
        scorers.with_inputs(edge_cases_df, model)
        .toArrow()[scorers.INPUTS_COLUMN]
        .combine_chunks()
    )
    scores = scorer.probabilities(codes)
    assert scores == pytest.approx(
        with_expected_probability(edge_cases_df, model).expected.to_numpy(), abs=1e-12
    )
    assert np.array_equal(scorer.probabilities(codes[::-1]), scores[::-1])
    assert np.array_equal(scorer.probabilities(codes[-1:]), scores[-1:])
