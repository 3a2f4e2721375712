"""Tests for model selection, promotion and calibration."""

from __future__ import annotations

import math

import numpy as np
import pytest
from dockline.operators import classifiers
from dockline.operators.features import FEATURES, labelled_lines, usable_lines
from dockline.plans import calibration
from dockline.sources.tables import read_table
from tests.brute_force import isotonic_fit
from tests.builders import to_sorted_tuples

SINGLE_STUMP_BOOSTING = classifiers.Boosting(max_rounds=1, max_depth=1)
FAST_BOOSTING = classifiers.Boosting(max_rounds=3)


def test_calibration_matches_exact_isotonic_fit_and_is_saved(
    harsh_spark, sample_dir, tmp_path
):
    release = calibration.calibrate_log(
        read_table(harsh_spark, sample_dir, "score_log"), sample_dir, str(tmp_path)
    )
    calibrated_df = release.read(calibration.CALIBRATED_SCORES)
    for _, scores_pdf in calibrated_df.toPandas().groupby("model_name"):
        labelled_pdf = scores_pdf.dropna(subset="is_late")
        expected = np.interp(
            scores_pdf.p_late, *isotonic_fit(labelled_pdf.p_late, labelled_pdf.is_late)
        )
        assert scores_pdf.p_calibrated.to_numpy() == pytest.approx(expected, abs=1e-12)
    curves = calibration.load_curves(harsh_spark, str(tmp_path))
    assert to_sorted_tuples(
        calibration.with_calibrated_scores(calibrated_df.drop("p_calibrated"), curves)
    ) == to_sorted_tuples(calibrated_df)


def test_calibration_pools_adjacent_violators_interpolates_and_requires_labels(spark):
    labelled_rows = [
        ("m", -0.0, 1),
        ("m", 0.0, 0),
        ("m", 0.25, 0),
        ("m", 0.25, 0),
        ("m", 0.75, 1),
    ]
    unlabelled_rows = [
        ("m", 0.5, None),
        ("m", 1.0, None),
        ("m", None, None),
        ("unlabelled", 0.5, None),
    ]
    scores_df = spark.createDataFrame(
        labelled_rows + unlabelled_rows, "model_name string, p_late double, is_late int"
    )
    calibrated_df = calibration.with_calibrated_scores(
        scores_df, calibration.fit_curves(scores_df)
    )
    assert [row[-1] for row in to_sorted_tuples(calibrated_df)] == [
        None,
        0.25,
        0.25,
        0.25,
        0.25,
        0.625,
        1,
        1,
        None,
    ]
    assert (
        calibration.with_calibrated_scores(scores_df, {})
        .where("p_calibrated IS NULL")
        .count()
        == 9
    )
