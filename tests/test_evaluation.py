"""Tests for file-based evaluation, the experiment log and sampling."""

import re

import numpy as np
import pandas as pd
import pytest

from fourleaf.plans.predictions.diagnostics import prediction_scatter_sample
from tests.support import run_statement


def test_scatter_sample_is_unbiased_and_deterministic(spark, cluster, data_dir):
    sample = prediction_scatter_sample(spark, data_dir).toPandas()
    assert set(sample.itertuples(index=False)) == set(
        prediction_scatter_sample(cluster, data_dir).collect()
    )
    for model, pairs in pd.DataFrame(run_statement(data_dir, "oof_pairs")).groupby(
        "model"
    ):
        sampled_pairs = pairs.merge(sample)
        assert len(sampled_pairs) == 1000 and np.allclose(
            sampled_pairs.log_predicted, np.log1p(sampled_pairs.p)
        ), model
        assert (sampled_pairs.y == 0).mean() == pytest.approx(
            (pairs.y == 0).mean(), abs=0.05
        )
        assert (sampled_pairs.cust_id < pairs.cust_id.median()).mean() == pytest.approx(
            0.5, abs=0.05
        )
