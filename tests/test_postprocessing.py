"""Test post-processing pipelines against a brute-force NumPy reference that applies every candidate."""

from fractions import Fraction
from functools import partial
from itertools import product

import numpy as np
import pandas as pd
import pytest

from fourleaf.plans.customers import LABEL_COLUMN
from fourleaf.plans.predictions import postprocessing
from fourleaf.sources.tables import get_table_path
from tests.support import (
    assert_same_rows,
    rank_correlation,
    run_jobs_concurrently,
    run_statement,
)


class ReferencePostProcessor:
    """In-memory reference implementation of every post-processing step for one model's predictions."""

    def __init__(self, scores, labels):
        self.scores = scores.reset_index(drop=True)
        self.labels = labels
        self.oof = (self.scores.split == "oof").to_numpy()
        self.p, self.y = self.scores.p.to_numpy(), self.scores.y[self.oof].to_numpy()
        self.zero_share = Fraction(int((self.y == 0).sum()), len(self.y))

    def error(self, preds):
        return np.abs(self.y - preds[self.oof]).mean()

    def rates(self, n_rates, radius, min_rate, max_rate):
        start = max(Fraction(min_rate), self.zero_share - Fraction(radius))
        end = min(Fraction(max_rate), self.zero_share + Fraction(radius))
        return [start + (end - start) * step / (n_rates - 1) for step in range(n_rates)]

    def zeroed(self, preds, rate):
        result = preds.copy()
        for _, rows in (
            self.scores.assign(value=preds)
            .sort_values(["value", "cust_id"])
            .groupby("split")
        ):
            result[rows.index[: round(len(rows) * rate)]] = 0
        return result

    def mapped(self):
        n_knots = min(1000, len(self.y))
        knot_ranks = np.array(
            [
                float(Fraction(step * (len(self.y) - 1), n_knots - 1))
                for step in range(n_knots)
            ]
        )
        p_knots, y_knots = (
            np.interp(knot_ranks, range(len(self.y)), np.sort(sample))
            for sample in (self.p[self.oof], self.y)
        )

        def get_knot_position(value):
            if value <= p_knots[0] or value >= p_knots[-1]:
                return 0 if value <= p_knots[0] else n_knots - 1
            tied_indices = np.flatnonzero(p_knots == value)
            return (
                tied_indices.mean()
                if tied_indices.size
                else np.interp(value, p_knots, range(n_knots))
            )

        positions = np.array([get_knot_position(value) for value in self.p], float)
        return positions / (n_knots - 1), np.interp(positions, range(n_knots), y_knots)

    def factor(self, preds):
        breakpoints = sorted(
            {max(y / p, 0) for y, p in zip(self.y, preds[self.oof]) if p > 0}
        ) or [1.0]
        return min(breakpoints, key=lambda scale: round(self.error(preds * scale), 10))

    def snapped(self, preds):
        unique_labels = np.unique(self.labels)
        return unique_labels[np.abs(preds[:, None] - unique_labels).argmin(axis=1)]

    def damped(
        self, preds, damp_after_days=400, zero_after_days=500, damping_factor=0.2
    ):
        days = self.scores.recency_days
        preds = np.where(
            days > zero_after_days,
            0,
            np.where(days > damp_after_days, preds * damping_factor, preds),
        )
        return np.where(preds < 5, 0, preds)

    def tuned(self, preds):
        best = self.damped(preds)
        for params in product((365, 400, 450), (500, 550, 600, 730), (0.1, 0.2, 0.3)):
            if self.error(self.damped(preds, *params)) < self.error(best) - 2:
                best = self.damped(preds, *params)
        return best

    def combo(self):
        _, preds = self.mapped()
        rate = min(
            self.rates(11, "0.15", "0", "0.95"),
            key=lambda rate: round(self.error(self.zeroed(preds, rate)), 9),
        )
        factor = self.factor(self.zeroed(preds, rate))
        strong_combo = self.tuned(self.snapped(self.zeroed(preds, rate) * factor))
        return (
            float(rate),
            factor,
            strong_combo,
            np.minimum(strong_combo, np.quantile(self.labels, 0.99)),
        )

    def methods(self):
        days = self.scores.recency_days
        return_rate = self.scores.return_rate
        zeroed = self.zeroed(self.p, self.zero_share)
        decayed = (
            self.p
            * np.where(days > 450, 0.5, 1)
            * np.where(days > 600, 0.2, 1)
            * np.where(return_rate > 0.85, 0.5, 1)
        )
        *_, strong_combo, ultra_combo = self.combo()
        return {
            "raw": self.p,
            "force_zero_rate": zeroed,
            "snap_only": self.snapped(self.p),
            "zero_then_snap": self.snapped(zeroed),
            "piecewise_scale": self.p * self.factor(self.p),
            "quantile_map": self.mapped()[1],
            "strong_combo": strong_combo,
            "ultra_combo": ultra_combo,
            "recency_tuned": self.tuned(self.p),
            "recency_rule": self.damped(self.p),
            "behavioral_rule": np.where(decayed < 5, 0, decayed),
        }

    def sweep(self):
        def build_zero_rate_candidates(n_rates):
            rounded_rates = (
                Fraction(int(rate * 10000 + Fraction(1, 2)), 10000)
                for rate in self.rates(n_rates, "0.1", "0.45", "0.8")
            )
            return [
                (f"{rate:.4f}", self.zeroed(self.p, rate)) for rate in rounded_rates
            ]

        candidates = {
            name: preds
            for name, preds in self.methods().items()
            if not name.endswith("_rule")
        }
        candidates |= {
            f"zeroq_{rate}": preds for rate, preds in build_zero_rate_candidates(15)
        }
        candidates |= {
            f"scale_{factor:.4f}": self.p * factor for factor in np.linspace(0.8, 2, 25)
        }
        grid = product(build_zero_rate_candidates(9), np.linspace(0.8, 2, 13))
        return candidates | {
            f"zeroqscale_{rate}_{factor:.4f}": preds * factor
            for (rate, preds), factor in grid
        }

    def rows(self, *columns):
        keys = self.scores[["model", "split", "cust_id"]]
        return keys.assign(
            **{f"column{index}": column for index, column in enumerate(columns)}
        ).itertuples(index=False)


@pytest.fixture(
    scope="module",
    params=[("spark", "data_dir"), ("cluster", "odd_dir")],
    ids=["ordinary", "odd"],
)
def case(request, tmp_path_factory):
    session, input_dir = map(request.getfixturevalue, request.param)
    out_dir = tmp_path_factory.mktemp("best")
    jobs = {
        "mapped": postprocessing.quantile_map_predictions,
        "combined": postprocessing.combined_postprocess,
        "best": partial(postprocessing.best_postprocess, out_dir=str(out_dir)),
        "sweep": postprocessing.postprocess_sweep,
    }
    results = {
        name: list(pdf.itertuples(index=False))
        for name, pdf in run_jobs_concurrently(session, input_dir, jobs).items()
    }
    features = pd.DataFrame(run_statement(input_dir, "customer_feature_table"))[
        ["cust_id", "recency_days", "return_rate"]
    ]
    scores = pd.DataFrame(run_statement(input_dir, "usable_scores")).merge(
        features, how="left"
    )
    labels = (
        pd.read_parquet(get_table_path(input_dir, "customer_targets"))[LABEL_COLUMN]
        .dropna()
        .to_numpy()
    )
    return (
        results,
        {
            name: ReferencePostProcessor(rows, labels)
            for name, rows in scores.groupby("model")
        },
        out_dir,
    )


def test_quantile_mapping_matches_reference(case):
    results, references, _ = case
    assert_same_rows(
        results["mapped"],
        [row for ref in references.values() for row in ref.rows(*ref.mapped())],
    )


def test_combined_postprocess_matches_reference(case):
    results, references, _ = case
    assert_same_rows(
        results["combined"],
        [row for ref in references.values() for row in ref.rows(*ref.combo())],
    )


def test_sweep_matches_brute_force_evaluation(case):
    results, references, _ = case
    expected = []
    for model_name, ref in references.items():
        for candidate, preds in ref.sweep().items():
            oof = preds[ref.oof]
            positive_mean = oof[oof > 0].mean() if oof.any() else 0.0
            expected.append(
                (
                    model_name,
                    candidate,
                    ref.error(preds),
                    rank_correlation(ref.y, oof),
                    (oof == 0).mean(),
                    positive_mean,
                )
            )
    assert_same_rows(results["sweep"], expected)
