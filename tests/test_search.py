from __future__ import annotations

import itertools
import shutil

import numpy as np
import pytest

from tests import brute_force
from tests.support import assert_same_rows, run_sql, read_stored_models
from touchline.plans import inputs_sql, preparation_sql, searches


@pytest.fixture(scope="module")
def search_folder(tmp_path_factory):
    return tmp_path_factory.mktemp("search")


@pytest.fixture(scope="module")
def uninterrupted(spark, small_dir, search_folder):
    return searches.genetic_search(spark, small_dir, str(search_folder))


def test_generations_evolve_by_elitism_crossover_and_mutation(uninterrupted):
    trials = sorted(uninterrupted.collect())
    generations = [
        list(rows)
        for _, rows in itertools.groupby(trials, lambda trial: trial.generation)
    ]
    assert [trial[:2] for trial in trials] == list(
        itertools.product(range(1, len(generations) + 1), range(30))
    )
    assert all(
        0.001 <= trial.c <= 1000 and 200 <= trial.max_iter <= 2000
        for trial in generations[0]
    )

    for parents, children in itertools.pairwise(generations):
        elite = sorted(parents, key=lambda trial: (trial.cv_accuracy, trial.candidate))[
            -2:
        ]
        assert [trial[2:5] for trial in children[:2]] == [trial[2:5] for trial in elite]
        crossovers = [
            (a.c, (a.max_iter + b.max_iter) // 2) for a in parents for b in parents
        ]
        for child in children[2:]:
            is_mutated = any(
                0 < abs(np.log10(child.c / c)) <= 0.1 and abs(child.max_iter - n) <= 50
                for c, n in crossovers
            )
            assert (child.c, child.max_iter) in crossovers or is_mutated

    best = max(trials, key=lambda trial: trial.cv_accuracy)
    assert [trial for trial in trials if trial.is_winner] == [best]
    assert len(generations) == min(30, best.generation + 5)


def test_cv_scores_and_refit_use_only_training_rows(
    spark, small_dir, uninterrupted, search_folder
):
    split_sql = f"FROM ({inputs_sql.FEATURES_WITH_PLACEHOLDER}) NATURAL JOIN ({preparation_sql.STRATIFIED_FOLDS})"
    train = run_sql(f"{split_sql} WHERE fold IS NOT NULL", small_dir).to_pandas()
    fold_masks = [train["fold"] == fold for fold in range(3)]
    for c, cv_accuracy in uninterrupted.select("c", "cv_accuracy").distinct().collect():
        scores = [
            brute_force.accuracy(
                brute_force.fit_reference_logistic(train[~held_out], c, train),
                train[held_out],
            )
            for held_out in fold_masks
        ]
        assert cv_accuracy == pytest.approx(np.mean(scores), abs=1e-12)

    refitted = brute_force.predictor_from_record(
        read_stored_models(spark, search_folder / "models")["ga"]
    )
    expected = brute_force.fit_reference_logistic(
        train, uninterrupted.where("is_winner").first()["c"]
    )
    np.testing.assert_allclose(refitted(train), expected(train), atol=1e-6)


def test_resumed_search_matches_uninterrupted_run_and_is_idempotent(
    spark, small_dir, uninterrupted, tmp_path
):
    resumed = searches.genetic_search_resume(spark, small_dir, str(tmp_path)).toArrow()
    assert_same_rows(resumed.drop_columns("run_no"), uninterrupted, tolerance=0)
    assert all(
        row["run_no"] == (1 if row["generation"] <= 3 else 2)
        for row in resumed.to_pylist()
    )
    assert_same_rows(
        searches.resumable_search(spark, small_dir, str(tmp_path)), resumed, tolerance=0
    )
