from collections import Counter
from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pytest

from tests.support import make_input_df, run_sql, tuples
from tests.warehouses import write_warehouse
from wardline.analysis import jobs, survival
from wardline.analysis.diagnoses import find_frequent_code_sets
from wardline.analysis.survival import hazard_ratios, survival_curve
from wardline.errors import ConvergenceError
from wardline.operators import concepts
from wardline.operators.summary import with_demographics


@pytest.fixture
def many_labels_dir(tmp_path):
    """Write a warehouse with one patient per combination of 71 sex and 71 age labels."""
    survival_days = np.random.default_rng(1).integers(0, 900, 71 * 71).tolist()
    start = date(2020, 4, 1)
    cohort = [
        (p, start, 0, None, start + timedelta(days))
        for p, days in enumerate(survival_days)
    ]
    demographics = [(patient, *divmod(patient, 71)) for patient in range(len(cohort))]
    return write_warehouse(tmp_path, {"cohort": cohort, "demographics": demographics})


@pytest.mark.parametrize(
    "warehouse", ["large_sample_dir", "awkward_dir", "many_labels_dir"]
)
def test_hazard_ratios_maximise_patient_level_penalised_likelihood(
    spark, request, warehouse
):
    data_dir = request.getfixturevalue(warehouse)
    patients = run_sql(data_dir, "FROM $survival_times").to_pandas()
    fitted = jobs.mortality_hazard_ratios(spark, data_dir).toPandas()

    labels = list(zip(fitted.attribute, fitted.label, strict=True))
    assert set(labels) == {
        (name, label) for name in ("sex", "age_group") for label in patients[name]
    }
    design = np.array(
        [patients[name] == label for name, label in labels], dtype=float
    ).T
    assert list(fitted.n_patients) == list(design.sum(axis=0))
    assert list(fitted.n_died) == list(design[patients.died].sum(axis=0))

    beta = np.log(fitted.hazard_ratio.to_numpy())
    gradient = -beta
    for death_index in np.flatnonzero(patients.died):
        risk = (
            np.exp(design @ beta)
            * (patients.days >= patients.days[death_index]).to_numpy()
        )
        gradient += design[death_index] - risk @ design / risk.sum()
    assert np.abs(gradient).max() < 1e-8


def test_hazard_ratios_are_one_without_deaths(small):
    patients = with_demographics(small.cohort, small.demographics)
    ratios = hazard_ratios(patients, ["sex"], date(2020, 4, 7))
    assert tuples(ratios) == [("sex", "female", 1, 0, 1.0), ("sex", "male", 1, 0, 1.0)]
    assert hazard_ratios(patients, ["sex"], date(2000, 1, 1)).isEmpty()


def test_raises_when_fit_does_not_converge(small, monkeypatch):
    monkeypatch.setattr(survival, "MAX_NEWTON_STEPS", 1)
    patients = with_demographics(small.cohort, small.demographics)
    with pytest.raises(ConvergenceError):
        hazard_ratios(patients, ["sex"], date(2020, 5, 1))


def test_survival_is_exactly_zero_once_all_at_risk_have_died(spark):
    rows = [(1, "2020-04-01", 0, None, "2020-04-02"), (2, "2020-04-08", 0)]
    cohort = make_input_df(
        spark, "cohort", [*rows, (3, "2020-04-01", 0, None, "2020-04-05")]
    )
    curve = tuples(survival_curve(cohort, "severe", date(2020, 4, 10)).drop("severe"))
    two_thirds = pytest.approx(2 / 3)
    assert curve == [
        (1, 3, 1, 0, two_thirds),
        (2, 2, 0, 1, two_thirds),
        (4, 1, 1, 0, 0.0),
    ]


def test_frequent_code_sets_avoid_combinatorial_explosion_on_long_history(spark, small):
    rng = np.random.default_rng(1)
    common_codes = [f"A{number:02}" for number in range(9)]
    histories = [
        sorted(rng.choice(common_codes, 5, replace=False).tolist()) for _ in range(30)
    ]
    counts = Counter(
        codes
        for history in [*histories, common_codes]
        for size in range(1, 5)
        for codes in combinations(history, size)
    )
    histories.append(common_codes + [f"{number:03x}" for number in range(2000)])

    facts = [
        (p, f"D10:{code}", "2020-03-01")
        for p, history in enumerate(histories)
        for code in history
    ]
    cohort = make_input_df(
        spark, "cohort", [(patient, "2020-04-01", 0) for patient in range(31)]
    )
    rule = concepts.build_icd10_diagnosis_rule(small.site)
    actual = find_frequent_code_sets(make_input_df(spark, "facts", facts), cohort, rule)
    assert {tuple(codes): n for codes, _, n, _ in tuples(actual)} == {
        codes: n for codes, n in counts.items() if n >= 3
    }
