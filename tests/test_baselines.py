"""Check the Glasgow Coma Scale (GCS) baselines against hand-computed values for synthetic stays."""

import numpy as np
import pytest

from tests.compare import to_sorted_pandas
from tests.invented import (
    GCS_MEDICATED_TEXT,
    make_admission,
    make_chart,
    add_row_seq,
    write_tables,
)
from wardscore.clinical.schema import LABEL, STAY_ID
from wardscore.plans import baselines

# (latest GCS entry, coma depth in points below 15, mortality label). Each fold gets one stay per case.
STAYS = [
    (None, 0, 0),
    ("12d", 0, 0),
    (GCS_MEDICATED_TEXT, 0, 1),
    ("3", 12, 1),
    ("8", 7, 0),
    ("15", 0, 0),
    ("99", 0, 0),
]


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    stays = list(enumerate(STAYS * 5))
    events = [make_admission(stay) for stay, _ in stays] + [
        make_chart(stay, 1, "GCS Total", "5") for stay, _ in stays
    ]
    events += [
        make_chart(stay, 60, "GCS Total", entry) for stay, (entry, _, _) in stays
    ]
    outcomes = [{STAY_ID: stay, LABEL: died} for stay, (_, _, died) in stays]
    return write_tables(
        tmp_path_factory.mktemp("coma"),
        train_events=add_row_seq(events),
        train_outcomes=outcomes,
    )


def test_coma_rule_predicts_death_only_for_charted_coma(spark, data):
    # Each fold has one false positive (the survivor with GCS 8) and one false negative (the medicated patient).
    assert sorted(baselines.coma_rule_accuracy(spark, data).collect()) == [
        (fold, 7, 5 / 7) for fold in range(5)
    ]


def test_missing_gcs_ranks_as_fully_awake(spark, data):
    # The death with GCS 3 outranks all five survivors, and the medicated one ties with four: 5 + 4 / 2 of 10 pairs.
    assert sorted(baselines.coma_scale_auroc(spark, data).collect()) == [
        (fold, 2, 5, 0.7) for fold in range(5)
    ]


def test_missing_gcs_gets_same_probability_as_fully_awake(spark, data):
    rows = to_sorted_pandas(baselines.coma_scale_probabilities(spark, data))[
        : len(STAYS)
    ]
    assert list(rows.depth) == [depth for _, depth, _ in STAYS]
    p_awake, p_gcs8, p_gcs3 = rows.probability[[5, 4, 3]]
    assert (
        set(rows.probability[rows.depth == 0]) == {p_awake}
        and p_awake < p_gcs8 < p_gcs3
    )
    # With 10 deaths and 25 survivors, the Platt scaling targets are 11/12 and 1/27. The optimal sigmoid matches
    # both their unweighted and depth-weighted sums.
    np.testing.assert_allclose(
        [5 * p_awake + p_gcs8 + p_gcs3, 7 * p_gcs8 + 12 * p_gcs3],
        [22 / 12 + 5 / 27, 7 / 27 + 11],
    )
