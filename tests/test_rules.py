import pytest

from claimsift.functions.frames import create_small_dataframe
from claimsift.operators.rules import apply_rules, build_peer_charge_lookup
from claimsift.schema import RULES
from tests.support import collect_by_key

SCHEMA = (
    "record_id bigint, cluster_id bigint, charge_amount_usd double, payment_amount_usd double, "
    "claim_status_paid int, claim_status_denied int"
)

# Each case is (charge, payment, paid, denied, rules expected to trigger).
BOUNDARY_CASES = [
    (100.0, 50.01, 1, 0, []),
    (100.0, 50.0, 1, 0, ["rule_3"]),
    (100.0, 0.0, 1, 0, ["rule_2", "rule_3"]),
    (-1e-6, 0.0, 1, 0, ["rule_2"]),
    (100.0, 0.0, 0, 1, []),
    (100.0, 0.01, 0, 1, ["rule_4"]),
]


def test_payment_rules_at_boundary_values(spark):
    df = create_small_dataframe(
        spark,
        [(index, index, *case[:4]) for index, case in enumerate(BOUNDARY_CASES)],
        SCHEMA,
    )
    for index, row in collect_by_key(
        apply_rules(df, ["cluster_id"]), "record_id"
    ).items():
        expected_rules = BOUNDARY_CASES[index][4]
        assert [rule for rule in RULES if row[rule]] == expected_rules
        assert (row["flag_c"], row["charge_z_score"]) == (bool(expected_rules), None)


def test_charge_z_score_can_use_historical_peers_instead_of_current_batch(spark):
    history_df = create_small_dataframe(
        spark,
        [(n, 0, charge, 0.0, 0, 0) for n, charge in enumerate([90.0, 100.0, 110.0])],
        SCHEMA,
    )
    current_df = create_small_dataframe(
        spark, [(n, 0, 140.0, 0.0, 0, 0) for n in range(2)], SCHEMA
    )
    batch_result = apply_rules(current_df, ["cluster_id"]).first()
    history_result = apply_rules(
        current_df, ["cluster_id"], build_peer_charge_lookup(history_df, ["cluster_id"])
    ).first()
    assert (batch_result.charge_z_score, batch_result.rule_1) == (0, 0)
    assert (history_result.charge_z_score, history_result.rule_1) == (
        pytest.approx(4),
        1,
    )
