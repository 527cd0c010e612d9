"""Human-readable explanations of why rows were flagged."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from claimsift.functions import text
from claimsift.functions.frames import aliased_columns, with_columns
from claimsift.functions.sql import literal
from claimsift.operators.triage import RULES_TRIGGERED
from claimsift.schema import CHARGE


def explain(flagged_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Build an explanation for each tiered row. Requires the peer charge ``moments``, shares_a and shares_b columns."""

    def top_feature_line_expr(track: str, peer_group: str) -> str:
        max_share = f"array_max(shares_{track})"
        line = text.render_template(
            f"Unusual among {peer_group}, mostly by {{feature}} ({{share}} of what isolates it).",
            feature=f"element_at({literal(list(features))}, int(array_position(shares_{track}, {max_share})))",
            share=text.format_percent(max_share, "1"),
        )
        return text.only_if(f"flag_{track} = 1", line)

    explanation_expr = text.lines(
        top_feature_line_expr("a", "similar visits"),
        top_feature_line_expr("b", "all visits"),
        text.render_template(
            "Rules hit: {rules}.", rules=text.format_list("rules_triggered")
        ),
        text.render_template(
            "The charge is {charge}; the {peer_rows} rows of its batch and cluster average {mean}.",
            charge=text.format_currency(CHARGE),
            mean=text.format_currency("peer_mean_charge"),
        ),
    )
    context_exprs = {
        "rules_triggered": RULES_TRIGGERED,
        "peer_rows": "moments.n",
        "peer_mean_charge": "moments.mean",
    }
    return with_columns(flagged_df, **context_exprs).select(
        "record_id",
        "batch_date",
        "cluster_id",
        "tier",
        *context_exprs,
        "shares_a",
        "shares_b",
        *aliased_columns(explanation=explanation_expr),
    )
