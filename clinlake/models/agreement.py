"""Field agreement weights for probabilistic patient record linkage (Fellegi and Sunter, 1969).

The weight of a comparison level is log(m / u), where m is its probability among linked pairs and u
its probability among random pairs. A field missing from either record has zero weight. Two records
match if their total weight overcomes the prior odds against a match.

Agreement on a common birth date, such as a placeholder, is weak evidence. Its weight therefore gets
a term frequency adjustment for each date: the date's rarity, or negative log relative frequency.
"""

import math
from collections.abc import Mapping
from itertools import product
from typing import NamedTuple

from clinlake.models.linear import INTERCEPT

# Agreement levels for each field, strongest first. Each level implies the weaker ones.
COMPARISON_LEVELS = {
    "given": ("given_name",),
    "family": ("family_name", "family_typo"),
    "birth": ("birth_day", "birth_year"),
    "sex": ("gender",),
    "address": ("town", "state"),
}

# Comparison outcomes for a field present in both records: an agreement level, or disagreement.
OUTCOMES = {
    field: (*levels, f"{field}_differs") for field, levels in COMPARISON_LEVELS.items()
}
MISSING = "missing"

# One outcome for each field.
AgreementPattern = tuple[str, ...]


class MatchRule(NamedTuple):
    """Required agreement levels, and their margin over the threshold if all other fields differ.

    The rule is only needed for birth dates with a rarity from `min_rarity` up to `max_rarity`.
    Below that range it can't produce a match, and above it a weaker rule finds the same pairs.
    """

    levels: AgreementPattern
    margin: float
    # Per-field increase in the margin when the field is missing rather than different.
    if_missing: tuple[float, ...]
    min_rarity: float
    max_rarity: float


def estimate_weights(
    linked_counts: Mapping[AgreementPattern, int],
    pair_counts: Mapping[str, float],
    n_records: int,
) -> dict[str, float]:
    """Estimate each outcome's weight, with the prior log odds of a match as the intercept.

    `linked_counts` counts linked pairs by agreement pattern. `pair_counts` covers all pairs: it maps
    each level to the number that reach it, and each field name to the number that have the field.
    Counts are smoothed by adding 0.5, so unobserved outcomes don't get zero probability.
    """

    def count_links(*outcomes: str) -> int:
        return sum(
            count
            for pattern, count in linked_counts.items()
            if set(outcomes) & set(pattern)
        )

    n_links = sum(linked_counts.values())
    n_pairs = n_records * (n_records - 1) / 2
    weights = {
        INTERCEPT: math.log(n_links / (n_pairs + 1)) if n_links else -math.inf,
        MISSING: 0.0,
    }
    for field, outcomes in OUTCOMES.items():
        n_comparable = pair_counts.get(field, 0)
        level_counts = (
            min(pair_counts.get(level, 0), n_comparable)
            for level in COMPARISON_LEVELS[field]
        )
        cumulative_counts = [0, *level_counts, n_comparable]
        monotonic_weight = None
        for i, outcome in reversed(list(enumerate(outcomes))):
            m_prob = (count_links(outcome) + 0.5) / (count_links(*outcomes) + 1)
            u_prob = (cumulative_counts[i + 1] - cumulative_counts[i] + 0.5) / (
                n_comparable + 1
            )
            weight = math.log(m_prob / u_prob)
            monotonic_weight = (
                min(weight, 0.0)
                if monotonic_weight is None
                else max(weight, monotonic_weight)
            )
            weights[outcome] = (
                math.log(m_prob) if outcome == "birth_day" else monotonic_weight
            )
    return weights


def compute_match_margin(
    pattern: AgreementPattern, weights: Mapping[str, float], confidence: float
) -> float:
    """Return the pattern's log odds minus the confidence threshold, before rarity adjustment."""
    threshold = math.log(confidence / (1 - confidence))
    return weights[INTERCEPT] + sum(weights[outcome] for outcome in pattern) - threshold


def derive_match_rules(
    weights: Mapping[str, float], confidence: float
) -> list[MatchRule]:
    """Return the rules that can produce a match and aren't subsumed by a rule one level weaker."""
    next_weaker = {
        a: b for outcomes in OUTCOMES.values() for a, b in zip(outcomes, outcomes[1:])
    }

    def compute_min_rarity(pattern: AgreementPattern, gain: float = 0.0) -> float:
        shortfall = -compute_match_margin(pattern, weights, confidence) - gain
        return (
            shortfall
            if "birth_day" in pattern
            else math.inf if shortfall > 0 else -math.inf
        )

    def build_rule(pattern: AgreementPattern) -> MatchRule:
        gains = tuple(
            0.0 if outcome in next_weaker else -weights[outcome] for outcome in pattern
        )
        weaker_rule_rarities = (
            compute_min_rarity((*pattern[:i], next_weaker[outcome], *pattern[i + 1 :]))
            for i, outcome in enumerate(pattern)
            if outcome in next_weaker
        )
        return MatchRule(
            tuple(outcome for outcome in pattern if outcome in next_weaker),
            compute_match_margin(pattern, weights, confidence),
            gains,
            compute_min_rarity(pattern, sum(gains)),
            min(weaker_rule_rarities, default=-math.inf),
        )

    rules = map(build_rule, product(*OUTCOMES.values()))
    return [rule for rule in rules if rule.min_rarity < rule.max_rarity]
