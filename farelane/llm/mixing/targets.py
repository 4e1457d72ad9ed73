"""Per-source token targets for a training mix."""

from collections.abc import Sequence
from fractions import Fraction


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], budget: float, max_epochs: float
) -> list[Fraction]:
    """Allocate a budget across sources by weight, capping each at ``max_epochs`` times its size.

    Any excess over a source's cap is redistributed to the others by weight. Sources with weight 0 get nothing,
    and any budget beyond the sum of the caps is left unallocated.
    """
    if min(weights, default=0) < 0 or budget < 0 or max_epochs < 0:
        raise ValueError("weights, budget and epochs must not be negative")
    caps = [size * Fraction(max_epochs) for size in sizes]
    exact_weights = [Fraction(weight) for weight in weights]
    targets = [Fraction(0)] * len(sizes)
    remaining_budget = Fraction(budget)
    remaining_weight = sum(exact_weights)
    # Process sources in the order they reach their caps, so their excess is redistributed to all the rest.
    for source in sorted(
        (i for i, weight in enumerate(exact_weights) if weight),
        key=lambda i: caps[i] / exact_weights[i],
    ):
        targets[source] = min(
            caps[source], remaining_budget * exact_weights[source] / remaining_weight
        )
        remaining_budget -= targets[source]
        remaining_weight -= exact_weights[source]
    return targets
