"""Task-local computation of blocking keys for texts assembled from reusable passages.

Contracts made of standard clauses and pages generated from a few paragraphs have neither rare shingles nor fields.
But a combination of their passages is rare (Wang et al., "Local similarity search for unstructured text", 2016).

The passages have a global order. A text *matches* a passage if it has any of its shingles, and none of those count
towards its overlap with a text that does not match it. The similarity threshold limits how many shingles may go
unmatched. So each text enumerates every combination of ``depth`` of its passages in order, or fewer if they run out,
skipping passages only within that budget. The first passages that two linked texts both match then form a
combination of both, however inaccurate the inferred passages are.
"""

from collections.abc import Iterator

import numpy as np

from farelane.llm.batches import Ragged
from farelane.llm.hashing import splitmix64
from farelane.llm.jaccard.fields import (
    FieldChoices,
    Form,
    Split,
    distinct_quantiles,
    key_collision_rate,
)
from farelane.llm.jaccard.groups import Group

# A text with more combinations than this is excluded from the split and compared with its whole hot-key cluster.
MOST_KEYS = 64

_CANDIDATE_DEPTHS = range(1, 9)
_NUM_MIN_SIZE_CANDIDATES = 6


def compute_passage_keys(
    template: Form, group: Group, depth: int, percent: int
) -> Ragged:
    """Hash each group member's combinations of the template's passages. Members with over ``MOST_KEYS`` get no keys."""
    weights = template.held(group)
    num_texts = len(group.nodes)
    row_indices, passage_ids = np.nonzero(weights)
    weights = weights[row_indices, passage_ids]
    passage_hashes = splitmix64(passage_ids.astype(np.uint64)).view(np.int64)
    offsets = np.searchsorted(row_indices, np.arange(num_texts + 1))
    zeros = np.zeros(num_texts, np.int64)

    # Each column is a partial combination: its text, next passage, remaining budget, number of passages picked and key.
    states = np.stack(
        [
            np.arange(num_texts),
            offsets[:-1],
            group.held - (percent * group.sizes + 99) // 100,
            zeros,
            zeros,
        ]
    )
    completed = []
    key_counts = np.ones(num_texts, np.int64)
    while states.size:
        text_ids, positions, _, num_picked, key_hashes = states
        is_done = (num_picked == depth) | (positions == offsets[text_ids + 1])
        completed.append(np.stack([text_ids[is_done], key_hashes[is_done]]))
        text_ids, positions, budgets, num_picked, key_hashes = states[
            :, ~is_done & (key_counts[text_ids] <= MOST_KEYS)
        ]
        skip_states = np.stack(
            [
                text_ids,
                positions + 1,
                budgets - weights[positions],
                num_picked,
                key_hashes,
            ]
        )[:, weights[positions] <= budgets]
        key_counts += np.bincount(skip_states[0], minlength=num_texts)
        states = np.hstack(
            [
                np.stack(
                    [
                        text_ids,
                        positions + 1,
                        budgets,
                        num_picked + 1,
                        key_hashes + passage_hashes[positions],
                    ]
                ),
                skip_states,
            ]
        )

    text_ids, key_hashes = np.hstack(completed)
    order = np.argsort(text_ids, kind="stable")
    order = order[key_counts[text_ids[order]] <= MOST_KEYS]
    return Ragged(
        key_hashes[order], np.searchsorted(text_ids[order], np.arange(num_texts + 1))
    )


def generate_passage_splits(
    choices: FieldChoices, held_out: Group, percent: int
) -> Iterator[Split]:
    """Yield candidate splits that use one sample's longer choices as passages, each evaluated on a held-out sample."""
    sizes = np.array(list(map(len, choices.shingles)), np.int64)
    # Sort long and rare passages first: long ones can seldom be skipped, and rare ones are seldom shared.
    order = np.argsort(sizes * np.log(choices.shares), kind="stable")
    for min_size in distinct_quantiles(
        np.unique(sizes), np.linspace(0, 0.5, _NUM_MIN_SIZE_CANDIDATES) ** 2
    ):
        template = Form.of(
            [[choices.shingles[index]] for index in order[sizes[order] >= min_size]]
        )
        for depth in _CANDIDATE_DEPTHS:
            keys = compute_passage_keys(template, held_out, depth, percent)
            num_texts = len(held_out.nodes)
            unmatched_rate = np.mean(np.diff(keys.bounds) == 0)
            if unmatched_rate > 0.5:
                break
            yield Split(
                template,
                len(keys.values) / num_texts,
                unmatched_rate,
                key_collision_rate(keys.values, num_texts),
                depth=depth,
            )
