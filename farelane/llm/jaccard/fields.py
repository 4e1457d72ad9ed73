"""Task-local inference of a template's fields, and the blocking keys that partition texts generated from it.

A *choice* is a set of co-occurring shingles, such as all those containing one name. A *field* is a set of mutually
exclusive choices. Two texts with different choices in a field differ in at least ``gap`` shingles.

Two texts are linked if they differ in at most (100 - percent) / (100 + percent) of their combined size. Each text thus
has a *mismatch budget*: that fraction of its size, minus its unique shingles, plus its distance from the nearest
choices. If the fields are partitioned into sections and both budgets are below ``sections * gap / 2``, linked texts
must agree in at least one section (pigeonhole principle). This holds however inaccurate the inferred fields are.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from farelane.llm.batches import Ragged
from farelane.llm.hashing import splitmix64
from farelane.llm.jaccard.groups import Group

# The document frequency range of shingles considered for choices, and the cap on distinct occurrence patterns.
_RAREST, _COMMONEST = 0.005, 0.75
_MAX_PATTERNS = 2048
# The minimum fraction of shared texts for co-occurring shingles, and the maximum lift for mutually exclusive ones.
_TOGETHER, _APART = 0.8, 0.2
# A field with a lower fill ratio must allow an empty choice.
_MIN_FILL_RATIO = 0.7
_NUM_GAP_CANDIDATES = 8


class FieldChoices(NamedTuple):
    """Each choice's ``shingles`` and document frequency (``shares``), and a pairwise mutual exclusion matrix."""

    shingles: list[np.ndarray]
    shares: np.ndarray
    are_rivals: np.ndarray


class Form(NamedTuple):
    """A template: the concatenated shingles of all choices, their ``sizes``, and each field's first choice index."""

    shingles: np.ndarray
    sizes: np.ndarray
    starts: np.ndarray

    @staticmethod
    def of(fields: list[list[np.ndarray]]) -> "Form":
        """Build a template from the shingles of each choice in each field."""
        choices = [choice for field in fields for choice in field]
        return Form(
            np.concatenate(choices),
            np.array(list(map(len, choices))),
            np.cumsum([0, *map(len, fields[:-1])]),
        )

    def held(self, group: Group) -> np.ndarray:
        """Count the shingles that each group member shares with each choice."""
        _, union_indices, template_indices = np.intersect1d(
            group.union, self.shingles, assume_unique=True, return_indices=True
        )
        columns = group.columns(union_indices)
        num_texts = len(group.nodes)
        num_choices = len(self.sizes)
        in_template = columns.values >= 0
        choice_ids = np.repeat(np.arange(num_choices), self.sizes)[template_indices][
            columns.values[in_template]
        ]
        return np.bincount(
            columns.owners()[in_template] * num_choices + choice_ids,
            minlength=num_texts * num_choices,
        ).reshape(num_texts, -1)

    def read(
        self, group: Group, gap: int, percent: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each member's nearest choice per field and the minimum section count for its mismatch budget."""
        overlaps = self.held(group)
        num_choices = len(self.sizes)
        encoded_costs = (self.sizes - 2 * overlaps) * num_choices + np.arange(
            num_choices
        )
        min_costs, nearest = np.divmod(
            np.minimum.reduceat(encoded_costs, self.starts, axis=1), num_choices
        )
        distances = overlaps.sum(axis=1) + min_costs.sum(axis=1)
        unique_counts = group.sizes - group.held
        budgets = (100 - percent) * group.sizes + (100 + percent) * (
            distances - unique_counts
        )
        return nearest, np.maximum(2 * budgets // (gap * (100 + percent)) + 1, 1)


class Split(NamedTuple):
    """A partitioning strategy: by ``sections`` of fields with a ``gap``, or by passages if ``depth`` is nonzero.

    ``keys`` is the average number of keys per text. ``misfits`` is the fraction of texts that get no key, and
    ``pairs_left`` is the fraction of pairs that still need comparing.
    """

    form: Form
    keys: float
    misfits: float
    pairs_left: float
    gap: int = 0
    sections: int = 0
    depth: int = 0


def compute_field_keys(
    template: Form, group: Group, gap: int, num_sections: int, percent: int
) -> Ragged:
    """Apply ``compute_section_keys`` to each group member. Members whose budget needs more sections get no keys."""
    choices, min_sections = template.read(group, gap, percent)
    fits = min_sections <= num_sections
    return Ragged(
        compute_section_keys(choices[fits], num_sections).ravel(),
        np.append(0, np.cumsum(fits * num_sections)),
    )


def compute_section_keys(choices: np.ndarray, num_sections: int) -> np.ndarray:
    """Hash each text's choices per section. Fields are assigned to sections round-robin."""
    hashes = splitmix64(choices.astype(np.uint64))
    return np.column_stack(
        [
            hashes[:, section::num_sections].sum(axis=1)
            for section in range(num_sections)
        ]
    ).view(np.int64)


def key_collision_rate(keys: np.ndarray, num_texts: int) -> float:
    """Return the number of colliding key pairs as a fraction of all pairs of ``num_texts`` texts."""
    counts = np.unique(keys, return_counts=True)[1]
    return counts @ (counts - 1) / num_texts**2


def generate_field_splits(
    learned_choices: FieldChoices, held_out: Group, percent: int
) -> Iterator[Split]:
    """Yield candidate splits by the fields learned from one sample, each evaluated on a held-out sample."""
    fields = sorted(_fields(learned_choices), key=_TemplateField.sameness)
    num_texts = len(held_out.nodes)
    gaps = [gap for field in fields for gap in field.gaps()]
    for gap in distinct_quantiles(gaps, np.linspace(0, 1, _NUM_GAP_CANDIDATES)):
        template = Form.of(
            [field.spaced(gap) for field in fields if gap <= max(field.gaps())]
        )
        choices, min_sections = template.read(held_out, gap, percent)
        for num_sections in distinct_quantiles(
            min_sections[min_sections <= len(template.starts)], [0.5, 0.9, 0.99, 1]
        ):
            fits = min_sections <= num_sections
            collision_rate = key_collision_rate(
                compute_section_keys(choices[fits], num_sections), num_texts
            )
            yield Split(
                template,
                num_sections,
                1 - fits.mean(),
                collision_rate,
                gap=gap,
                sections=num_sections,
            )


class _TemplateField(NamedTuple):
    choices: list[np.ndarray]
    shares: np.ndarray

    def sameness(self) -> float:
        """Return the probability that two texts have the same choice."""
        return self.shares @ self.shares + (1 - self.shares.sum()) ** 2

    def gaps(self) -> list[int]:
        """Return the gap with an empty choice and, if the fill ratio is high enough, the gap without one."""
        gaps = np.cumsum(sorted(map(len, self.choices))).tolist()
        return gaps[: 2 if self.shares.sum() >= _MIN_FILL_RATIO else 1]

    def spaced(self, gap: int) -> list[np.ndarray]:
        """Return the choices, including an empty one if the gap allows it."""
        return self.choices + [np.empty(0, np.int64)] * (gap <= self.gaps()[0])


def find_field_choices(sample: Group) -> FieldChoices:
    """Find the sets of co-occurring shingles in a sample of texts, most frequent first."""
    num_texts = len(sample.nodes)
    doc_counts = np.bincount(sample.places)
    varying = np.flatnonzero(
        (doc_counts > max(_RAREST * num_texts, 2))
        & (doc_counts <= _COMMONEST * num_texts)
    )
    if not len(varying):
        return FieldChoices([], np.empty(0), np.empty((0, 0), bool))
    # Shingles that occur in exactly the same texts get the same fingerprint, and more frequent ones sort first.
    text_weights = -1 - np.random.default_rng(0).random(num_texts) / num_texts
    fingerprints = np.bincount(sample.places, np.repeat(text_weights, sample.held))[
        varying
    ]
    _, first_indices, pattern_ids = np.unique(
        fingerprints, return_index=True, return_inverse=True
    )
    incidence = np.hstack(
        list(sample.marks(varying[first_indices[:_MAX_PATTERNS]]))
    ).astype(np.float32)
    cooccurrence = incidence.T @ incidence / num_texts
    frequencies = cooccurrence.diagonal()

    pattern_labels = np.full(len(first_indices), -1)
    for pattern, cooccurs in enumerate(
        cooccurrence >= _TOGETHER * np.maximum.outer(frequencies, frequencies)
    ):
        if pattern_labels[pattern] < 0:
            pattern_labels[
                np.flatnonzero(cooccurs & (pattern_labels[: len(frequencies)] < 0))
            ] = pattern
    labels = np.unique(pattern_labels[: len(frequencies)])
    shingle_labels = pattern_labels[pattern_ids]
    are_exclusive = cooccurrence[np.ix_(labels, labels)] <= _APART * np.outer(
        frequencies[labels], frequencies[labels]
    )
    return FieldChoices(
        [sample.union[varying[shingle_labels == label]] for label in labels],
        frequencies[labels],
        are_exclusive,
    )


def _fields(choices: FieldChoices) -> Iterator[_TemplateField]:
    """Greedily partition the choices into fields of mutually exclusive choices."""
    is_unassigned = np.ones(len(choices.shares), bool)
    while is_unassigned.any():
        choice_ids, is_eligible = [], is_unassigned.copy()
        while is_eligible.any():
            choice_ids.append(int(is_eligible.argmax()))
            is_eligible &= choices.are_rivals[choice_ids[-1]]
        is_unassigned[choice_ids] = False
        yield _TemplateField(
            [choices.shingles[choice_id] for choice_id in choice_ids],
            choices.shares[choice_ids],
        )


def distinct_quantiles(
    values: list[int] | np.ndarray, probabilities: list[float] | np.ndarray
) -> list[int]:
    """Return the distinct quantiles at the given probabilities, in ascending order."""
    return (
        np.unique(np.quantile(values, probabilities, method="higher")).tolist()
        if len(values)
        else []
    )
