"""A linear-chain conditional random field (Lafferty et al., 2001) that tags each token as in or out of a span.

Token sequences are concatenated and processed as one batch. With two tags, each step of the forward or
backward recursion is a linear fractional transformation of the odds. These transformations compose, so the
recursions run as a prefix scan in a few dozen array operations, even for long sequences.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from layerloom.llm.arrays import lengths_to_offsets

STEM_LENGTHS = (5, 6, 7)

# Feature templates as (offset from the token, prefix length). A length of None uses the whole word.
_TEMPLATES = [
    (0, None),
    (-1, None),
    (1, None),
    *((0, length) for length in STEM_LENGTHS),
]
_MAX_SCORE = 40.0


class TokenBatch(NamedTuple):
    """Concatenated, dictionary-encoded sequences: lowercased words, each token's word index, and sequence offsets."""

    words: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, sequences: pa.ListArray) -> TokenBatch:
        tokens = sequences.flatten().dictionary_encode()
        offsets = lengths_to_offsets(sequences.value_lengths().fill_null(0).to_numpy())
        return cls(pc.utf8_lower(tokens.dictionary), tokens.indices.to_numpy(), offsets)

    def firsts(self) -> np.ndarray:
        """Return a boolean mask of the tokens that start a sequence."""
        is_start = np.zeros(len(self.codes) + 1, bool)
        is_start[self.bounds] = True
        return is_start[:-1]

    def at_offset(self, offset: int) -> np.ndarray:
        """Return the word index at ``offset`` from each token, or -1 past a sequence boundary."""
        if not offset:
            return self.codes
        return np.where(
            np.roll(self.firsts(), -max(offset, 0)), -1, np.roll(self.codes, -offset)
        )

    def cut_to(self, length: int | None) -> pa.Array:
        return pc.utf8_slice_codeunits(self.words, 0, length) if length else self.words


class Tagger(NamedTuple):
    """A CRF tagger holding the known features of each template and their weights for the "in" tag.

    Each weight array ends with a 0 for unknown features. ``chain`` holds the "in" bias and the transition
    weights for leaving and staying in a span.
    """

    features: list[pa.Array]
    weights: list[np.ndarray]
    chain: np.ndarray

    @classmethod
    def fit(
        cls,
        tokens: TokenBatch,
        tags: np.ndarray,
        prior_variance: float = 4.0,
        iterations: int = 40,
    ) -> Tagger:
        """Maximize the likelihood of the tags under a Gaussian prior using resilient backpropagation (Rprop).

        If no token is tagged, the resulting tagger predicts no spans.
        """
        encoded = [
            tokens.cut_to(length).dictionary_encode() for _, length in _TEMPLATES
        ]
        starts = 3 + lengths_to_offsets(
            [len(features.dictionary) + 1 for features in encoded]
        )
        active_features = np.stack(
            [
                start
                + np.append(features.indices, len(features.dictionary))[
                    tokens.at_offset(offset)
                ]
                for start, features, (offset, _) in zip(starts, encoded, _TEMPLATES)
            ]
        )
        is_start = tokens.firsts()
        weights = np.zeros(starts[-1])
        prev_in_span = np.roll(tags, 1) & ~is_start
        weights[0] = np.log(tags.mean()) if tags.any() else -_MAX_SCORE
        step_sizes = np.full_like(weights, 0.1)
        prev_gradient = np.zeros_like(weights)
        for _ in range(iterations if tags.any() else 0):
            p_inside, p_leave, p_stay = marginals(
                weights[0] + weights[active_features].sum(axis=0),
                is_start,
                *weights[1:3],
                True,
            )
            residuals = tags - p_inside
            gradient = np.bincount(
                active_features.ravel(),
                np.tile(residuals, len(active_features)),
                len(weights),
            )
            gradient[1:3] = (prev_in_span & ~tags).sum() - p_leave.sum(), (
                prev_in_span & tags
            ).sum() - p_stay.sum()
            gradient -= weights / prior_variance
            gradient[0], gradient[starts[1:] - 1] = residuals.sum(), 0
            sign_agreement = np.sign(gradient * prev_gradient)
            step_sizes = np.minimum(
                step_sizes
                * np.select([sign_agreement > 0, sign_agreement < 0], [1.2, 0.5], 1),
                1,
            )
            prev_gradient = np.where(sign_agreement < 0, 0, gradient)
            weights += np.sign(prev_gradient) * step_sizes
        return cls(
            [features.dictionary for features in encoded],
            np.split(weights, starts)[1:-1],
            weights[:3],
        )

    def scores(self, tokens: TokenBatch) -> np.ndarray:
        """Return each token's emission score for the "in" tag. Features are looked up once per distinct word."""
        scores_by_offset = {
            offset: np.zeros(len(tokens.words) + 1) for offset, _ in _TEMPLATES
        }
        for (offset, length), features, weights in zip(
            _TEMPLATES, self.features, self.weights
        ):
            scores_by_offset[offset][:-1] += weights[
                pc.index_in(tokens.cut_to(length), features).fill_null(-1).to_numpy()
            ]
        return self.chain[0] + sum(
            word_scores[tokens.at_offset(offset)]
            for offset, word_scores in scores_by_offset.items()
        )

    def probabilities(self, tokens: TokenBatch) -> np.ndarray:
        """Return each token's marginal probability of being in a span."""
        return marginals(self.scores(tokens), tokens.firsts(), *self.chain[1:])[0]


def marginals(
    scores: np.ndarray,
    is_start: np.ndarray,
    leave_weight: float,
    stay_weight: float,
    return_transitions: bool = False,
) -> tuple[np.ndarray, ...]:
    """Compute each token's marginal probability of "in" with the forward-backward algorithm.

    If ``return_transitions`` is set, also return the probabilities of the in-to-out and in-to-in transitions
    ending at each token.
    """
    enter_potentials = np.exp(scores.clip(-_MAX_SCORE, _MAX_SCORE))
    leave_potentials = np.where(is_start, 1, np.exp(leave_weight))
    stay_potentials = enter_potentials * np.where(is_start, 1, np.exp(stay_weight))
    forward = _scan_odds(0.0, enter_potentials, leave_potentials, stay_potentials)
    backward = _scan_odds(
        1.0, leave_potentials[::-1], enter_potentials[::-1], stay_potentials[::-1]
    )[::-1]
    odds = forward[1:] * backward[1:]
    prev_odds = forward[:-1] * ~is_start
    p_inside = odds / (1 + odds)
    if not return_transitions:
        return (p_inside,)
    leave_mass = leave_potentials * prev_odds
    stay_mass = stay_potentials * prev_odds
    return (
        p_inside,
        (1 - p_inside) * leave_mass / (1 + leave_mass),
        p_inside * stay_mass / (enter_potentials + stay_mass),
    )


def _scan_odds(start: float, b: np.ndarray, c: np.ndarray, d: np.ndarray) -> np.ndarray:
    """Return ``start`` followed by the odds after each step ``odds -> (b + d * odds) / (1 + c * odds)``."""
    odds = np.full(len(b) + 1, start)
    if len(b) > 1:
        (b1, c1, d1), (b2, c2, d2) = (
            [coeffs[index] for coeffs in (b, c, d)]
            for index in (np.s_[:-1:2], np.s_[1::2])
        )
        scale = 1 / (1 + b1 * c2)
        odds[::2] = _scan_odds(
            start,
            (b2 + b1 * d2) * scale,
            (c1 + d1 * c2) * scale,
            (c1 * b2 + d1 * d2) * scale,
        )
    odds[1::2] = (b[::2] + d[::2] * odds[:-1:2]) / (1 + c[::2] * odds[:-1:2])
    return odds
