"""A JSON-serializable GBT model that a serving process can score using only NumPy.

This module does not import Spark or anything else from the package.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from functools import cache

import numpy as np

_FORMAT = "connrate-boosted-trees/1"
_LAYOVER = "scheduled_layover_mins"


class PortableModel:
    """A tree ensemble over raw features whose leaf values sum to the log odds of a made connection.

    A leaf is ``{"log_odds": x}``. A split node tests whether its ``feature`` is ``among`` a set of
    categories or ``at_most`` a threshold, then branches to ``yes`` or ``no``. Categorical encoding
    is therefore built into the trees: null and unseen categories take the ``no`` branch.
    """

    def __init__(self, trees: Sequence[dict]) -> None:
        self.trees = list(trees)

    @classmethod
    def from_json(cls, text: str) -> PortableModel:
        """Deserialize a model written by ``to_json``."""
        document = json.loads(text)
        if document.get("format") != _FORMAT:
            raise ValueError(f"not a model in the format {_FORMAT}")
        return cls(document["trees"])

    def to_json(self) -> str:
        """Serialize the model to a JSON string."""
        return json.dumps({"format": _FORMAT, "trees": self.trees})

    def probabilities(self, features: Mapping[str, object]) -> np.ndarray:
        """Predict the success probability per record. Each feature may be an array or a scalar."""
        columns = dict(
            zip(features, np.broadcast_arrays(*map(np.atleast_1d, features.values())))
        )
        factorize_feature = cache(lambda feature: _factorize(columns[feature]))

        def evaluate_split(split: dict, row_indices: np.ndarray) -> np.ndarray:
            if "at_most" in split:
                return columns[split["feature"]][row_indices] <= split["at_most"]
            category_to_index, encoded = factorize_feature(split["feature"])
            return _is_in(split["among"], category_to_index)[encoded[row_indices]]

        log_odds = np.zeros(len(columns[_LAYOVER]))
        all_indices = np.arange(len(log_odds))
        stack = [(tree, all_indices) for tree in self.trees]
        while stack:
            node, row_indices = stack.pop()
            if "log_odds" in node:
                log_odds[row_indices] += node["log_odds"]
            elif row_indices.size:
                mask = evaluate_split(node, row_indices)
                stack += [
                    (node["yes"], row_indices[mask]),
                    (node["no"], row_indices[~mask]),
                ]
        return 1 / (1 + np.exp(-log_odds))

    def layover_curve(
        self, itinerary: Mapping[str, object], layovers: Sequence[int]
    ) -> np.ndarray:
        """Predict the success probability at each layover, holding the other six features fixed."""
        return self.probabilities({**itinerary, _LAYOVER: layovers})

    def thresholds(self, feature: str) -> list[float]:
        """Return a numeric feature's distinct split thresholds (inclusive upper bounds), sorted."""
        return sorted(
            {node["at_most"] for node in self._splits() if node["feature"] == feature}
        )

    def _splits(self) -> Iterator[dict]:
        stack = list(self.trees)
        while stack:
            node = stack.pop()
            if "feature" in node:
                yield node
                stack += [node["yes"], node["no"]]


def _factorize(values: np.ndarray) -> tuple[dict[object, int], np.ndarray]:
    """Return a category-to-index mapping and the values encoded as those indices."""
    value_list = values.tolist()
    category_to_index = {
        category: i for i, category in enumerate(dict.fromkeys(value_list))
    }
    return category_to_index, np.fromiter(
        map(category_to_index.get, value_list), np.intp, len(value_list)
    )


def _is_in(
    categories: Sequence[str], category_to_index: Mapping[object, int]
) -> np.ndarray:
    mask = np.zeros(len(category_to_index), bool)
    mask[
        [
            category_to_index[category]
            for category in category_to_index.keys() & categories
        ]
    ] = True
    return mask
