"""Score text quality with a sparse rule ensemble (RuleFit; Friedman and Popescu, 2008).

Shallow boosted trees are trained on text statistics. Each root-to-node path is a conjunctive rule,
and L1-regularized logistic regression selects a small subset. The selected rules compile to one
Spark column expression, so scoring is a single scan and each rejection is interpretable.
"""

import operator
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, inline, lit, when, xxhash64

from reelrank.llm.bounded import sample_labels
from reelrank.llm.documents import unique_column_name
from reelrank.llm.logistic import fit_logistic, sigmoid
from reelrank.llm.text_statistics import STATISTICS, text_statistics

_MAX_SPLITS_PER_STATISTIC = 127
_MIN_LEAF_ROWS = 3
_LEARNING_RATE = 0.3


@dataclass(frozen=True, order=True)
class Condition:
    statistic: str
    above: bool
    cut: float

    def holds(self, statistics: Column | dict[str, np.ndarray]) -> Column | np.ndarray:
        value = statistics[self.statistic]
        return value > self.cut if self.above else value <= self.cut

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.cut:.4g}"


Rule = tuple[Condition, ...]


def _evaluate_rule(
    rule: Rule, statistics: Column | dict[str, np.ndarray]
) -> Column | np.ndarray:
    return reduce(operator.and_, (condition.holds(statistics) for condition in rule))


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log odds of good quality as the intercept plus the weights of matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, statistics: Column) -> Column:
        """Build the predicted probability expression from a struct of text statistics."""
        terms = [lit(self.intercept)] + [
            when(_evaluate_rule(rule, statistics), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + exp(-_balanced_sum(terms)))

    def __str__(self) -> str:
        ranked_rules = sorted(self.weights.items(), key=lambda pair: -abs(pair[1]))
        lines = [
            f"{w:+.2f} if {' and '.join(map(str, rule))}" for rule, w in ranked_rules
        ]
        return "\n".join([f"{self.intercept:+.2f} always", *lines])


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 20_000,
    n_trees: int = 30,
    max_depth: int = 3,
    l1_penalty: float = 1.0,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a rule ensemble on ``labels`` (doc_id, quality), where 1 is good and 0 is bad.

    Only the statistics of at most ``max_labelled`` documents are collected to the driver. Null
    labels and ids are ignored. With fewer than two classes, the model has no rules and gives every
    text the same score.
    """
    sample = (
        docs.select("doc_id", "text")
        .join(sample_labels(labels, "quality", max_labelled), "doc_id")
        .select(
            xxhash64("doc_id", "text").alias("draw"),
            "label",
            inline(array(text_statistics("text"))),
        )
        .orderBy("draw")
        .limit(max_labelled)
        .toArrow()
    )
    statistics = {name: sample[name].to_numpy() for name in STATISTICS}
    targets = sample["label"].to_numpy()

    rules = _deduplicate_rules(
        _iter_boosted_tree_paths(statistics, targets, n_trees, max_depth, seed),
        statistics,
    )
    features = np.zeros((len(targets), len(rules)), np.float32, order="F")
    for column, rule in enumerate(rules):
        features[:, column] = _evaluate_rule(rule, statistics)
    # Scale the penalty with rule length to favor the shorter of equally predictive rules.
    penalties = l1_penalty * np.array([1 + 0.1 * len(rule) for rule in rules])
    weights, intercept = fit_logistic(features, targets, lasso=penalties)
    return RuleEnsemble(
        intercept, {rule: float(w) for rule, w in zip(rules, weights) if w}
    )


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add ``quality_score``, the probability of good quality, to every row.

    Null and empty texts are scored with all statistics set to 0.
    """
    stats_col = unique_column_name(docs, "statistics")
    docs_with_stats = docs.withColumn(stats_col, text_statistics("text"))
    return docs_with_stats.withColumn(
        "quality_score", model.probability(col(stats_col))
    ).drop(stats_col)


def _balanced_sum(terms: list[Column]) -> Column:
    """Sum columns as a balanced binary tree to keep the expression shallow."""
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]


def _deduplicate_rules(
    paths: Iterator[Rule], statistics: dict[str, np.ndarray]
) -> list[Rule]:
    """Deduplicate rules that match the same rows, keeping the shortest."""
    rules_by_mask: dict[bytes, Rule] = {}
    for rule in sorted(paths, key=len):
        rules_by_mask.setdefault(
            np.packbits(_evaluate_rule(rule, statistics)).tobytes(), rule
        )
    return list(rules_by_mask.values())


def _iter_boosted_tree_paths(
    statistics: dict[str, np.ndarray],
    targets: np.ndarray,
    n_trees: int,
    max_depth: int,
    seed: int,
) -> Iterator[Rule]:
    """Fit boosted trees, each on a random half of the features, and yield root-to-node paths."""
    if len(np.unique(targets)) < 2:
        return
    rng = np.random.default_rng(seed)
    quantile_levels = np.linspace(0, 1, _MAX_SPLITS_PER_STATISTIC, endpoint=False)
    bins = {
        name: np.searchsorted(np.quantile(values, quantile_levels), values)
        for name, values in statistics.items()
    }
    margins = np.zeros(len(targets))
    for _ in range(n_trees):
        feature_subset = rng.choice(
            STATISTICS, len(STATISTICS) // 2, replace=False
        ).tolist()
        probabilities = sigmoid(margins)
        residuals, hessians = targets - probabilities, probabilities * (
            1 - probabilities
        )
        nodes: list[tuple[Rule, np.ndarray]] = [((), np.arange(len(targets)))]
        while nodes:
            path, rows = nodes.pop()
            gain, split_bin, name = max(
                (
                    *_find_best_split(
                        bins[name][rows], residuals[rows], hessians[rows]
                    ),
                    name,
                )
                for name in feature_subset
            )
            if len(path) == max_depth or gain <= 0:
                leaf_value = residuals[rows].sum() / (hessians[rows].sum() + 1)
                margins[rows] += _LEARNING_RATE * leaf_value
                continue
            is_above, values = bins[name][rows] > split_bin, statistics[name][rows]
            threshold = float(values[~is_above].max() + values[is_above].min()) / 2
            for side in (False, True):
                child_path = (*path, Condition(name, side, threshold))
                nodes.append((child_path, rows[is_above == side]))
                yield child_path


def _find_best_split(
    bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
) -> tuple[float, int]:
    """Return the best split's second-order gain and the last bin of its left child."""
    cum_count, cum_residual, cum_hessian = (
        np.cumsum(np.bincount(bins, values)) for values in (None, residuals, hessians)
    )
    gains = (
        cum_residual**2 / (cum_hessian + 1)
        + (cum_residual[-1] - cum_residual) ** 2 / (cum_hessian[-1] - cum_hessian + 1)
        - cum_residual[-1] ** 2 / (cum_hessian[-1] + 1)
    )
    gains[np.minimum(cum_count, cum_count[-1] - cum_count) < _MIN_LEAF_ROWS] = 0
    return float(gains.max()), int(gains.argmax())
