"""Quality classifier: a sparse ensemble of rules over text statistics.

Trees fitted to labelled documents propose conjunctions of thresholds; a logistic
regression with an L1 penalty keeps the few that help and weighs them.  The result is a
Spark expression over the text alone, so scoring needs no model service and no Python.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.session import checkpoint_root

# Labelled documents that a model is fitted to, at most; taken by a hash of their id.
SAMPLE = 20_000
TREES = 30
DEPTH = 3
PENALTY = 0.002
SIGNS = "#$%&*|!@<>{}[]^~_=+\\/"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZÄÖÜÉÈÊÀÇÑÓÍÁÚ"

Condition = tuple[int, str, float]


@dataclass(frozen=True)
class QualityModel:
    """Weighted rules; a rule is a set of (statistic, comparison, threshold) that all hold."""

    rules: tuple[tuple[Condition, ...], ...]
    weights: tuple[float, ...]
    intercept: float


def _count(characters: str) -> Column:
    """How many of ``characters`` the text has."""
    return F.length("text") - F.length(F.translate("text", characters, ""))


def statistics() -> list[Column]:
    """What the rules may look at; all 0 for an empty or null text."""
    length = F.greatest(F.length("text"), F.lit(1))
    words = F.split("text", r"[\x20\n]+")
    lines = F.split("text", "\n")
    shares = [_count(SIGNS) / length, _count(UPPER) / length, _count("0123456789") / length, _count(",.;:") / length]
    repeated = [F.size(F.array_distinct(parts)) / F.size(parts) for parts in (words, lines)]
    found = [F.length("text"), F.length("text") / F.size(words), *shares, *repeated]
    return [F.when(F.length("text") > 0, x.cast("double")).otherwise(0.0) for x in found]


def _paths(forest: str) -> list[tuple[Condition, ...]]:
    """The distinct paths from a root to any node below, from the printed trees."""
    found: dict[tuple[Condition, ...], None] = {}
    path: list[tuple[int, Condition]] = []
    for line in forest.splitlines():
        depth = len(line) - len(line.lstrip())
        if match := re.search(r"\(feature (\d+) (<=|>) ([-0-9.eE]+)\)", line):
            path = [step for step in path if step[0] < depth]
            path.append((depth, (int(match[1]), match[2], float(match[3]))))
            found[tuple(sorted({condition for _, condition in path}))] = None
    return list(found)


def _holds(rule: tuple[Condition, ...]) -> Column:
    held = F.lit(True)
    for place, comparison, threshold in rule:
        value = F.get("statistics", F.lit(place))
        held = held & (value <= threshold if comparison == "<=" else value > threshold)
    return held.cast("double")


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """Fit rules to ``labels`` (doc_id, quality 0 or 1) of documents (doc_id, text).

    At most ``sample`` labels are used.  Labels that are null or have no document are
    ignored.  Where only one label occurs, the model has no rules and gives its share; with
    no labels at all it gives 0.5.
    """
    checkpoint_root(docs.sparkSession)
    chosen = labels.where("doc_id is not null and quality is not null").select("doc_id", F.col("quality").cast("double"))
    chosen = chosen.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id")).limit(sample)
    # Bounded by ``sample`` rows of two numbers.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = rows.select("quality", F.array(*statistics()).alias("statistics")).checkpoint()
    total, good = rows.agg(F.count("*"), F.sum("quality")).first()
    if not total or good in (0, total):
        return QualityModel((), (), 0.0 if not total else 20.0 if good else -20.0)
    forest = RandomForestClassifier(
        featuresCol="features", labelCol="quality", numTrees=TREES, maxDepth=DEPTH, featureSubsetStrategy="onethird", seed=1
    ).fit(rows.select("quality", array_to_vector("statistics").alias("features")))
    rules = _paths(forest.toDebugString)
    held = rows.select("quality", array_to_vector(F.array(*map(_holds, rules))).alias("features")).checkpoint()
    lasso = LogisticRegression(featuresCol="features", labelCol="quality", elasticNetParam=1.0, regParam=PENALTY)
    model = lasso.fit(held)
    kept = [(rule, float(weight)) for rule, weight in zip(rules, model.coefficients) if weight]
    return QualityModel(tuple(r for r, _ in kept), tuple(w for _, w in kept), float(model.intercept))


def with_quality(docs: DataFrame, model: QualityModel, name: str = "score") -> DataFrame:
    """``docs`` with the probability (0 to 1) that a text is of good quality, as ``name``.

    Every row is scored on its text alone, null and empty ones too.  All columns stay,
    except one that is called ``name`` already, which is replaced.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    # Generated, so that a filter on the score does not compute the statistics once more.
    found = docs.select(row, F.explode(F.array(F.array(*statistics()))).alias("statistics"))
    total = F.lit(model.intercept)
    for rule, weight in zip(model.rules, model.weights):
        total = total + _holds(rule) * weight
    kept = [F.col(f"row.`{c}`") for c in docs.columns if c != name]
    return found.select(*kept, (1 / (1 + F.exp(-total))).alias(name))
