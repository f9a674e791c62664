"""Quality scores by a sparse ensemble of rules over text statistics.

Shallow trees are grown on the statistics of labelled texts. Every path from a
root to a node is a rule, a conjunction of comparisons; logistic regression
with an L1 penalty keeps few of them (Friedman and Popescu, "Predictive learning
via rule ensembles", 2008). The kept rules and weights become one Spark column,
so scoring runs as generated code, and the model can be read.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import log
from operator import and_

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Condition = tuple[str, bool, float]  # statistic, whether it must lie above, threshold
Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class Training:
    """``max_rows`` bounds the labelled rows used for fitting; rows are chosen by a hash of their id."""

    max_rows: int = 200_000
    trees: int = 12
    depth: int = 3
    l1: float = 0.0005
    seed: int = 7


@dataclass(frozen=True)
class RuleModel:
    """Rules with their weights, and the log-odds of a text that meets none."""

    base: float
    weights: dict[Rule, float]

    def score(self) -> Column:
        """How likely a row of statistics is good, 0 to 1."""
        met = [F.when(_holds(rule), F.lit(weight)).otherwise(F.lit(0.0)) for rule, weight in self.weights.items()]
        return 1 / (1 + F.exp(-sum(met, F.lit(self.base))))


def _holds(rule: Rule) -> Column:
    return reduce(and_, (F.col(name) > t if above else F.col(name) <= t for name, above, t in rule))


def _share(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole).otherwise(F.lit(0.0))


def statistics(text: Column) -> dict[str, Column]:
    """Named statistics of a text; for an empty one all are zero."""
    chars = F.length(text).cast("double")
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    lines = F.array_remove(F.split(text, "\n"), "")
    count = F.size(words).cast("double")
    return {
        "chars": chars,
        "words": count,
        "word_length": _share(chars, count),
        "distinct_words": _share(F.size(F.array_distinct(words)), count),
        "distinct_lines": _share(F.size(F.array_distinct(lines)), F.size(lines)),
        "line_length": _share(chars, F.size(lines)),
        "capitals": _share(F.regexp_count(text, F.lit(r"\p{Lu}")), chars),
        "digits": _share(F.regexp_count(text, F.lit(r"\p{Nd}")), chars),
        "symbols": _share(F.regexp_count(text, F.lit(r"[^\p{L}\p{M}\p{N}\s.,;:'\"?!()-]")), chars),
        "exclamations": _share(F.regexp_count(text, F.lit(r"[?!]")), chars),
        "sentence_ends": _share(F.regexp_count(text, F.lit(r"[.?!]\s")), count),
    }




def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and the statistics of each whole text; a null text counts as empty."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.select("doc_id", *(value.alias(name) for name, value in statistics(F.col("text")).items()))


def _paths(node, names: list[str], path: Rule = ()) -> set[Rule]:
    """The rules of all nodes below ``node`` of a fitted tree; nested comparisons of one statistic are joined."""
    rules = {path} if path else set()
    if node.numDescendants() == 0:
        return rules
    name, threshold = names[node.split().featureIndex()], float(node.split().threshold())
    for child, above in ((node.leftChild(), False), (node.rightChild(), True)):
        kept = tuple(c for c in path if c[:2] != (name, above))  # a deeper comparison is the narrower one
        rules |= _paths(child, names, tuple(sorted((*kept, (name, above, threshold)))))
    return rules


def train(labelled: DataFrame, how: Training = Training(), label_col: str = "quality") -> RuleModel:
    """Fit on measured rows with a 0/1 label; rows without a label are left out.

    About ``how.max_rows`` rows are used, all if there are fewer. If they have
    one label only, or there are none, every text gets the same score.
    """
    names = [c for c in labelled.columns if c not in ("doc_id", label_col)]
    rows = labelled.where(F.col(label_col).isNotNull()).withColumn("label", F.col(label_col).cast("double"))
    good, total = rows.agg(F.coalesce(F.sum("label"), F.lit(0.0)), F.count(F.lit(1))).first()
    if good in (0, total):
        return RuleModel(log((good + 1) / (total - good + 1)), {})
    if total > how.max_rows:
        rows = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(total)) < how.max_rows)
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(rows)
    forest = RandomForestClassifier(numTrees=how.trees, maxDepth=how.depth, featureSubsetStrategy="onethird", seed=how.seed).fit(vectors)
    rules = sorted(set().union(*(_paths(tree._call_java("rootNode"), names) for tree in forest.trees)))
    met = array_to_vector(F.array(*(_holds(rule).cast("double") for rule in rules)))
    fitted = LogisticRegression(elasticNetParam=1.0, regParam=how.l1, standardization=False).fit(rows.select("label", met.alias("features")))
    return RuleModel(fitted.intercept, {rule: float(w) for rule, w in zip(rules, fitted.coefficients) if w})
