"""A quality classifier that is a short list of weighted rules over text statistics."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import stored
from tessera.llm.quality_rules import SPACE, SYMBOLS, words_of

STATISTICS = ("n_words", "word_length", "symbol_share", "bar_share", "capital_share", "marks_share", "echo_share", "distinct_share", "line_words")


@dataclass(frozen=True)
class RuleModel:
    """``rules`` are SQL conditions over ``STATISTICS``, each with the weight it adds when it holds."""

    intercept: float
    rules: tuple[tuple[str, float], ...] = ()

    def score(self) -> Column:
        """The chance of a good text, as one column expression."""
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            total = total + F.when(F.expr(rule), F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def quality_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and the ``STATISTICS`` of each whole text; a null or blank text has zeros."""
    text = F.coalesce(text_col, F.lit(""))
    d = docs.select(F.col(id_col), text.alias("__text")).withColumn("__words", words_of(F.col("__text")))
    n, chars = F.greatest(F.size("__words"), F.lit(1)), F.greatest(F.length("__text"), F.lit(1))
    count = lambda pattern: F.length("__text") - F.length(F.regexp_replace("__text", pattern, ""))
    filled = F.size(F.filter(F.split("__text", "\n"), lambda x: F.length(F.btrim(x, F.lit(SPACE))) > 0))
    echoes = F.size(F.filter("__words", lambda w, i: F.coalesce(w == F.get("__words", i - 1), F.lit(False))))
    values = {
        "n_words": F.size("__words"),
        "word_length": chars / n,
        "symbol_share": count(SYMBOLS) / chars,
        "bar_share": count("[|]") / n,
        "capital_share": count("[A-Z]+") / chars,
        "marks_share": count("[!?]+") / n,
        "echo_share": echoes / n,
        "distinct_share": F.size(F.array_distinct("__words")) / n,
        "line_words": n / F.greatest(filled, F.lit(1)),
    }
    return d.select(id_col, *(F.when(F.size("__words") > 0, v).otherwise(0).cast("double").alias(k) for k, v in values.items()))


def _paths(node, conditions: tuple[str, ...] = ()) -> list[str]:
    """The conditions that lead to each node below the root of a decision tree, as one rule each."""
    rules = [" AND ".join(conditions)] if conditions else []
    if node.getClass().getSimpleName() == "InternalNode":
        name, limit = STATISTICS[node.split().featureIndex()], repr(node.split().threshold())
        rules += _paths(node.leftChild(), (*conditions, f"{name} <= {limit}D"))
        rules += _paths(node.rightChild(), (*conditions, f"{name} > {limit}D"))
    return rules


def fit_rules(labelled: DataFrame, label_col: str = "label", max_rows: int = 50_000, trees: int = 12, depth: int = 3, penalty: float = 0.001) -> RuleModel:
    """Fit a sparse rule ensemble to rows of ``STATISTICS`` with a 0/1 label.

    The paths of a small random forest become candidate rules, and a lasso-penalised logistic
    regression keeps the few that matter. About ``max_rows`` rows are used, a fixed random
    sample by their statistics; rows without a label are passed over. With one class only, no
    rows, or statistics that tell no row from another, the model is the constant share of good
    rows, smoothed.
    """
    rows = labelled.select(F.col(label_col).cast("double").alias("label"), *STATISTICS).filter("label IN (0, 1)")
    n, good = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    constant = RuleModel(math.log((good + 1) / (n - good + 1)))
    if good in (0, n):
        return constant
    if n > max_rows:
        rows = rows.filter(F.pmod(F.xxhash64(*STATISTICS), F.lit(1_000_000)) < int(1_000_000 * max_rows / n))
    rows = stored(rows.coalesce(8), "labelled-statistics")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", seed=7)
    model = forest.fit(VectorAssembler(inputCols=STATISTICS, outputCol="features").transform(rows).select("label", "features"))
    rules = sorted({rule for tree in model.trees for rule in _paths(tree._call_java("rootNode"))})
    if not rules:
        return constant
    held = rows.select("label", *(F.expr(f"CAST({rule} AS DOUBLE)").alias(f"r{i}") for i, rule in enumerate(rules)))
    table = VectorAssembler(inputCols=[f"r{i}" for i in range(len(rules))], outputCol="features").transform(held).select("label", "features")
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60, standardization=False).fit(table)
    kept = tuple((rule, float(w)) for rule, w in zip(rules, lasso.coefficients) if w)
    return RuleModel(float(lasso.intercept), kept)

