"""Credit models: default probability, loss, income-bracket and
feature-selected logistic regressions, the all-attributes model and forest comparison.

Conventions shared by the logistic models: the objective is
``0.5 * ||w||^2 + C * sum_i w_i * logloss_i`` with an unpenalised intercept and
unscaled features.  Spark minimises ``(1 / sum w) * sum w_i logloss_i + regParam / 2 *
||w||^2``, so ``regParam = 1 / (C * sum of training weights)`` with
``standardization=False`` gives the same solution.

Splits are exact and repeatable (``quill.operators.split``), the input of every fit is
persisted while the estimator iterates and released afterwards, and only fitted
coefficients and metrics reach the driver.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quill.functions.credit import INCOME_BRACKET_LABELS, income_bracket, indicator
from quill.operators import encode, forest, metrics, selection, split
from quill.operators.ranking import dense_codes, running_totals
from quill.plans.credit.credit import (ALL_CATEGORICAL, CATEGORICAL, KEYS, all_feature_rows, clean,
                                       digitize, histogram_edges)
from quill.sources.sinks import write_table
from quill.sources.tables import CREDIT_SCHEMA, read_credit

LABEL = "bad"
KEY = "snapshot_id"
FEATURES = "features"


class InvalidLabel(ValueError):
    pass


# ---------------------------------------------------------------------------------
# feature tables
# ---------------------------------------------------------------------------------

class FeatureTable:
    """A DataFrame with a key, a label and named numeric feature columns.

    Feature columns get plain internal names (``f0``, ``f1``, ...) because display names
    such as ``1.1M+`` or ``channel_ web`` need quoting; ``names`` keeps the display names
    in feature order.
    """

    def __init__(self, df: DataFrame, names: list[str], columns: list[str]):
        self.df, self.names, self.columns = df, names, columns

    def assembled(self, df: DataFrame | None = None) -> DataFrame:
        source = self.df if df is None else df
        return VectorAssembler(inputCols=self.columns, outputCol=FEATURES,
                               handleInvalid="error").transform(source)


def _named(df: DataFrame, exprs: list[tuple[str, object]], keep: list[str]) -> FeatureTable:
    cols = [f"f{i}" for i in range(len(exprs))]
    out = df.select(*keep, *[e.cast("double").alias(c) for c, (_, e) in zip(cols, exprs)])
    return FeatureTable(out, [n for n, _ in exprs], cols)


def require_binary_label(df: DataFrame, label: str = LABEL) -> None:
    bad = df.where(~F.col(label).isin(0.0, 1.0) | F.col(label).isNull()).limit(1).count()
    if bad:
        raise InvalidLabel(f"{label} must be 0 or 1 for every modelled row")


def default_features(cleaned: DataFrame, with_balance: bool = False, with_label: bool = False,
                     with_brackets: bool = False, keep: list[str] | None = None,
                     fitted_on: DataFrame | None = None) -> FeatureTable:
    """Score, income and the indicators of the three categorical attributes (levels fitted
    on ``cleaned``, or on other rows); optionally the label and income-bracket indicators.
    Columns in ``keep`` stay beside the key and the label."""
    levels = encode.fit_levels(cleaned if fitted_on is None else fitted_on, CATEGORICAL)
    exprs = [("vantage3_score", F.col("vantage3_score"))]
    if with_label:
        exprs.append((LABEL, F.col(LABEL)))
    exprs.append(("annual_income", F.col("annual_income")))
    exprs += [(encode.feature_name(c, lv), indicator(F.col(c), lv)) for c, lv in levels]
    if with_brackets:
        bracket = income_bracket(F.col("annual_income"))
        present = {r[0] for r in cleaned.select(bracket.alias("b")).distinct().collect()}
        exprs += [(b, (bracket == F.lit(b)).cast("int")) for b in INCOME_BRACKET_LABELS if b in present]
    keep = [KEY, LABEL] + (["bad_balance"] if with_balance else []) + (keep or [])
    return _named(cleaned, exprs, keep)


def all_attribute_features(rows: DataFrame, train_mask: DataFrame | None = None,
                           fill_on_train: bool = True) -> FeatureTable:
    """Every credit attribute: ordinal state code (NULL gets the next code), an indicator
    per distinct value (NULL included) of the other strings, and mean-filled numbers."""
    codes = dense_codes(rows.select("state_code"), "state_code")
    n_codes = codes.count()
    with_state = rows.join(codes, on="state_code", how="left").withColumn(
        "state_code_code", F.coalesce(F.col("code"), F.lit(n_codes)).cast("double")).drop("code")
    levels = encode.fit_levels(rows, ALL_CATEGORICAL, keep_null=True)
    numeric = [f.name for f in CREDIT_SCHEMA.fields
               if f.dataType.typeName() in ("double", "long")
               and f.name not in KEYS + [LABEL, "bad_balance"]]
    basis = with_state if train_mask is None or not fill_on_train else with_state.join(train_mask, KEY)
    means = basis.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in numeric]).first().asDict()
    exprs = [("state_code", F.col("state_code_code"))]
    exprs += [(c, F.coalesce(F.col(c).cast("double"), F.lit(means[c]))) for c in numeric
              if means[c] is not None]
    exprs += [(encode.feature_name(c, lv), indicator(F.col(c), lv)) for c, lv in levels]
    return _named(with_state, exprs, [KEY, LABEL])


# ---------------------------------------------------------------------------------
# fitting helpers
# ---------------------------------------------------------------------------------

def fit_logistic(train: DataFrame, c: float = 1.0, weight_col: str | None = None,
                 max_iter: int = 300):
    """L2 logistic regression with the penalty of ``0.5 ||w||^2 + C * sum w_i loss_i``."""
    total_w = train.agg(F.sum(F.col(weight_col)) if weight_col else F.count(F.lit(1))).first()[0]
    lr = LogisticRegression(featuresCol=FEATURES, labelCol=LABEL, regParam=1.0 / (c * float(total_w)),
                            elasticNetParam=0.0, standardization=False, fitIntercept=True,
                            maxIter=max_iter, tol=1e-9, family="binomial")
    if weight_col:
        lr = lr.setWeightCol(weight_col)
    return lr.fit(train)


def with_probability(scored: DataFrame) -> DataFrame:
    return scored.withColumn("p", F.get(vector_to_array(F.col("probability")), 1))


def split_rows(table: FeatureTable, test_share: float, seed: int) -> DataFrame:
    return split.exact_split(table.df, KEY, test_share, seed)


def balanced_weights(train: DataFrame, label: str = LABEL) -> DataFrame:
    """``n / (classes * n_class)`` per training row."""
    counts = {r[0]: r[1] for r in train.groupBy(label).count().collect()}
    n, k = sum(counts.values()), len(counts)
    return fixed_weights(train, {cls: n / (k * nc) for cls, nc in counts.items()}, label)


def fixed_weights(df: DataFrame, weights: dict[float, float], label: str = LABEL) -> DataFrame:
    """A ``weight`` column with one fixed value per class."""
    w = None
    for cls, value in weights.items():
        cond = F.col(label) == F.lit(cls)
        w = F.when(cond, F.lit(float(value))) if w is None else w.when(cond, F.lit(float(value)))
    return df.withColumn("weight", w)


class persisted:
    """Context manager holding the input of an iterative fit.

    With ``spread`` the rows are first hash-partitioned by key across the default
    parallelism: a small input file arrives as one partition, and a forest's many
    passes would otherwise run in a single task.
    """

    def __init__(self, df: DataFrame, key: str = KEY, spread: bool = False):
        if spread:
            df = df.repartition(df.sparkSession.sparkContext.defaultParallelism, key)
        self.df = df

    def __enter__(self) -> DataFrame:
        return self.df.persist(StorageLevel.MEMORY_AND_DISK)

    def __exit__(self, *exc) -> None:
        self.df.unpersist()


# ---------------------------------------------------------------------------------
# default probability
# ---------------------------------------------------------------------------------

def default_probability_fit(spark: SparkSession, root: str):
    """Cleaned rows, the 80/20 split and the fitted default-probability model."""
    cleaned = clean(read_credit(spark, root))
    require_binary_label(cleaned)
    table = default_features(cleaned)
    rows = table.assembled(split_rows(table, 0.2, 42))
    with persisted(rows.where(F.col("split") == "train")) as train:
        model = fit_logistic(train)
    return table, rows, model


def default_probability_model(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Logistic default model on score, income and channel indicators: test AUC and Brier."""
    _, rows, model = default_probability_fit(spark, root)
    scored = with_probability(model.transform(rows.where(F.col("split") == "test")))
    scored = scored.select(LABEL, "p").persist(StorageLevel.MEMORY_AND_DISK)
    auc = metrics.roc_auc(scored, LABEL, "p").first()["auc"]
    n_train = rows.where(F.col("split") == "train").count()
    row = scored.agg(F.count(F.lit(1)).alias("n_test"), metrics.brier(LABEL, "p").alias("brier")).first()
    result = spark.createDataFrame([(n_train, row["n_test"], auc, row["brier"])],
                                   "n_train bigint, n_test bigint, test_auc double, brier double")
    if output:
        write_table(metrics.roc_curve(scored, LABEL, "p"), f"{output}/default_probability_roc")
        write_table(metrics.calibration_table(scored, LABEL, "p", 3), f"{output}/default_probability_calibration")
        result = write_table(result, f"{output}/default_probability_model")
    scored.unpersist()
    return result


def default_probability_scoring(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Every cleaned snapshot scored by the fitted default model, with its split."""
    _, rows, model = default_probability_fit(spark, root)
    result = with_probability(model.transform(rows)).select(KEY, "split", F.col("p").alias("probability"))
    if output:
        result = write_table(result, f"{output}/default_probability_scores")
    return result


# ---------------------------------------------------------------------------------
# loss model
# ---------------------------------------------------------------------------------

def fit_loss(train: DataFrame):
    """Least squares for the balance lost at default."""
    return LinearRegression(featuresCol=FEATURES, labelCol="bad_balance", regParam=0.0, fitIntercept=True,
                            standardization=False, maxIter=500, tol=1e-10).fit(train)


def loss_model(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares model of the balance lost at default: total test prediction and MSE."""
    cleaned = clean(read_credit(spark, root))
    table = default_features(cleaned, with_balance=True, with_label=True)
    rows = table.assembled(split_rows(table, 0.2, 42))
    with persisted(rows.where(F.col("split") == "train")) as train:
        model = fit_loss(train)
        n_train = train.count()
    test = model.transform(rows.where(F.col("split") == "test"))
    row = test.agg(F.count(F.lit(1)).alias("n_test"), F.sum("prediction").alias("loss_prevented"),
                   metrics.mse("bad_balance", "prediction").alias("test_mse")).first()
    return spark.createDataFrame(
        [(n_train, row["n_test"], row["loss_prevented"], row["test_mse"])],
        "n_train bigint, n_test bigint, loss_prevented double, test_mse double")


# ---------------------------------------------------------------------------------
# income brackets and feature selection
# ---------------------------------------------------------------------------------

BRACKET_WEIGHTS = {0.0: 0.92, 1.0: 0.08}


def bracket_table(spark: SparkSession, root: str, binary: bool = True) -> FeatureTable:
    cleaned = clean(read_credit(spark, root))
    if binary:  # the models need it, scores by class do not
        require_binary_label(cleaned)
    return default_features(cleaned, with_brackets=True)


def _hard_and_prob_auc(model, test: DataFrame) -> tuple[float, float]:
    scored = with_probability(model.transform(test)).select(
        LABEL, "p", F.when(F.col("p") > 0.5, F.lit(1.0)).otherwise(F.lit(0.0)).alias("pred"))
    scored = scored.persist(StorageLevel.MEMORY_AND_DISK)
    hard = scored.agg(metrics.hard_label_auc(scored, LABEL, "pred").alias("a")).first()["a"]
    prob = metrics.roc_auc(scored, LABEL, "p").first()["auc"]
    scored.unpersist()
    return hard, prob


def income_bracket_model(spark: SparkSession, root: str, weights: dict | None = None) -> DataFrame:
    """Class-weighted logistic regression with income-bracket indicators on a 70/30 split."""
    table = bracket_table(spark, root)
    rows = fixed_weights(table.assembled(split_rows(table, 0.3, 42)), weights or BRACKET_WEIGHTS)
    with persisted(rows.where(F.col("split") == "train")) as train:
        model = fit_logistic(train, weight_col="weight")
        n_train = train.count()
    test = rows.where(F.col("split") == "test")
    n_test = test.count()
    hard, prob = _hard_and_prob_auc(model, test)
    return spark.createDataFrame([(n_train, n_test, hard, prob)],
                                 "n_train bigint, n_test bigint, hard_auc double, prob_auc double")


def long_features(table: FeatureTable, df: DataFrame) -> DataFrame:
    """``(key, feature, value, label)`` with the display feature names."""
    structs = F.array(*[F.struct(F.lit(n).alias("feature"), F.col(c).alias("value"))
                        for n, c in zip(table.names, table.columns)])
    return df.select(F.col(KEY).alias("key"), F.col(LABEL).alias("label"),
                     F.explode(structs).alias("s")).select("key", "s.feature", "s.value", "label")


def top_features(scores: DataFrame, names: list[str], k: int = 10) -> list[str]:
    """The ``k`` highest-scoring names, ties by feature order, returned in feature order."""
    order = {n: i for i, n in enumerate(names)}
    got = {r["feature"]: r["mutual_information"] for r in scores.collect()}
    best = sorted(names, key=lambda n: (-(got.get(n) or 0.0), order[n]))[:k]
    return sorted(best, key=lambda n: order[n])


def selected_feature_model(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Keep the k features with most mutual information with default on training rows,
    then fit a balanced logistic regression and report hard-label AUC."""
    table = bracket_table(spark, root)
    rows = split_rows(table, 0.3, 42)
    train_rows = rows.where(F.col("split") == "train")
    scores = selection.knn_mutual_information(long_features(table, train_rows), k=3)
    chosen = top_features(scores, table.names, k)
    cols = [table.columns[table.names.index(n)] for n in chosen]
    assembled = VectorAssembler(inputCols=cols, outputCol=FEATURES).transform(rows)
    with persisted(balanced_weights(assembled.where(F.col("split") == "train"))) as train:
        model = fit_logistic(train, weight_col="weight")
        n_train = train.count()
    test = assembled.where(F.col("split") == "test")
    n_test = test.count()
    hard, _ = _hard_and_prob_auc(model, test)
    return spark.createDataFrame([(chosen, n_train, n_test, hard)],
                                 "selected_features array<string>, n_train bigint, n_test bigint, hard_auc double")


def mutual_information_scores(spark: SparkSession, root: str) -> DataFrame:
    """Mutual information (nats, 3-nearest-neighbour estimator) of each default-model
    feature with the default label, over the cleaned snapshots."""
    cleaned = clean(read_credit(spark, root))
    table = default_features(cleaned)
    scores = selection.knn_mutual_information(long_features(table, table.df), k=3)
    order = spark.createDataFrame(list(enumerate(table.names)), "position int, feature string")
    return order.join(scores, on="feature", how="left").select(
        "feature", "position", F.coalesce(F.col("mutual_information"), F.lit(0.0)).alias("mutual_information"))


def chi_square_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Chi-square score of every income-bracket-model feature (ordinal-encoded) against
    default, ranked by p-value descending (NULLs last, ties by name)."""
    table = bracket_table(spark, root, binary=False)
    scores = selection.chi_square_scores(long_features(table, table.df))
    keyed = scores.withColumns({"_null": F.col("p_value").isNull().cast("int"),
                                "_neg": F.coalesce(-F.col("p_value"), F.lit(0.0))})
    ranked = running_totals(keyed, ["_null", "_neg", "feature"], unique=True)
    return ranked.select("feature", "chi2", "p_value", (F.col("d_before") + F.lit(1)).cast("int").alias("rank"))


# ---------------------------------------------------------------------------------
# all attributes and forests
# ---------------------------------------------------------------------------------

def all_features_model(spark: SparkSession, root: str) -> DataFrame:
    """Balanced logistic regression on every credit attribute, 70/30 split."""
    rows = all_feature_rows(read_credit(spark, root))
    split_col = split.exact_split(rows.select(KEY), KEY, 0.3, 42)
    train_keys = split_col.where(F.col("split") == "train").select(KEY)
    table = all_attribute_features(rows, train_mask=train_keys)
    assembled = table.assembled(table.df.join(split_col, KEY))
    with persisted(balanced_weights(assembled.where(F.col("split") == "train"))) as train:
        model = fit_logistic(train, weight_col="weight")
        n_train = train.count()
    test = with_probability(model.transform(assembled.where(F.col("split") == "test"))) \
        .withColumn("pred", F.when(F.col("p") > 0.5, F.lit(1.0)).otherwise(F.lit(0.0)))
    row = test.agg(F.count(F.lit(1)).alias("n_test"),
                   F.count_if(F.col("pred") == 1.0).alias("predicted_positives"),
                   metrics.hard_label_auc(test, LABEL, "pred").alias("hard_auc")).first()
    return spark.createDataFrame(
        [(n_train, row["n_test"], row["predicted_positives"], row["hard_auc"])],
        "n_train bigint, n_test bigint, predicted_positives bigint, hard_auc double")


def fit_forest(train: DataFrame, depth: int, seed: int, trees: int = 100) -> forest.Forest:
    return forest.fit_forest(train, KEY, FEATURES, "y", depth, seed, trees)


def forest_comparison(spark: SparkSession, root: str, seed: int = 7, concurrency: int = 4) -> DataFrame:
    """Forests of depth 8 and 10 on the all-attributes table: hold-out hard-label AUC
    and accuracy per stratified fold.

    The seven fits are independent Spark jobs; they are submitted from a small thread
    pool (as ``CrossValidator(parallelism=...)`` does) so their passes share the cluster.
    """
    rows = all_feature_rows(read_credit(spark, root))
    table = all_attribute_features(rows, fill_on_train=False)
    edges = histogram_edges(rows, LABEL)
    binned = table.df.withColumn("bin", digitize(F.col(LABEL), edges))
    # Index the bins for the classifier: the greatest bin is the positive class.
    labelled = binned.withColumn("y", (F.col("bin") == F.lit(len(edges))).cast("double"))
    assembled = table.assembled(labelled).select(KEY, LABEL, "y", FEATURES)
    holdout = split.exact_split(assembled, KEY, 0.2, 0)
    folds = split.stratified_folds(assembled, KEY, LABEL, 3)
    parallelism = spark.sparkContext.defaultParallelism
    data = holdout.join(folds.select(KEY, "fold"), KEY).repartition(parallelism, KEY) \
        .persist(StorageLevel.MEMORY_AND_DISK)

    def holdout_auc() -> tuple:
        model = fit_forest(data.where(F.col("split") == "train"), 8, seed)
        scored = model.transform(data.where(F.col("split") == "test"))
        auc = scored.agg(metrics.hard_label_auc(scored, "y", "prediction").alias("a")).first()["a"]
        return ("holdout_hard_auc", 8, 0, auc)

    def fold_accuracy(depth: int, fold: int) -> tuple:
        model = fit_forest(data.where(F.col("fold") != fold), depth, seed)
        pred = model.transform(data.where(F.col("fold") == fold))
        return ("cv_accuracy", depth, fold + 1, pred.agg(metrics.accuracy("y", "prediction")).first()[0])

    with ThreadPoolExecutor(max_workers=concurrency) as pool:
        futures = [pool.submit(holdout_auc)] + [pool.submit(fold_accuracy, d, f)
                                                for d in (8, 10) for f in range(3)]
        out = [f.result() for f in futures]
    data.unpersist()
    return spark.createDataFrame(out, "metric string, max_depth int, fold int, value double")
