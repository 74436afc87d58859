"""The model catalog: each named learner with its preprocessing choice and default settings.

Classifiers work on label codes 0..k-1 and produce ``prediction`` (a code) and ``probs`` (one
probability per class); regressors produce ``prediction``. MLlib learners read the feature
vector; the others read the feature array. Trees, forests, boosters and naive Bayes use
unscaled numerics; the rest standardise them. ``checked`` rejects settings that a learner does not apply.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from tabsmith.operators.learners.booster import HistogramBooster
from tabsmith.operators.learners.closed_form import GaussianNaiveBayes, LeastSquaresRegressor
from tabsmith.operators.learners.forest import RandomForest
from tabsmith.operators.learners.kernel import NystromSVC, NystromSVR
from tabsmith.operators.learners.linear import LinearClassifier
from tabsmith.operators.learners.neighbours import NearestNeighbours
from tabsmith.operators.learners.tree import DEEPEST, LimitedTree

# Share of the L1 penalty that each penalty stands for.
PENALTIES = {"l2": 0.0, "elasticnet": 0.15, "l1": 1.0, "none": 0.0}

# Settings that take one of a few words; all others take numbers, or the word of their default.
WORDS_OR_NUMBERS = ("gamma", "max_depth")
CHOICES: dict[str, dict[str, tuple[str, ...]]] = {
    "sgd_classifier": {"loss": ("log_loss", "hinge", "modified_huber", "squared_error"), "penalty": tuple(PENALTIES)},
    "logistic_regression": {"penalty": tuple(PENALTIES)},
    "decision_tree_classifier": {"criterion": ("gini", "entropy"), "max_depth": ("none",)},
    "decision_tree_regressor": {"criterion": ("squared_error", "friedman_mse")},
    "random_forest_classifier": {"max_features": ("sqrt", "log2", "all")},
    "random_forest_regressor": {"max_features": ("sqrt", "log2", "all")},
    "svm_classifier": {"kernel": ("rbf", "linear", "poly", "sigmoid"), "gamma": ("scale", "auto")},
    "svm_regressor": {"kernel": ("rbf", "linear", "poly")},
    "knn_classifier": {"weights": ("uniform", "distance"), "metric": ("euclidean", "manhattan")},
    "knn_regressor": {"weights": ("uniform", "distance")},
    "linear_regression": {"fit_intercept": ("true", "false"), "positive": ("true", "false")},
}


class ProbabilityArray(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Turns MLlib's ``probability`` vector into the ``probs`` array used everywhere else."""

    inputCol = Param(Params._dummy(), "inputCol", "probability vector", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, inputCol: str = "probability") -> None:
        super().__init__()
        self._setDefault(inputCol="probability")
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn("probs", vector_to_array(self.getOrDefault(self.inputCol)))


@dataclass
class Context:
    """What a learner needs to know about its training rows."""

    n_classes: int = 2
    weight_col: str = ""
    weight_sum: float = 1.0
    key: str = "app_id"


@dataclass
class LearnerSpec:
    name: str
    task: str
    scale: bool
    build: Callable[[dict, Context], list]
    defaults: dict = field(default_factory=dict)


def _w(ctx: Context) -> dict:
    return {"weightCol": ctx.weight_col} if ctx.weight_col else {}


def _booster(ctx: Context, objective_binary: bool, **kw) -> HistogramBooster:
    if kw.pop("regression", False):
        objective = "squared"
    else:
        objective = "binary" if ctx.n_classes <= 2 else "multiclass"
    return HistogramBooster(objective=objective, numClasses=ctx.n_classes, featuresCol="features_array", labelCol="label", **_w(ctx), **kw)


def _logistic(p: dict, ctx: Context, reg: float | None = None) -> list:
    penalty = str(p["penalty"]).lower()
    reg = 0.0 if penalty == "none" else reg or 1.0 / (float(p["C"]) * ctx.weight_sum)
    return [
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=PENALTIES[penalty], standardization=False, maxIter=500, tol=1e-9, **_w(ctx)),
        ProbabilityArray(),
    ]


def _sgd(p: dict, ctx: Context) -> list:
    penalty, alpha = str(p["penalty"]).lower(), float(p["alpha"])
    if p["loss"] == "log_loss":
        return _logistic(p, ctx, alpha)
    alpha = 0.0 if penalty == "none" else alpha
    return [LinearClassifier(loss=p["loss"], alpha=alpha, l1Share=PENALTIES[penalty], numClasses=ctx.n_classes, **_w(ctx))]


def _tree(p: dict, ctx: Context, impurity: str) -> list:
    depth = DEEPEST if str(p["max_depth"]).lower() == "none" else int(p["max_depth"])
    return [LimitedTree(maxDepth=depth, minSplit=int(p["min_samples_split"]), impurity=impurity, **_w(ctx))]


def _dt_clf(p: dict, ctx: Context) -> list:
    return _tree(p, ctx, p["criterion"])


def _forest(p: dict, ctx: Context, classes: int) -> list:
    return [
        RandomForest(numTrees=int(p["n_estimators"]), maxFeatures=p["max_features"], minLeaf=int(p["min_samples_leaf"]), numClasses=classes,
                     featuresCol="features_array", labelCol="label", **_w(ctx))
    ]


def _rf_clf(p: dict, ctx: Context) -> list:
    return _forest(p, ctx, max(2, ctx.n_classes))


def _gb_clf(p: dict, ctx: Context) -> list:
    return [
        _booster(ctx, True, growth="depthwise", splitOn="weight", numTrees=int(p["n_estimators"]), learningRate=float(p["learning_rate"]),
                 maxDepth=int(p["max_depth"]), regLambda=0.0, minChildHessian=0.0, minChildRows=1)
    ]


def _depthwise_clf(p: dict, ctx: Context) -> list:
    return [
        _booster(ctx, True, growth="depthwise", splitOn="hessian", numTrees=int(p["n_estimators"]), learningRate=float(p["learning_rate"]),
                 maxDepth=int(p["max_depth"]), regLambda=1.0, minChildHessian=1.0, minChildRows=1, columnShare=float(p["colsample_bytree"]))
    ]


def _leafwise_clf(p: dict, ctx: Context) -> list:
    depth = p.get("max_depth", "unlimited")
    return [
        _booster(ctx, True, growth="leafwise", splitOn="hessian", numTrees=int(p["n_estimators"]), learningRate=float(p["learning_rate"]),
                 maxDepth=0 if depth in (None, "unlimited", -1, "-1") else int(depth), maxLeaves=int(p["num_leaves"]), regLambda=0.0,
                 minChildHessian=1e-3, minChildRows=int(p.get("min_child_samples", 20)))
    ]


def _svc(p: dict, ctx: Context) -> list:
    return [NystromSVC(featuresCol="features_array", labelCol="label", keyCol=ctx.key, C=float(p["C"]), kernel=p["kernel"], gamma=str(p["gamma"]), numClasses=ctx.n_classes, **_w(ctx))]


def _knn_clf(p: dict, ctx: Context) -> list:
    return [NearestNeighbours(k=int(p["n_neighbors"]), featuresCol="features_array", labelCol="label", keyCol=ctx.key, mode="vote", numClasses=ctx.n_classes,
                              weights=p["weights"], metric=p["metric"])]


def _nb(p: dict, ctx: Context) -> list:
    return [GaussianNaiveBayes(featuresCol="features_array", labelCol="label", varSmoothing=float(p["var_smoothing"]))]


def _linreg(p: dict, ctx: Context) -> list:
    return [LeastSquaresRegressor(featuresCol="features_array", labelCol="label", fitIntercept=str(p["fit_intercept"]).lower() == "true",
                                  positive=str(p["positive"]).lower() == "true")]


def _dt_reg(p: dict, ctx: Context) -> list:
    return _tree(p, ctx, "variance")  # both criteria rank the splits of a node alike


def _rf_reg(p: dict, ctx: Context) -> list:
    return _forest(p, ctx, 0)


def _gb_reg(p: dict, ctx: Context) -> list:
    return [_booster(ctx, False, regression=True, growth="depthwise", splitOn="weight", numTrees=int(p["n_estimators"]),
                     learningRate=float(p["learning_rate"]), maxDepth=int(p["max_depth"]), regLambda=0.0, minChildHessian=0.0, minChildRows=1)]


def _depthwise_reg(p: dict, ctx: Context) -> list:
    return [_booster(ctx, False, regression=True, growth="depthwise", splitOn="hessian", numTrees=int(p["n_estimators"]),
                     learningRate=float(p["learning_rate"]), maxDepth=int(p["max_depth"]), regLambda=1.0, minChildHessian=1.0, minChildRows=1,
                     rowShare=float(p["subsample"]))]


def _leafwise_reg(p: dict, ctx: Context) -> list:
    return [_booster(ctx, False, regression=True, growth="leafwise", splitOn="hessian", numTrees=int(p["n_estimators"]),
                     learningRate=float(p["learning_rate"]), maxDepth=0, maxLeaves=int(p["num_leaves"]), regLambda=0.0,
                     minChildHessian=1e-3, minChildRows=int(p["min_child_samples"]))]


def _svr(p: dict, ctx: Context) -> list:
    return [NystromSVR(featuresCol="features_array", labelCol="label", keyCol=ctx.key, C=float(p["C"]), epsilon=float(p["epsilon"]), kernel=p["kernel"])]


def _knn_reg(p: dict, ctx: Context) -> list:
    return [NearestNeighbours(k=int(p["n_neighbors"]), featuresCol="features_array", labelCol="label", keyCol=ctx.key, mode="mean", weights=p["weights"],
                              metric={1: "manhattan", 2: "euclidean"}[int(p["p"])])]


# Default settings of each learner (the first candidate of its search space).
CLASSIFIERS: dict[str, LearnerSpec] = {
    "sgd_classifier": LearnerSpec("sgd_classifier", "classification", True, _sgd, {"loss": "log_loss", "alpha": 1e-4, "penalty": "l2"}),
    "logistic_regression": LearnerSpec("logistic_regression", "classification", True, _logistic, {"C": 1.0, "penalty": "l2"}),
    "decision_tree_classifier": LearnerSpec("decision_tree_classifier", "classification", False, _dt_clf, {"max_depth": 5, "min_samples_split": 2, "criterion": "gini"}),
    "random_forest_classifier": LearnerSpec("random_forest_classifier", "classification", False, _rf_clf, {"n_estimators": 300, "max_features": "sqrt", "min_samples_leaf": 1}),
    "gradient_boosting_classifier": LearnerSpec("gradient_boosting_classifier", "classification", False, _gb_clf, {"learning_rate": 0.1, "n_estimators": 100, "max_depth": 3}),
    "depthwise_boosting_classifier": LearnerSpec("depthwise_boosting_classifier", "classification", False, _depthwise_clf, {"learning_rate": 0.1, "n_estimators": 100, "max_depth": 3, "colsample_bytree": 1.0}),
    "svm_classifier": LearnerSpec("svm_classifier", "classification", True, _svc, {"C": 1.0, "kernel": "rbf", "gamma": "scale"}),
    "knn_classifier": LearnerSpec("knn_classifier", "classification", True, _knn_clf, {"n_neighbors": 5, "weights": "uniform", "metric": "euclidean"}),
    "gaussian_nb": LearnerSpec("gaussian_nb", "classification", False, _nb, {"var_smoothing": 1e-9}),
    "leafwise_boosting_classifier": LearnerSpec("leafwise_boosting_classifier", "classification", False, _leafwise_clf, {"n_estimators": 100, "learning_rate": 0.1, "num_leaves": 31, "max_depth": "unlimited"}),
}

REGRESSORS: dict[str, LearnerSpec] = {
    "linear_regression": LearnerSpec("linear_regression", "regression", True, _linreg, {"fit_intercept": True, "positive": False}),
    "decision_tree_regressor": LearnerSpec("decision_tree_regressor", "regression", False, _dt_reg, {"max_depth": "none", "min_samples_split": 2, "criterion": "squared_error"}),
    "random_forest_regressor": LearnerSpec("random_forest_regressor", "regression", False, _rf_reg, {"n_estimators": 100, "max_features": "sqrt", "min_samples_leaf": 1}),
    "gradient_boosting_regressor": LearnerSpec("gradient_boosting_regressor", "regression", False, _gb_reg, {"n_estimators": 100, "learning_rate": 0.1, "max_depth": 3}),
    "depthwise_boosting_regressor": LearnerSpec("depthwise_boosting_regressor", "regression", False, _depthwise_reg, {"learning_rate": 0.1, "n_estimators": 100, "max_depth": 3, "subsample": 1.0}),
    "svm_regressor": LearnerSpec("svm_regressor", "regression", True, _svr, {"C": 1.0, "kernel": "rbf", "epsilon": 0.1}),
    "knn_regressor": LearnerSpec("knn_regressor", "regression", True, _knn_reg, {"n_neighbors": 5, "weights": "uniform", "p": 2}),
    "leafwise_boosting_regressor": LearnerSpec("leafwise_boosting_regressor", "regression", False, _leafwise_reg, {"num_leaves": 31, "learning_rate": 0.1, "n_estimators": 100, "min_child_samples": 20}),
}


def spec(name: str) -> LearnerSpec:
    if name not in CLASSIFIERS and name not in REGRESSORS:
        raise KeyError(f"no model {name!r}; choose from {', '.join([*CLASSIFIERS, *REGRESSORS])}")
    return CLASSIFIERS.get(name) or REGRESSORS[name]


def checked(name: str, settings: dict | None = None) -> dict:
    """All settings of learner ``name``; a KeyError tells which setting or value it doesn't know."""
    defaults = spec(name).defaults
    for setting, value in (settings or {}).items():
        if setting not in defaults:
            raise KeyError(f"{name} has no setting {setting!r}; it has {', '.join(defaults)}")
        words = CHOICES.get(name, {}).get(setting, ())
        numeric = not words or setting in WORDS_OR_NUMBERS
        if not (value == defaults[setting] or str(value).lower() in words or numeric and _number(value)):
            raise KeyError(f"{name} can't take {setting} = {value!r}" + (f"; choose from {', '.join(words)}" if words else ""))
    return {**defaults, **(settings or {})}


def _number(value: object) -> bool:
    try:
        return float(value) == float(value) and not isinstance(value, bool)
    except (TypeError, ValueError):
        return False
