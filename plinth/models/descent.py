"""Linear regression by full-batch gradient descent, as an ML pipeline stage.

Each update computes the residual e = y - x.w - b of every training row, the
mean gradient g_j = mean(x_j e) and g_b = mean(e), and adds ``stepSize`` times
g to the weights and the bias.  Descent stops after the first update whose
gradient has an L1 norm below ``tol``, or after ``maxIter`` updates; a
non-finite loss raises :class:`DivergenceError`.

For squared loss the mean gradient equals (X'y - X'X w - b X'1) / n, so with
``solver="gram"`` (the default) one distributed pass collects the
cross-products and every update is a small matrix product on the driver.
``solver="pass"`` instead runs one aggregate per update over the cached
input; more than 1,024 features are always fitted so, as a d x d matrix of
them would fill a task.

Features come either from named numeric columns (``inputCols``) or, when no
input columns are set, from a vector column (``featuresCol``), for example
the output of a ``VectorAssembler`` earlier in the same pipeline; see
:func:`regression_pipeline`.
"""

from __future__ import annotations

import numpy as np
from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasLabelCol,
    HasMaxIter,
    HasPredictionCol,
    HasStepSize,
    HasTol,
)
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from plinth.functions.linear import guarded_prediction, is_finite
from plinth.operators.regression import column_entries, product_sums, residual_sums, vector_entries
from plinth.session import local_frame

# The most features whose cross-products are kept as one matrix.
GRAM_WIDTH = 1024


class DivergenceError(ArithmeticError):
    """Gradient descent produced a non-finite loss."""


class _DescentParams(HasFeaturesCol, HasLabelCol, HasPredictionCol, HasMaxIter, HasTol, HasStepSize):
    inputCols = Param(Params._dummy(), "inputCols", "numeric feature columns, in weight order",
                      typeConverter=TypeConverters.toListString)
    fitIntercept = Param(Params._dummy(), "fitIntercept", "whether to fit a bias term",
                         typeConverter=TypeConverters.toBoolean)
    solver = Param(Params._dummy(), "solver",
                   "'gram' (one pass of cross-products) or 'pass' (one aggregate per update)",
                   typeConverter=TypeConverters.toString)
    initialWeights = Param(Params._dummy(), "initialWeights", "weights to start from; none: zeros",
                           typeConverter=TypeConverters.toListFloat)
    initialBias = Param(Params._dummy(), "initialBias", "bias to start from",
                        typeConverter=TypeConverters.toFloat)

    def __init__(self, *args):
        super().__init__(*args)
        self._setDefault(featuresCol="features", labelCol="label", predictionCol="prediction",
                         maxIter=1000, tol=1e-4, stepSize=1.0, fitIntercept=True, solver="gram",
                         inputCols=[], initialWeights=[], initialBias=0.0)

    def getInputCols(self) -> list[str]:
        return list(self.getOrDefault(self.inputCols))

    def usesVector(self) -> bool:
        """True when the features are the elements of ``featuresCol``."""
        return not self.getInputCols()

    def getFitIntercept(self) -> bool:
        return self.getOrDefault(self.fitIntercept)

    def getSolver(self) -> str:
        return self.getOrDefault(self.solver)


class LinearDescentModel(Model, _DescentParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted weights and bias; ``transform`` appends ``x.w + b``.

    Weights and bias are Params, so saving and loading keep them together
    with the column names and the intercept setting.
    """

    weights = Param(Params._dummy(), "weights", "fitted weights, one per input column",
                    typeConverter=TypeConverters.toListFloat)
    bias = Param(Params._dummy(), "bias", "fitted bias (0 without intercept)",
                 typeConverter=TypeConverters.toFloat)
    numIterations = Param(Params._dummy(), "numIterations", "updates made by the fit",
                          typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, inputCols=None, featuresCol="features", labelCol="label",
                 predictionCol="prediction", weights=None, bias=0.0, fitIntercept=True,
                 numIterations=0):
        super().__init__()
        self._setDefault(weights=[], bias=0.0, numIterations=0)
        self._set(**self._input_kwargs)

    def getWeights(self) -> list[float]:
        return list(self.getOrDefault(self.weights))

    def getBias(self) -> float:
        return float(self.getOrDefault(self.bias))

    def predictionColumn(self):
        """``x.w + b``, NULL for a row with a NULL or non-finite feature."""
        if not self.usesVector():
            return guarded_prediction(self.getInputCols(), self.getWeights(), self.getBias())
        v = F.unwrap_udt(self.getFeaturesCol())
        weights = F.lit(self.getWeights()).cast("array<double>")
        index = F.coalesce(v["indices"], F.sequence(F.lit(0), F.size(v["values"]) - 1))
        products = F.zip_with(index, v["values"], lambda i, x: x * F.get(weights, i))
        return F.when((F.coalesce(v["size"], F.size(v["values"])) == len(self.getWeights())) & F.forall(v["values"], is_finite),
                      F.aggregate(products, F.lit(self.getBias()), lambda total, p: total + p))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getPredictionCol(), self.predictionColumn())

    def featureNames(self) -> list[str]:
        if not self.usesVector():
            return self.getInputCols()
        return [f"{self.getFeaturesCol()}[{i}]" for i in range(len(self.getWeights()))]

    def terms(self) -> list[tuple[str, float]]:
        out = list(zip(self.featureNames(), self.getWeights()))
        if self.getFitIntercept():
            out.append(("intercept", self.getBias()))
        return out

    def register_sql_function(self, spark: SparkSession, name: str) -> None:
        """Register ``name(x1, ..., xd)`` returning x.w + b as a SQL function.

        It is a SQL-bodied function, so Spark inlines it into the query and
        compiles it with the rest of the plan.  A NULL, NaN or infinite input
        gives NULL, as in :meth:`predictionColumn`.
        """
        weights = self.getWeights()
        if self.usesVector():
            # One ARRAY<DOUBLE> argument holding the features in weight order.
            params = "x ARRAY<DOUBLE>"
            numbers = ", ".join(f"CAST({w!r} AS DOUBLE)" for w in weights)
            body = (f"aggregate(zip_with(x, array({numbers}), (v, w) -> v * w), CAST({self.getBias()!r} AS DOUBLE), "
                    "(total, p) -> total + p)")
            finite = f"size(x) = {len(weights)} AND forall(x, v -> abs(v) < CAST('Infinity' AS DOUBLE))"
        else:
            cols = self.getInputCols()
            params = ", ".join(f"{c} DOUBLE" for c in cols)
            # Same order of additions as the DataFrame expression: bias first.
            body = f"CAST({self.getBias()!r} AS DOUBLE)" + "".join(
                f" + {c} * CAST({w!r} AS DOUBLE)" for c, w in zip(cols, weights))
            finite = " AND ".join([f"abs({c}) < CAST('Infinity' AS DOUBLE)" for c in cols] or ["TRUE"])
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS DOUBLE "
                  f"RETURN CASE WHEN {finite} THEN {body} END")


class LinearDescentRegressor(Estimator, _DescentParams, DefaultParamsReadable, DefaultParamsWritable):
    """Full-batch gradient descent for squared loss; see the module notes."""

    @keyword_only
    def __init__(self, *, inputCols=None, featuresCol="features", labelCol="label",
                 predictionCol="prediction", maxIter=1000, tol=1e-4, stepSize=1.0,
                 fitIntercept=True, solver="gram", initialWeights=None, initialBias=0.0):
        super().__init__()
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _check_columns(self, dataset: DataFrame) -> None:
        """Name a missing or wrongly typed column before any job starts."""
        kinds = {f.name: f.dataType for f in dataset.schema.fields}
        for c in [*self.getInputCols(), self.getLabelCol()]:
            if c not in kinds:
                raise ValueError(f"training column {c!r} is missing")
            if not isinstance(kinds[c], NumericType):
                raise ValueError(f"training column {c!r} is {kinds[c].simpleString()}, not a number")
        if self.usesVector():
            c = self.getFeaturesCol()
            if c not in kinds:
                raise ValueError(f"training column {c!r} is missing")
            if not isinstance(kinds[c], VectorUDT):
                raise ValueError(f"training column {c!r} is {kinds[c].simpleString()}, not a vector")

    def _start(self, width: int) -> np.ndarray:
        """Starting weights and bias."""
        weights = list(self.getOrDefault(self.initialWeights)) or [0.0] * width
        if len(weights) != width:
            raise ValueError(f"{len(weights)} starting weights for {width} features")
        return np.array([*weights, self.getOrDefault(self.initialBias)], float)

    def trace(self, dataset: DataFrame, steps: int) -> list[tuple[int, list[float], float]]:
        """Weights and bias right after each of the first ``steps`` updates,
        with no early stop."""
        out = []
        self._descend(dataset, steps, None, lambda k, w, b: out.append((k, list(w), b)))
        return out

    def _fit(self, dataset: DataFrame) -> LinearDescentModel:
        w, b, k = self._descend(dataset, self.getMaxIter(), self.getTol(), None)
        return self._copyValues(LinearDescentModel(weights=[float(x) for x in w], bias=float(b),
                                                   numIterations=k))

    def _vector_width(self, dataset: DataFrame) -> int:
        """Size of the feature vectors: from the column's ML metadata when a
        stage such as VectorAssembler recorded it, else from one row."""
        meta = dataset.schema[self.getFeaturesCol()].metadata.get("ml_attr", {})
        if "num_attrs" in meta:
            return int(meta["num_attrs"])
        first = dataset.where(F.col(self.getFeaturesCol()).isNotNull()) \
            .select(F.size(vector_to_array(F.col(self.getFeaturesCol())))).first()
        if first is None:
            raise ValueError("no training rows with a feature vector")
        return int(first[0])

    def _descend(self, dataset, max_iter, tol, on_step):
        label = self.getLabelCol()
        self._check_columns(dataset)
        if not self.usesVector():
            self._start(len(self.getInputCols()))
            width = len(self.getInputCols())
            entries = column_entries(dataset, [*self.getInputCols(), label])
        else:
            width = self._vector_width(dataset)
            entries = vector_entries(dataset, self.getFeaturesCol(), label, width)
        if self.getSolver() not in ("gram", "pass"):
            raise ValueError(f"unknown solver {self.getSolver()!r}")
        descend = self._descend_gram if self.getSolver() == "gram" and width <= GRAM_WIDTH else self._descend_pass
        return descend(entries, width, max_iter, tol, on_step)

    def _update(self, theta, grad, d):
        step = self.getStepSize()
        if not self.getFitIntercept():
            grad = grad.copy()
            grad[d] = 0.0
        return theta + step * grad, grad

    def _descend_gram(self, entries, d, max_iter, tol, on_step):
        stats = product_sums(entries, range(d + 1))
        n = stats.n
        if n == 0:
            raise ValueError("no complete training rows")
        # Augmented design [x, 1]: A = [[X'X, X'1], [1'X, n]], c = [X'y, 1'y].
        a = np.empty((d + 1, d + 1))
        a[:d, :d] = stats.gram[:d, :d]
        a[:d, d] = a[d, :d] = stats.sums[:d]
        a[d, d] = n
        c = np.append(stats.gram[:d, d], stats.sums[d])
        yy = stats.gram[d, d]
        theta = self._start(d)
        k = 0
        with np.errstate(over="ignore", invalid="ignore"):
            for k in range(1, max_iter + 1):
                grad = (c - a @ theta) / n
                theta, grad = self._update(theta, grad, d)
                loss = (yy - 2.0 * theta @ c + theta @ a @ theta) / n
                if not (np.all(np.isfinite(theta)) and np.isfinite(loss)):
                    raise DivergenceError(f"loss is not finite after update {k}; lower stepSize")
                if on_step:
                    on_step(k, theta[:d], theta[d])
                if tol is not None and np.abs(grad).sum() < tol:
                    break
        return theta[:d], theta[d], k

    def _descend_pass(self, entries, d, max_iter, tol, on_step):
        entries = entries.persist()
        try:
            theta = self._start(d)
            k = 0
            for k in range(1, max_iter + 1):
                sums, e, squares, n = residual_sums(entries, theta[:d], theta[d])
                if n == 0:
                    raise ValueError("no complete training rows")
                if not np.isfinite(squares):
                    raise DivergenceError(f"loss is not finite before update {k}; lower stepSize")
                theta, grad = self._update(theta, np.append(sums, e) / n, d)
                if not np.all(np.isfinite(theta)):
                    raise DivergenceError(f"weights are not finite after update {k}")
                if on_step:
                    on_step(k, theta[:d], theta[d])
                if tol is not None and np.abs(grad).sum() < tol:
                    break
            return theta[:d], theta[d], k
        finally:
            entries.unpersist()


def regression_pipeline(input_cols, label: str, prediction: str = "prediction",
                        fit_intercept: bool = True, **descent) -> Pipeline:
    """Assemble ``input_cols`` into a vector and fit descent on it, as one
    pipeline.  Rows with a NULL feature are kept by the assembler (as NaN),
    skipped by the fit and scored NULL."""
    assembler = VectorAssembler(inputCols=list(input_cols), outputCol="features",
                                handleInvalid="keep")
    regressor = LinearDescentRegressor(featuresCol="features", labelCol=label,
                                       predictionCol=prediction, fitIntercept=fit_intercept,
                                       **descent)
    return Pipeline(stages=[assembler, regressor])


def model_terms_frame(spark: SparkSession, model: LinearDescentModel) -> DataFrame:
    return local_frame(spark, model.terms(), "term string, value double")


def trace_frame(spark: SparkSession, cols, trace) -> DataFrame:
    rows = []
    for k, w, b in trace:
        rows += [(k, c, float(v)) for c, v in zip(cols, w)]
        rows.append((k, "intercept", float(b)))
    return local_frame(spark, rows, "step int, term string, value double")


def predict_frame(model: LinearDescentModel, df: DataFrame, key: str = "row_id") -> DataFrame:
    return model.transform(df).select(key, F.col(model.getPredictionCol()).alias("prediction"))
