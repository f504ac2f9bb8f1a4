"""Product price estimation from pack size, category and supplier."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.operators.hot_keys import skew_join
from tallylake.storage import materialize

NUM_FOLDS = 5
# Pseudo-count of zero-residual products that shrinks each categorical effect toward 0.
PRIOR_PRODUCTS = 3


def _log_pack_number_sql(index: int) -> str:
    """Build SQL for the log of the number at 0-based ``index`` in a unit like "6 tubs of 180 g"."""
    return rf"ln(double(get(regexp_extract_all(Unit, r'\d{{1,12}}(?:\.\d+)?', 0), {index})))"


def _fit_linear_effect(df: DataFrame, feature_col: str) -> DataFrame:
    """Regress the residuals on ``feature_col`` and add the fitted values to ``estimate``.

    Null feature values are imputed with the mean.
    """
    regression_stats = df.groupBy("model").agg(
        F.expr("coalesce(avg(target - estimate), 0) AS level"),
        F.expr(f"regr_avgx(target, {feature_col}) AS usual"),
        F.expr(f"regr_sxy(target - estimate, {feature_col}) AS covariation"),
        F.expr(f"regr_sxx(target, {feature_col}) + 1 AS variation"),
    )
    # Small enough to broadcast: one row per fold.
    fitted = df.join(F.broadcast(materialize(regression_stats, "pack-effect")), "model")
    effect_sql = (
        f"level + coalesce(covariation / variation * ({feature_col} - usual), 0)"
    )
    return fitted.withColumn("estimate", F.expr(f"estimate + {effect_sql}")).select(
        *df.columns
    )


def _fit_categorical_effect(df: DataFrame, feature_col: str) -> DataFrame:
    """Add the regularised mean residual of each ``feature_col`` value to ``estimate``."""
    effect_sql = (
        f"sum(target - estimate) / (count(target) + {PRIOR_PRODUCTS}) AS effect"
    )
    effects = df.groupBy("model", feature_col).agg(F.expr(effect_sql))
    fitted = skew_join(df, materialize(effects, "price-effect"), ["model", feature_col])
    return fitted.withColumn("estimate", F.expr("estimate + coalesce(effect, 0)")).drop(
        "effect"
    )


def estimate_prices(catalogue: DataFrame) -> DataFrame:
    """Return each product's highest positive ``listed_price``, if any, and ``estimated_price``.

    Log price is modelled as a sum of effects, each fitted to the residuals of the previous ones.
    Products are hashed into folds by ID, and each is estimated by a model trained on the other
    folds. Because all estimates are out-of-fold, the error on priced products indicates the
    accuracy to expect for unpriced ones.
    """
    listings = catalogue.filter("ProductID IS NOT NULL")
    products = listings.groupBy("ProductID").agg(
        F.expr("double(max(Price) FILTER (WHERE Price > 0)) AS listed_price"),
        F.expr(f"min({_log_pack_number_sql(0)}) AS pieces"),
        F.expr(f"min({_log_pack_number_sql(1)}) AS piece_size"),
        F.expr("min(CategoryID) AS category"),
        F.expr("min(SuppliersID) AS supplier"),
        F.expr(f"pmod(xxhash64(ProductID), {NUM_FOLDS}) AS fold"),
    )
    estimates = (
        materialize(products, "products")
        .selectExpr("*", f"explode(sequence(0, {NUM_FOLDS - 1})) AS model")
        .selectExpr(
            "*", "if(fold != model, ln(listed_price), NULL) AS target", "0D AS estimate"
        )
    )
    estimates = _fit_categorical_effect(
        _fit_linear_effect(estimates, "pieces"), "category"
    )
    estimates = _fit_categorical_effect(
        _fit_linear_effect(estimates, "piece_size"), "supplier"
    )
    # Clamp to the range of a price with 14 integer digits and 4 decimal places.
    return estimates.filter("fold = model").selectExpr(
        "ProductID",
        "listed_price",
        "least(greatest(exp(estimate), 1e-4), 1e14) AS estimated_price",
    )
