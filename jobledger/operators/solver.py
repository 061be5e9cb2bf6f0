"""Conjugate gradient solver for large linear systems whose vectors are DataFrames."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from jobledger.scratch import materialize, temporary_results


def conjugate_gradients(
    system: DataFrame,
    key: str,
    matvec: Callable[[DataFrame], DataFrame],
    tolerance: float = 1e-9,
    max_iterations: int = 500,
) -> DataFrame:
    """Solve `A x = target` for a symmetric positive definite `A`, returning (`key`, `value`).

    `system` has one row per unknown, with its non-null `key`, `target` and `diagonal` entry of `A`.
    `matvec` multiplies a vector (`key`, `value`) by `A` and returns the same columns. The solver
    uses a Jacobi preconditioner and stops when no residual exceeds `tolerance` times its diagonal.
    Each iteration is one write that also computes all dot products, so only five scalars reach the
    driver. Its intermediate results, including those materialized by `matvec`, are deleted once
    the next iteration is written.
    """
    residual = F.col("residual")
    diagonal = F.col("diagonal")
    initial_state = system.select(
        key,
        diagonal,
        F.lit(0.0).alias("value"),
        F.col("target").alias("residual"),
        (F.col("target") / diagonal).alias("direction"),
    )
    with temporary_results() as scope:
        state = checkpoint = materialize(initial_state, "system")
        for _ in range(max_iterations):
            state_with_product, metrics = _compute_step_products(state, key, matvec)
            scope.release(checkpoint)
            if (metrics.get("largest") or 0) <= tolerance:
                return scope.keep(state_with_product).select(key, "value")
            state, checkpoint = (
                _apply_step(state_with_product, metrics),
                state_with_product,
            )
    raise ArithmeticError(f"no convergence in {max_iterations} steps")


def _compute_step_products(
    state: DataFrame, key: str, matvec: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, dict]:
    """Return the materialized state with `product` = `A * direction`, and the step's metrics."""
    residual = F.col("residual")
    diagonal = F.col("diagonal")
    direction = F.col("direction")
    product = F.col("product")
    observation = Observation()
    with temporary_results() as scope:
        products = matvec(state.select(key, direction.alias("value")))
        state_with_product = state.join(
            products.withColumnRenamed("value", "product"), key
        ).observe(
            observation,
            F.max(F.abs(residual / diagonal)).alias("largest"),
            F.sum(residual * residual / diagonal).alias("error"),
            F.sum(residual * product / diagonal).alias("overlap"),
            F.sum(product * product / diagonal).alias("stretch"),
            F.sum(direction * product).alias("curvature"),
        )
        return scope.keep(materialize(state_with_product, "step")), observation.get


def _apply_step(state: DataFrame, metrics: dict) -> DataFrame:
    step_size = metrics["error"] / metrics["curvature"]
    direction = F.col("direction")
    # Derive the error after this step from the existing dot products to avoid a second pass.
    next_error = (
        metrics["error"]
        - 2 * step_size * metrics["overlap"]
        + step_size**2 * metrics["stretch"]
    )
    beta = max(next_error / metrics["error"], 0.0)
    next_residual = F.col("residual") - step_size * F.col("product")
    return state.withColumns(
        {
            "value": F.col("value") + step_size * direction,
            "residual": next_residual,
            "direction": next_residual / F.col("diagonal") + beta * direction,
        }
    ).drop("product")
