"""Solve positive definite linear systems with joins, so that no task holds a full matrix."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from marketloom.partitioning import with_shuffle_hint
from marketloom.scratch import saved


def solve_by_joins(
    matrices: DataFrame, targets: DataFrame, max_steps: int, tolerance: float = 1e-12
) -> DataFrame:
    """Solve all systems together by conjugate gradient, materialising each iteration.

    Args:
        matrices: The ``entry`` in each ``row`` and ``column`` of a ``system``, in both triangles.
            Zero entries may be omitted.
        targets: The right-hand side ``target`` of every ``system`` and ``row``.
        max_steps: Iteration limit. Failing to converge within it raises an ``ArithmeticError``.
        tolerance: Maximum residual norm, relative to the norm of the target.

    Returns:
        The ``solution`` of every ``system`` and ``row``.
    """
    system_window = Window.partitionBy("system")
    residual = col("residual")
    direction = col("direction")
    matvec = col("image")
    squared_error = F.sum(residual**2).over(system_window)
    initial_columns = {
        "solution": lit(0.0),
        "residual": col("target"),
        "direction": col("target"),
    }
    error_columns = {"error": squared_error, "allowed": squared_error * tolerance**2}
    state = saved(targets.withColumns(initial_columns).withColumns(error_columns))

    not_converged = col("error") > col("allowed")
    step_size = when(
        not_converged, col("error") / F.sum(direction * matvec).over(system_window)
    ).otherwise(0)
    solution_updates = {
        "solution": col("solution") + step_size * direction,
        "residual": residual - step_size * matvec,
    }
    beta = when(not_converged, squared_error / col("error")).otherwise(0)
    direction_updates = {
        "direction": residual + beta * direction,
        "error": squared_error,
    }

    steps = 0
    while not state.filter(not_converged).isEmpty():
        if (steps := steps + 1) > max_steps:
            raise ArithmeticError(
                f"Some equations are still unsolved after {max_steps} steps"
            )
        with_matvec = state.join(
            with_shuffle_hint(_matrix_vector_products(matrices, state)),
            ["system", "row"],
        )
        state = saved(
            with_matvec.withColumns(solution_updates)
            .withColumns(direction_updates)
            .drop("image")
        )
    return state.select("system", "row", "solution")


def _matrix_vector_products(matrices: DataFrame, state: DataFrame) -> DataFrame:
    """Multiply each system's matrix by its ``direction`` vector."""
    directions = state.select("system", col("row").alias("column"), "direction")
    terms = matrices.join(with_shuffle_hint(directions), ["system", "column"])
    matvec = F.sum(col("entry") * col("direction")).alias("image")
    return terms.groupBy("system", "row").agg(matvec)
