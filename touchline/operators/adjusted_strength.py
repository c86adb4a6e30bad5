"""Team ratings computed from match results and adjusted for opponent strength."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.numbers import double_literal
from touchline.operators.lookup import LookupTable
from touchline.operators.matches import explode_appearances
from touchline.scratch import materialize, materialize_with_metrics, release
from touchline.settings import TASK_ROWS, get_shuffle_partitions

_MAX_ITERATIONS = 1000
_STATE_COLUMNS = (
    "match_count",
    "goal_difference",
    "salts",
    "diagonal",
    "rating",
    "residual",
    "direction",
    "direction_image",
)


def compute_adjusted_ratings(
    played: DataFrame, shrinkage: float = 10.0, tolerance: float = 0.005
) -> DataFrame:
    """Return each team's `match_count`, `goal_difference` and `rating` in goals, accurate to within `tolerance`.

    The ratings are a ridge regression fit of "margin = mean home margin + home rating - away rating" with L2 penalty
    `shrinkage`. This gives a sparse linear system over the team-opponent graph, which is solved with the Chronopoulos
    and Gear (1989) variant of preconditioned conjugate gradients at one Spark job per iteration. The matrix is
    diagonally dominant by `shrinkage` in every row, so each rating's error is bounded by the maximum absolute
    residual divided by `shrinkage`.
    """
    edges, state = _build_linear_system(played, shrinkage)
    edges.persist()
    try:
        alpha, prev_norm, prev_state = 1.0, math.inf, None
        for _ in range(_MAX_ITERATIONS):
            state, metrics = materialize_with_metrics(
                _with_residual_matvec(state, edges),
                norm=F.expr("sum(residual * residual / diagonal)"),
                curvature=F.expr("sum(residual_image * residual / diagonal)"),
                worst=F.expr("coalesce(max(abs(residual)), 0D)"),
            )
            if prev_state is not None:
                release(prev_state)
            prev_state = state
            if metrics["worst"] / shrinkage <= tolerance:
                return state.select(
                    "team_api_id", "match_count", "goal_difference", "rating"
                )
            beta = metrics["norm"] / prev_norm
            alpha, prev_norm = (
                metrics["norm"]
                / (metrics["curvature"] - beta * metrics["norm"] / alpha),
                metrics["norm"],
            )
            state = _conjugate_gradient_step(state, beta, alpha)
    finally:
        edges.unpersist()
    raise RuntimeError(
        f"The ratings did not settle within {_MAX_ITERATIONS} iterations"
    )


def _build_linear_system(
    played: DataFrame, shrinkage: float
) -> tuple[DataFrame, DataFrame]:
    """Return team-opponent match counts, partitioned once for all iterations, and the initial state with zero ratings."""
    spark = played.sparkSession
    rows_per_task = TASK_ROWS.of(spark)
    edges, metrics = materialize_with_metrics(
        explode_appearances(played)
        .groupBy("team_api_id", "opponent_api_id")
        .agg(
            F.expr("count(*) AS meetings"),
            F.expr("count_if(side = 'home') AS hosted"),
            F.expr("sum(bigint(scored) - conceded) AS margin"),
            F.expr(
                "sum(if(side = 'home', bigint(scored) - conceded, 0)) AS hosted_margin"
            ),
        ),
        links=F.expr("count(*)"),
        home_edge=F.expr("coalesce(sum(hosted_margin) / sum(hosted), 0D)"),
    )
    initial_residual = (
        F.sum("margin") - F.expr("sum(2 * hosted - meetings)") * metrics["home_edge"]
    )
    teams = materialize(
        edges.groupBy("team_api_id").agg(
            F.expr("sum(meetings) AS match_count"),
            F.expr("sum(margin) AS goal_difference"),
            # Salt the edges of high-degree teams to spread them across several tasks.
            F.expr(f"ceil(count(*) / {rows_per_task}) AS salts"),
            (F.sum("meetings") + float(shrinkage)).alias("diagonal"),
            initial_residual.alias("residual"),
        )
    )
    hot_teams = LookupTable.of(
        teams.filter("salts > 1").selectExpr("team_api_id AS opponent_api_id", "salts")
    )
    salted_edges = hot_teams.attach(edges, "opponent_api_id", "left").selectExpr(
        "team_api_id",
        "opponent_api_id",
        "meetings",
        "pmod(xxhash64(team_api_id), coalesce(salts, 1)) AS salt",
    )
    num_partitions = min(
        metrics["links"] // rows_per_task + 1, get_shuffle_partitions(spark)
    )
    return (
        salted_edges.repartition(
            num_partitions, "opponent_api_id", "salt"
        ).sortWithinPartitions("opponent_api_id", "salt"),
        teams.selectExpr(
            "*", "0D AS rating", "0D AS direction", "0D AS direction_image"
        ),
    )


def _with_residual_matvec(state: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the product of the system matrix and the preconditioned residual. Only per-team rows are shuffled."""
    messages = state.selectExpr(
        "team_api_id AS opponent_api_id",
        "residual / diagonal AS value",
        "explode(sequence(0L, salts - 1)) AS salt",
    )
    edge_messages = edges.join(messages.hint("merge"), ["opponent_api_id", "salt"])
    terms = state.selectExpr("*", "residual AS term").unionByName(
        edge_messages.selectExpr("team_api_id", "-meetings * value AS term"),
        allowMissingColumns=True,
    )
    state_exprs = (F.expr(f"max({column}) AS {column}") for column in _STATE_COLUMNS)
    return terms.groupBy("team_api_id").agg(
        F.expr("sum(term) AS residual_image"), *state_exprs
    )


def _conjugate_gradient_step(state: DataFrame, beta: float, alpha: float) -> DataFrame:
    beta_sql = double_literal(beta)
    alpha_sql = double_literal(alpha)
    with_new_direction = state.withColumns(
        {
            "direction": F.expr(f"residual / diagonal + {beta_sql} * direction"),
            "direction_image": F.expr(f"residual_image + {beta_sql} * direction_image"),
        }
    )
    return with_new_direction.withColumns(
        {
            "rating": F.expr(f"rating + {alpha_sql} * direction"),
            "residual": F.expr(f"residual - {alpha_sql} * direction_image"),
        }
    )
