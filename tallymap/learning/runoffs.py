"""Linear models of a ballot box's runoff shares given its first-round shares.

Spark aggregates any number of boxes into sums of pairwise share products. These form one small moment matrix per
race, sized by the number of ballot choices, so each solver task only needs that matrix.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymap.functions.ballots import party
from tallymap.functions.text import strip_columns
from tallymap.operators.joins import lookup_join
from tallymap.operators.scratch import materialize
from tallymap.star.facts import valid_votes

N_FOLDS = 10
# Shrinks each party's coefficients toward the race's mean shares. Only significant for rare parties.
_RIDGE_PENALTY = 0.01
MAX_STEPS = 200_000
_RACE_KEYS = ("year", "office")
_BOX_KEYS = (*_RACE_KEYS, "place_id", "section")


def predict_shares(votes: DataFrame) -> DataFrame:
    """Return each box's actual runoff shares and predictions from its first round, with its polling place held out.

    Input rows can be missing, so features also include which parties have votes in the box and the fraction of
    first-round votes missing, relative to the box's office with the most votes. Boxes with only one runoff candidate
    are heavily downweighted.
    """
    valid_df = valid_votes(votes)
    turnout_keys = ["year", "place_id", "section"]
    office_totals = (
        valid_df.where("round = 1")
        .groupBy(*_BOX_KEYS)
        .agg(F.sum("votes").alias("votes"))
    )
    turnout = office_totals.groupBy(*turnout_keys).agg(F.max("votes").alias("turnout"))
    choice = F.when(F.col("round") == 1, party()).otherwise(F.col("candidate_number"))
    fold = F.pmod(F.xxhash64("place_id"), F.lit(N_FOLDS)).cast("int")
    # Encode extra features as first-round choices: 0 is the intercept, and -p indicates that party p has votes.
    # Each also has an interaction term with the missing vote fraction, encoded as its choice minus 100.
    present = F.array_append(
        F.filter("shares", lambda entry: entry["round"] == 1)["choice"], 0
    )
    indicators = F.transform(present, lambda p: _share_struct(1, -p))
    interactions = F.transform(
        present,
        lambda p: _share_struct(
            1, -p - 100, 1 - F.col("first_total") / F.col("turnout")
        ),
    )
    boxes = _compute_runoff_box_shares(valid_df, choice).join(turnout, turnout_keys)
    boxes = materialize(
        boxes.withColumns(
            {"fold": fold, "shares": F.concat("shares", indicators, interactions)}
        )
    )
    is_contested = F.size(F.filter("shares", lambda entry: entry["round"] == 2)) > 1
    weights = (
        _moments(boxes, F.when(is_contested, 1.0).otherwise(0.01), "fold")
        .groupBy(*_RACE_KEYS)
        .applyInPandas(
            _fit_out_of_fold_weights,
            "year int, office string, fold int, choice int, candidate_number int, weight double",
        )
    )
    first_round = boxes.select(
        *_BOX_KEYS, "fold", F.col("shares").alias("box"), F.inline("shares")
    ).where("round = 1")
    actual = F.filter(
        "box",
        lambda entry: (entry["round"] == 2)
        & (entry["choice"] == F.col("candidate_number")),
    )
    fitted = (
        lookup_join(first_round, weights, [*_RACE_KEYS, "fold", "choice"])
        .groupBy(*_BOX_KEYS, "candidate_number")
        .agg(
            F.zeroifnull(F.max(F.get(actual, 0)["share"])).alias("actual_share"),
            F.greatest(F.sum(F.col("share") * F.col("weight")), F.lit(0.0)).alias(
                "fitted"
            ),
        )
    )
    predicted = F.round(
        F.col("fitted") / F.sum("fitted").over(Window.partitionBy(*_BOX_KEYS)), 12
    )
    return fitted.withColumn("predicted_share", predicted).drop("fitted")


def estimate_transfer_rates(votes: DataFrame) -> DataFrame:
    """Estimate transfer rates from each first-round choice to each runoff choice, including blank and spoiled votes.

    Uses least-squares ecological regression, with each choice's rates constrained to be non-negative and sum to 1.
    """
    df = (
        votes.where(F.col("votes") > 0)
        .dropna(subset=[*_RACE_KEYS, "candidate_number"])
        .withColumns(strip_columns("office"))
    )
    return (
        _moments(_compute_runoff_box_shares(df, F.col("candidate_number")), F.lit(1.0))
        .groupBy(*_RACE_KEYS)
        .applyInPandas(
            _fit_constrained_rates,
            "year int, office string, from_number int, to_number int, n_boxes bigint, rate double",
        )
    )


def _compute_runoff_box_shares(votes: DataFrame, choice: Column) -> DataFrame:
    """Return boxes with votes in both rounds. ``shares`` holds one ``(round, choice, share)`` per ballot choice."""
    votes = votes.where(F.col("round").isin(1, 2) & F.isnotnull("section"))
    runoffs = votes.where(F.col("round") == 2).select(*_RACE_KEYS).distinct()
    boxes = (
        lookup_join(votes, runoffs, _RACE_KEYS, "left_semi")
        .groupBy(*_BOX_KEYS, "round", choice.alias("choice"))
        .agg(F.sum("votes").alias("votes"))
        .groupBy(*_BOX_KEYS)
        .agg(
            F.sort_array(F.collect_list(F.struct("round", "choice", "votes"))).alias(
                "counts"
            ),
            F.array(
                *(
                    F.sum(F.when(F.col("round") == number, F.col("votes")))
                    for number in (1, 2)
                )
            ).alias("totals"),
        )
        .where(F.size(F.array_compact("totals")) == 2)
    )

    def to_share(entry: Column) -> Column:
        return entry.withField(
            "share", entry["votes"] / F.element_at("totals", entry["round"])
        ).dropFields("votes")

    shares = F.transform("counts", to_share).alias("shares")
    return boxes.select(*_BOX_KEYS, shares, F.get("totals", 0).alias("first_total"))


def _share_struct(
    round_number: int, choice: Column, share: Column | float = 1.0
) -> Column:
    return F.struct(
        F.lit(round_number).alias("round"),
        choice.alias("choice"),
        F.lit(share).alias("share"),
    )


def _moments(boxes: DataFrame, weight: Column, *group_cols: str) -> DataFrame:
    """Sum the weighted ``product`` of each pair of shares over each race's boxes. Round 0 is the constant 1."""
    terms = boxes.withColumns(
        {
            "weight": weight,
            "shares": F.array_append("shares", _share_struct(0, F.lit(0))),
        }
    )
    pairs = terms.withColumn("row", F.explode("shares")).withColumn(
        "column", F.explode("shares")
    )
    cell_keys = {
        f"{axis}_{name}": F.col(axis)[name]
        for axis in ("row", "column")
        for name in ("round", "choice")
    }
    product = F.sum(F.col("weight") * F.col("row.share") * F.col("column.share"))
    return (
        pairs.withColumns(cell_keys)
        .groupBy(*_RACE_KEYS, *group_cols, *cell_keys)
        .agg(product.alias("product"))
    )


class _MomentMatrix:
    """Moment matrix for one race. ``choices`` holds the row and column labels for each round."""

    def __init__(self, moments: pd.DataFrame):
        self._moments = moments
        self.choices = [
            np.unique(moments["row_choice"][moments["row_round"] == number])
            for number in range(3)
        ]

    def block(
        self, row_round: int, column_round: int, holdout_fold: int | None = None
    ) -> np.ndarray:
        """Return the submatrix for a pair of rounds, optionally excluding ``holdout_fold``."""
        cells = self._moments
        cells = cells[
            (cells["row_round"] == row_round) & (cells["column_round"] == column_round)
        ]
        if holdout_fold is not None:
            cells = cells[cells["fold"] != holdout_fold]
        rows = self.choices[row_round]
        columns = self.choices[column_round]
        block = np.zeros((len(rows), len(columns)))
        indices = rows.searchsorted(cells["row_choice"]), columns.searchsorted(
            cells["column_choice"]
        )
        np.add.at(block, indices, cells["product"])
        return block

    def as_rows(self, solution: np.ndarray, *column_names: str) -> pd.DataFrame:
        """Unpivot ``solution`` into (first-round choice, runoff choice, value) rows with the given ``column_names``."""
        sources, targets = np.meshgrid(self.choices[1], self.choices[2], indexing="ij")
        rows = pd.DataFrame(
            dict(
                zip(column_names, (sources.ravel(), targets.ravel(), solution.ravel()))
            )
        )
        return rows.assign(**{name: self._moments[name].iloc[0] for name in _RACE_KEYS})


def _fit_out_of_fold_weights(moments: pd.DataFrame) -> pd.DataFrame:
    """For each fold, fit a ridge regression on the other folds. Use uniform shares if there is no training data."""
    matrix, models = _MomentMatrix(moments), []
    for fold in moments["fold"].unique():
        sums = matrix.block(0, 2, fold)
        mean = sums / sums.sum() if sums.any() else np.full(sums.shape, 1 / sums.size)
        gram = matrix.block(1, 1, fold) + _RIDGE_PENALTY * np.eye(
            len(matrix.choices[1])
        )
        prior = np.outer(matrix.choices[1] > 0, mean)
        weights = np.linalg.solve(
            gram, matrix.block(1, 2, fold) + _RIDGE_PENALTY * prior
        )
        models.append(
            matrix.as_rows(weights, "choice", "candidate_number", "weight").assign(
                fold=fold
            )
        )
    return pd.concat(models)


def _fit_constrained_rates(moments: pd.DataFrame) -> pd.DataFrame:
    """Run accelerated projected gradient descent until the duality gap shows the loss is within 0.01% of optimal."""
    matrix = _MomentMatrix(moments)
    gram = matrix.block(1, 1)
    cross = matrix.block(1, 2)
    sum_squares = np.trace(matrix.block(2, 2))
    # Row sums bound the curvature, so rare choices get larger step sizes than common ones.
    step_size = 1 / gram.sum(axis=1, keepdims=True)
    rates = lookahead = np.full(cross.shape, 1 / cross.shape[1])
    momentum_steps = 0
    for _ in range(MAX_STEPS):
        updated = _project_onto_simplex(
            lookahead - step_size * (gram @ lookahead - cross)
        )
        momentum_steps = (
            0
            if np.sum((lookahead - updated) * (updated - rates) / step_size) > 0
            else momentum_steps + 1
        )
        lookahead = updated + momentum_steps / (momentum_steps + 3) * (updated - rates)
        rates = updated
        gradient = gram @ rates - cross
        loss = sum_squares + np.sum(rates * (gradient - cross))
        if (
            2 * (np.sum(rates * gradient) - gradient.min(axis=1).sum())
            <= 1e-4 * loss + 1e-8
        ):
            break
    else:
        raise ArithmeticError(
            f"The transfer rates did not converge in {MAX_STEPS} steps."
        )
    n_boxes = round(matrix.block(0, 0).item())
    return matrix.as_rows(rates.round(12), "from_number", "to_number", "rate").assign(
        n_boxes=n_boxes
    )


def _project_onto_simplex(matrix: np.ndarray) -> np.ndarray:
    """Return the nearest matrix whose rows are non-negative and sum to 1."""
    excess = np.cumsum(-np.sort(-matrix, axis=1), axis=1) - 1
    threshold = (excess / np.arange(1, matrix.shape[1] + 1)).max(axis=1, keepdims=True)
    return np.maximum(matrix - threshold, 0)
