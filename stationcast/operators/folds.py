"""Expanding-window time series cross-validation: each fold trains only on earlier rows."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, floor, least, lit, sequence, when

from stationcast.operators.ordering import ROW_INDEX, IndexedRows

DEFAULT_FOLDS = 4


class Fold(NamedTuple):
    """Fold `number` (1-based): train on the first `n_train` rows, validate on the next `n_valid`."""

    number: int
    n_train: int
    n_valid: int


def validate_fold_count(n_folds: int) -> None:
    """Raise a ValueError unless there is at least one fold."""
    if n_folds < 1:
        raise ValueError(f"the fold count must be at least 1, got {n_folds}")


@dataclass(frozen=True)
class PrefixFolds:
    """Indexed rows split into `n_folds` equal contiguous folds, with any remainder in the last."""

    numbered: IndexedRows
    n_folds: int = DEFAULT_FOLDS

    def __post_init__(self) -> None:
        validate_fold_count(self.n_folds)

    @property
    def size(self) -> int:
        """The number of rows in every fold but the last."""
        return max(self.numbered.n_rows // self.n_folds, 1)

    def non_empty(self) -> list[Fold]:
        """Return the folds that have validation rows."""
        starts = list(range(0, self.numbered.n_rows, self.size)[: self.n_folds])
        ends = [*starts[1:], self.numbered.n_rows]
        return [Fold(k + 1, start, ends[k] - start) for k, start in enumerate(starts)]

    def scorable(self) -> list[Fold]:
        """Return the folds with training and validation rows; raise a ValueError if none exist."""
        folds = self.non_empty()[1:]
        if not folds:
            raise ValueError(
                f"no fold can be scored: {self.numbered.n_rows} rows in {self.n_folds} folds "
                "leave none with both training and validation rows"
            )
        return folds

    def train(self, fold: Fold) -> DataFrame:
        """Return the training rows for `fold`, taken from all earlier folds."""
        return self.numbered.rows.where(col(ROW_INDEX) < fold.n_train)

    def validation(self, fold: Fold) -> DataFrame:
        """Return the validation rows for `fold`."""
        last_index = fold.n_train + fold.n_valid - 1
        return self.numbered.rows.where(
            col(ROW_INDEX).between(fold.n_train, last_index)
        )

    def labelled(self) -> DataFrame:
        """Add a `fold` column with each row's validation fold number."""
        fold = least(floor(col(ROW_INDEX) / self.size) + 1, lit(self.n_folds))
        return self.numbered.rows.withColumn("fold", fold.cast("int"))

    def members(self) -> DataFrame:
        """Return each row once per `fold` that uses it, with `side` as 'train' or 'validation'."""
        labelled_df = self.labelled().withColumnRenamed("fold", "_own_fold")
        fold_number = explode(sequence("_own_fold", lit(len(self.non_empty()))))
        split = when(col("fold") == col("_own_fold"), "validation").otherwise("train")
        return (
            labelled_df.withColumn("fold", fold_number)
            .withColumn("side", split)
            .drop("_own_fold")
        )
