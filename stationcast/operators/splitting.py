"""Label outlier trimming and time-based train/test splitting."""

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros, when

from stationcast.operators.quantiles import compute_quantiles
from stationcast.schema import LABEL, TIME

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


@dataclass(frozen=True)
class SplitRules:
    """Configuration for outlier trimming and the train/test split.

    Attributes:
        lower_quantile, upper_quantile: labels outside these quantiles are trimmed.
        train_share: the fraction of the time span (not of the rows) used for training.
        trim_on_train: split by time first and fit the bounds on training rows only, to avoid
            leakage from the test set. Otherwise trim first and split the remaining rows.
        rank_error: the allowed relative rank error of the quantile bounds; 0 is exact.
        decimals: round labels to this many places before comparing, to ignore floating-point noise.
    """

    lower_quantile: float = 0.05
    upper_quantile: float = 0.95
    train_share: float = 0.7
    trim_on_train: bool = False
    rank_error: float = 0.0
    decimals: int | None = None
    label: str = LABEL
    time: str = TIME

    def __post_init__(self) -> None:
        if not 0 <= self.lower_quantile <= self.upper_quantile <= 1:
            raise ValueError("the trim quantiles must satisfy 0 <= lower <= upper <= 1")
        if not 0 <= self.train_share <= 1:
            raise ValueError(
                f"the train share must lie in [0, 1], got {self.train_share}"
            )

    def compared_label(self) -> Column:
        """Return the label to compare against the bounds, rounded if `decimals` is set."""
        return (
            col(self.label)
            if self.decimals is None
            else F.round(self.label, self.decimals)
        )


@dataclass(frozen=True)
class Split:
    """Fitted bounds and cutoff (None for an empty table), used as literals for filter pushdown."""

    rules: SplitRules
    lower_bound: float | None
    upper_bound: float | None
    cutoff: datetime | None

    def is_kept(self) -> Column:
        """Return whether a row's label is within the bounds, inclusive."""
        return _is_within_label_bounds(self.rules, self.lower_bound, self.upper_bound)

    def is_train(self) -> Column:
        """Return whether a row's timestamp is at or before the cutoff."""
        return _is_at_or_before_cutoff(self.rules, self.cutoff)

    def split_name(self) -> Column:
        """Return a column that assigns each row to 'train' or 'test'."""
        return when(self.is_train(), "train").otherwise("test")

    def sides(self, df: DataFrame) -> dict[str, DataFrame]:
        """Trim label outliers and return the splits, keyed by 'train' and 'test'."""
        trimmed = df.where(self.is_kept())
        return {
            "train": trimmed.where(self.is_train()),
            "test": trimmed.where(~self.is_train()),
        }


def _is_within_label_bounds(
    rules: SplitRules, lower: float | None, upper: float | None
) -> Column:
    return rules.compared_label().between(lit(lower), lit(upper))


def _is_at_or_before_cutoff(rules: SplitRules, cutoff: datetime | None) -> Column:
    micros = None if cutoff is None else (cutoff - EPOCH) // timedelta(microseconds=1)
    return col(rules.time) <= timestamp_micros(lit(micros).cast("long"))


def _compute_label_bounds(df: DataFrame, rules: SplitRules) -> list[float | None]:
    labels = df.select(rules.compared_label().alias("label"))
    probabilities = [rules.lower_quantile, rules.upper_quantile]
    return compute_quantiles(labels, "label", probabilities, rules.rank_error)


def _compute_time_cutoff(df: DataFrame, rules: SplitRules) -> datetime | None:
    micros = unix_micros(col(rules.time).cast("timestamp"))
    earliest, latest = df.agg(F.min(micros), F.max(micros)).first()
    if earliest is None:
        return None
    offset = ((latest - earliest) * Decimal(str(rules.train_share))).to_integral(
        ROUND_HALF_UP
    )
    return EPOCH + timedelta(microseconds=earliest + int(offset))


def fit_split(df: DataFrame, rules: SplitRules = SplitRules()) -> Split:
    """Compute the label bounds and the time cutoff, reading only the label and time columns."""
    if rules.trim_on_train:
        cutoff = _compute_time_cutoff(df, rules)
        lower, upper = _compute_label_bounds(
            df.where(_is_at_or_before_cutoff(rules, cutoff)), rules
        )
    else:
        lower, upper = _compute_label_bounds(df, rules)
        cutoff = _compute_time_cutoff(
            df.where(_is_within_label_bounds(rules, lower, upper)), rules
        )
    return Split(rules, lower, upper, cutoff)


def union_splits(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union the train and test sets, identified by a leading `split_name` column."""
    return train.select(lit("train").alias("split_name"), "*").unionByName(
        test.select(lit("test").alias("split_name"), "*")
    )
