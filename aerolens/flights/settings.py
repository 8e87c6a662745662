"""Training settings for the flight-delay decision tree."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame

from aerolens.flights.rebalancing import KEEP_RATE, SEED
from aerolens.flights.records import FEATURES
from aerolens.trees.selection import DEPTHS, N_FOLDS, DepthSelection, select_depth
from aerolens.trees.training_rows import MAX_BINS


@dataclass(frozen=True)
class StudySettings:
    """Sampling and model selection settings.

    On-time flights are downsampled to the fraction ``keep_rate`` using ``seed``; choose a rate that roughly balances
    the classes. ``depths`` are compared by cross-validation with ``n_folds`` folds. A numeric feature with more than
    ``max_bins`` distinct values is split only at quantile bin boundaries; None allows any split point.
    """

    seed: int = SEED
    keep_rate: float = KEEP_RATE
    max_bins: int | None = MAX_BINS
    depths: Sequence[int] = DEPTHS
    n_folds: int = N_FOLDS

    def select_tree(self, rebalanced_df: DataFrame) -> DepthSelection:
        """Cross-validate tree depths on rebalanced flights and record these settings on the selected model."""
        selection = select_depth(
            rebalanced_df, FEATURES, "_id", self.depths, self.n_folds, self.max_bins
        )
        return replace(
            selection,
            model=replace(
                selection.model, settings=asdict(self) | selection.model.settings
            ),
        )
