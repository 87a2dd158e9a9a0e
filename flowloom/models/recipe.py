"""Training configuration. The same settings apply regardless of dataset size."""

from dataclasses import dataclass


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for the baseline models.

    Random forest trees are limited to ``max_depth`` levels (MLlib allows up to 30) and choose splits from ``max_bins``
    quantiles per feature. ``batch_rows`` is the neural network's mini-batch size. If ``max_train_rows`` is set,
    models train on a stratified sample of that size but are still evaluated on all held-out rows.
    """

    max_depth: int = 12
    max_bins: int = 32
    batch_rows: int = 64
    max_train_rows: int = 0


DEFAULT_TRAINING_CONFIG = TrainingConfig()
