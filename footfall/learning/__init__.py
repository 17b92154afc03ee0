"""Machine learning models. Each is trained on the days before a cutoff date and scored on the holdout period."""

from datetime import date

# Default start of the holdout period, which is excluded from training.
HOLDOUT_START_DATE = date(2024, 1, 1)
