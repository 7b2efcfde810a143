"""Default recommender settings. Functions accept overrides as keyword arguments."""

from datetime import date

# Rating date range: from the cutoff (exclusive) to the last day of the source data.
CUTOFF_DATE = date(2005, 6, 30)
END_DATE = date(2005, 12, 31)

# Alternating least squares (ALS) hyperparameters.
RANK = 8
ITERATIONS = 10
REG_PARAM = 0.1
SEED = 42

# Top-N sizes per user: recommendations shown, candidates considered, and items evaluated.
N_RECOMMENDATIONS = 10
N_CANDIDATES = 400
N_EVALUATED = 100
