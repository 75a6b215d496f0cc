"""The frozen experiment protocol. Changing a value here changes the ID of every later run."""

SEED = 42
HOLDOUT_FRACTION = 0.2
FOLDS = 5

# Metrics that differ by less than this are treated as tied.
TIE_TOLERANCE = 1e-12
# Maximum difference between a value recorded in a receipt and its recomputed value.
RECEIPT_TOLERANCE = 1e-15
# Tolerance when checking that the two class probabilities sum to one.
PROBABILITY_TOLERANCE = 1e-12

BASELINE = "dummy"
LOGISTIC = "logistic_regression"
FOREST = "random_forest"
MODELS = (LOGISTIC, FOREST)
CANDIDATES = (BASELINE, *MODELS)

DECISION_RULE = "score >= threshold"
SCHEMA_VERSION = 1

# The two states of an entry in the holdout ledger.
ACCESS_STARTED = "holdout_access_started"
ACCESS_COMPLETE = "holdout_evaluation_complete"
