"""Models that impute missing values or flag suspicious ones where fixed rules cannot.

Each supervised job excludes a deterministic 20% holdout set from training, so prediction quality
can be evaluated from its output. Predictions always come from the saved model.
"""

HOLDOUT_FRACTION = 0.2
