"""Default date parameters for the queries."""

from datetime import date

# The last purchase date that the orders pipeline is expected to have loaded.
LAST_DAY = date(2017, 11, 30)

# Cutoff for queries that compare two loads: rows landed on or after this date go into the second load.
SECOND_LOAD_FROM = date(2017, 10, 2)

# Models train on purchases before this date and predict for purchases on or after it.
PREDICT_FROM = date(2017, 10, 1)
