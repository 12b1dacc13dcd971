"""Defaults shared by the jobs. Every job also takes them as parameters."""

# Wall-clock zone of readings, trips and forecasts; weather epochs are converted into it.
LOCAL_TIMEZONE = "America/Los_Angeles"

# Width of the classifier's input: 100 one-hot station slots, six weather features and
# seven one-hot weekdays.
STATION_SLOTS = 100
WEATHER_FEATURES = 6
WEEKDAYS = 7
FEATURE_WIDTH = STATION_SLOTS + WEATHER_FEATURES + WEEKDAYS

# Board horizon: number of forecast hours shown as columns.
BOARD_SLOTS = 12

# Largest dimension, in rows, that a join may broadcast; larger ones are left to the
# planner and adaptive execution, which fall back to a shuffle join.
DIMENSION_BROADCAST_ROWS = 200_000

# Rows that a task of a large shuffle takes, about, so that its memory doesn't grow with the tables.
ROWS_PER_TASK = 500_000

# Default weather history range and fetch budget (requests per run).
HISTORY_START = "2023-09-01"
HISTORY_END = "2025-09-09"
FETCH_BUDGET = 1000

# Relative accuracy of the approximate aggregates.
APPROX_PERCENTILE_ACCURACY = 10_000
APPROX_DISTINCT_RSD = 0.01

# Values a quantile sketch keeps at least; ranks are then off by less than 0.5 %.
SKETCH_SIZE = 1000

DEFAULT_SEED = 42
