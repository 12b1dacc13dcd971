"""Table operators: functions from DataFrames to a DataFrame, composed into job plans."""
