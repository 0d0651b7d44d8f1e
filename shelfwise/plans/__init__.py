"""Report, audit and analysis plans: functions from DataFrames to DataFrames."""
