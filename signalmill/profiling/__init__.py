"""Data profiling: column statistics, chart data and low-cost approximations of both."""
