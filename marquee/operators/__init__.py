"""DataFrame operators: typing dumps, load checks and reports, day-to-day comparisons, exact means and positions."""
