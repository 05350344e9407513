"""Reports on observations, pages and redirects. Each takes DataFrames and returns a DataFrame.

Time-series reports use ``operators.observations.timed_prices``, whose rows have a positive price
and a valid timestamp. A listing is identified by its exact link, and rows are not deduplicated.
"""
