"""Predictive models. Features are DataFrame aggregations; training uses MLlib or simple counts."""

from footfall.functions.times import epoch_second

# Default train/test split, in epoch seconds: models train on earlier data and test on the rest.
DEFAULT_CUTOFF = epoch_second("2018-12-24")
