"""Load plans: the jobs that turn staged data into dimensions and facts."""
