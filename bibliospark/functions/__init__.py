"""Column-level helpers: key normalisation, code tables, JSON payload
parsing and the standard normal distribution functions."""
