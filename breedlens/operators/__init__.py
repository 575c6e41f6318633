"""DataFrame transformations. Publishing the results is left to the jobs in ``plans``."""
