"""DataFrame-to-DataFrame steps of the daily job and its reports."""
