"""DataFrame -> DataFrame operators of the review study. All are lazy; none collects rows."""
