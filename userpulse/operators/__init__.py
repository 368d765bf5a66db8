"""DataFrame-to-DataFrame transformations: the query logic of every job."""
