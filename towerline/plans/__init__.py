"""DataFrame transformations for each feed and report."""
