"""DataFrame-to-DataFrame operators: collection, intervals, reports, rollups, series, retention."""
