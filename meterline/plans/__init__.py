"""Jobs and named queries that compose the operators over a data folder."""
