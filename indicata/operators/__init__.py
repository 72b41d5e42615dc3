"""DataFrame operators: relational helpers, imputation, profiling and statistics."""
