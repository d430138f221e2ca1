"""DataFrame operators: lifecycle pivot, pair joins, duplicate flags, checks, metrics."""
