"""DataFrame operators: list and catalog matching, rules, profiling, graphs."""
