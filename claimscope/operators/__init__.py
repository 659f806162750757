"""DataFrame operators: profiling, cleaning, features, rules, detectors, voting, validation, summaries."""
