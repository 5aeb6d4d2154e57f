"""DataFrame-to-DataFrame operators: conforming, models, analyses, checks."""
