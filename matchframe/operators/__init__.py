"""DataFrame -> DataFrame operators, each keyed by competition."""
