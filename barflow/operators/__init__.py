"""DataFrame -> DataFrame operators: settling, cleaning, factors, labels, models, ledgers, metrics."""
