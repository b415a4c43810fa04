"""DataFrame -> DataFrame operators for cleaning, roll-up, quality, features, models and planning."""
