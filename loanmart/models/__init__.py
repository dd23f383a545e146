"""Models trained on loan-months. Fitting and scoring run in Spark; only parameters are small."""
