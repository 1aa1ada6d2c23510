"""Models trained on a recorded run, using Spark for features, MLlib for fitting and SQL expressions for scoring."""
