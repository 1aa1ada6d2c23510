"""Data quality checks for invalid, missing, late or biased data in the topic and recorded logs."""
