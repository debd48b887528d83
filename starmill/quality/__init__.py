"""Data quality checks, expectations, profiles and audits. They report on data without modifying it."""
