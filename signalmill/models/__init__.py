"""Statistical and machine learning models for the KPIs: adjusted comparisons, robust means, tiers and predictions."""
