"""courtline: basketball box-score analytics on Spark.

Landed match documents are parsed into team and player rows, enriched with
possessions, offensive efficiency and player impact, used to train and apply
an MLlib random forest, and turned into rankings, quality gates, drift
verdicts and coaching-report prompts.  Every step is a DataFrame
transformation, so one job covers every match of the landing table.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
