"""footfall: user-behaviour analytics on Spark.

Web-log profiling and cleaning, item and matrix-factorisation recommenders,
association rules, live shop dashboards and recommendations over event
streams, ad-fraud traffic features and classifiers, and subscriber cleaning,
labelling and retention modelling, all written as DataFrame jobs.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming", "jobs"]
