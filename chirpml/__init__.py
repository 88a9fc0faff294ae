"""chirpml: short-post sentiment and abuse classification on Spark.

The package turns labelled post sheets into cleaned text, bigram counts and
hashed TF-IDF features, trains Naive Bayes and logistic regression with Spark
ML, and applies the saved models to batch tables and Structured Streaming
feeds.  Everything is expressed with DataFrame operations and Spark ML stages
so that Catalyst plans the work and it scales with the cluster.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
