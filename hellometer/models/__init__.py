"""Machine learning and statistical models. Feature engineering and training run on the cluster with Spark ML.

Functions that take ``activity`` expect the output of ``operators.filters.filter_customer_activity``.
"""
